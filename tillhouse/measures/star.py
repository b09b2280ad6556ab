"""Star schema metadata: attributes for grouping and filtering, and each table's joins to them."""

CALENDAR = "dim_time"
# Tables whose rows are associated with a date, and the name of the date column.
DATED_TABLES = ("fact_orders", "fact_order_items", "delivery_risk")
FACT_DATE = "order_date_key"


def _map_columns_to_attributes(table: str, *columns: str) -> dict[str, tuple[str, str]]:
    return {column: (table, column) for column in columns}


# Maps each attribute to its source table and its SQL expression on that table.
ATTRIBUTES = {
    **_map_columns_to_attributes(
        CALENDAR,
        "date_key",
        "day_name",
        "day_of_week",
        "is_weekend",
        "is_holiday",
        "week_start_date",
        "month_number",
        "month_name",
        "month_start_date",
        "quarter_number",
        "quarter_name",
        "fiscal_period",
        "year_number",
    ),
    **_map_columns_to_attributes(
        "dim_customers",
        "customer_id",
        "customer_city",
        "customer_state",
        "customer_state_name",
    ),
    "first_purchase_month": ("dim_customers", "left(string(first_order_date), 7)"),
    **_map_columns_to_attributes(
        "dim_products", "product_id", "category_name_english", "weight_category"
    ),
    **_map_columns_to_attributes(
        "dim_sellers", "seller_id", "seller_city", "seller_state", "seller_state_name"
    ),
    **_map_columns_to_attributes(
        "fact_orders",
        "order_status",
        "delivery_performance",
        "payment_type",
        "max_installments",
    ),
    "value_segment": ("customer_clv", "segment_label"),
    "lifetime_value": ("customer_clv", "predicted_clv"),
    "behavior_segment": ("customer_segments", "segment_label"),
    "seller_segment": ("seller_segments", "segment_label"),
    **_map_columns_to_attributes("delivery_risk", "risk_tier"),
    **_map_columns_to_attributes("model_registry", "model_name", "model_version"),
}

_CUSTOMER_JOIN_KEYS = dict.fromkeys(
    ("dim_customers", "customer_clv", "customer_segments"), "customer_key"
)
_ORDER_JOIN_KEYS = dict.fromkeys(("fact_orders", "delivery_risk"), "order_id")
_SELLER_JOIN_KEYS = dict.fromkeys(("dim_sellers", "seller_segments"), "seller_id")

# Each table's many-to-one and one-to-one relationships, as {related table: join key}.
JOIN_KEYS = {
    **dict.fromkeys(_CUSTOMER_JOIN_KEYS, _CUSTOMER_JOIN_KEYS),
    **dict.fromkeys(_SELLER_JOIN_KEYS, _SELLER_JOIN_KEYS),
    **dict.fromkeys(_ORDER_JOIN_KEYS, {**_CUSTOMER_JOIN_KEYS, **_ORDER_JOIN_KEYS}),
    "fact_order_items": {
        **_CUSTOMER_JOIN_KEYS,
        **_ORDER_JOIN_KEYS,
        **_SELLER_JOIN_KEYS,
        "dim_products": "product_key",
    },
}
# Maps a table that lacks its date key or some join keys to the related table that provides them.
KEY_SOURCE_TABLES = {"delivery_risk": "fact_orders"}


def get_source_table(attribute: str) -> str:
    """Return the table that an attribute comes from."""
    if attribute not in ATTRIBUTES:
        raise ValueError(
            f"Unknown attribute {attribute}. Choose from {', '.join(ATTRIBUTES)}."
        )
    return ATTRIBUTES[attribute][0]


def get_table_attributes(table: str) -> tuple[str, ...]:
    return tuple(
        attribute for attribute in ATTRIBUTES if get_source_table(attribute) == table
    )


def is_related_attribute(table: str, attribute: str) -> bool:
    """Return whether the attribute is related to the table. Unrelated attributes have no effect."""
    source_table = get_source_table(attribute)
    if source_table == CALENDAR:
        return table in DATED_TABLES
    return source_table == table or source_table in JOIN_KEYS.get(table, ())
