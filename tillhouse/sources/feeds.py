"""Definitions of the eight marketplace export feeds and their fields."""

from dataclasses import dataclass

# Columns that define load order. The highest value is the latest; ties are exact duplicates.
LOAD_ORDER_COLUMNS = ("ingestion_timestamp", "source_file", "source_row")
LOAD_METADATA_COLUMNS = (*LOAD_ORDER_COLUMNS, "file_timestamp")


@dataclass(frozen=True)
class Feed:
    """A source feed definition. A file is rejected if its header is missing a required field.

    The feed's raw table has one string column per field. If ``keeps_documents`` is set, it instead
    stores each record as JSON in ``raw_data``, because the schema varies between loads.
    """

    name: str
    fields: tuple[str, ...]
    required: tuple[str, ...]
    keeps_documents: bool = False

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"


def _build_feed(name: str, *fields: str, keeps_documents: bool = False) -> Feed:
    """Build a feed from field names, where a trailing ``*`` marks a required field."""
    required = tuple(field.rstrip("*") for field in fields if field.endswith("*"))
    return Feed(
        name, tuple(field.rstrip("*") for field in fields), required, keeps_documents
    )


FEEDS = {
    feed.name: feed
    for feed in (
        _build_feed(
            "orders",
            "order_id*",
            "customer_id*",
            "order_status*",
            "order_purchase_timestamp*",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        _build_feed(
            "order_items",
            "order_id*",
            "order_item_id*",
            "product_id*",
            "seller_id*",
            "shipping_limit_date",
            "price*",
            "freight_value*",
        ),
        _build_feed(
            "payments",
            "order_id*",
            "payment_sequential",
            "payment_type*",
            "payment_installments",
            "payment_value*",
        ),
        _build_feed(
            "reviews",
            "review_id*",
            "order_id*",
            "review_score*",
            "review_comment_title",
            "review_comment_message",
            "review_creation_date",
            "review_answer_timestamp",
        ),
        _build_feed(
            "customers",
            "customer_id*",
            "customer_unique_id*",
            "customer_zip_code_prefix*",
            "customer_city*",
            "customer_state*",
        ),
        _build_feed(
            "products",
            "product_id*",
            "product_category_name*",
            "product_name_lenght",
            "product_description_lenght",
            "product_photos_qty",
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
        ),
        _build_feed(
            "sellers",
            "seller_id*",
            "seller_zip_code_prefix*",
            "seller_city*",
            "seller_state*",
        ),
        _build_feed(
            "geolocation",
            "geolocation_zip_code_prefix*",
            "geolocation_lat*",
            "geolocation_lng*",
            "geolocation_city",
            "geolocation_state",
            keeps_documents=True,
        ),
    )
}
