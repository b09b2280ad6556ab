"""Catalog of derived tables with their build functions, inputs and storage layouts."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.gold import calendar, dimensions, facts
from tillhouse.ml import features
from tillhouse.operators.layout import cluster_by_range
from tillhouse.silver import tables as silver


@dataclass(frozen=True)
class TableSpec:
    """A derived table definition.

    ``build`` takes the ``inputs`` in order, followed by the as-of timestamp if ``needs_as_of``.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    key: tuple[str, ...]
    cluster_by: tuple[str, ...] = ()
    needs_as_of: bool = False
    surrogate_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort on the ``cluster_by`` columns, if any, before writing."""
        return cluster_by_range(df, self.cluster_by, self.surrogate_keys)


SILVER_TABLES = {
    "silver_orders": TableSpec(
        silver.orders,
        ("raw_orders", "raw_order_items"),
        key=("order_id",),
        cluster_by=("order_purchase_date", "order_id"),
    ),
    "silver_customers": TableSpec(
        silver.customers, ("raw_customers", "raw_orders"), key=("customer_id",)
    ),
    "silver_products": TableSpec(
        silver.products, ("raw_products", "raw_order_items"), key=("product_id",)
    ),
    "silver_sellers": TableSpec(
        silver.sellers, ("raw_sellers", "raw_order_items"), key=("seller_id",)
    ),
    "silver_order_items": TableSpec(
        silver.order_items, ("raw_order_items",), key=("order_id", "order_item_id")
    ),
    "silver_payments": TableSpec(
        silver.payments, ("raw_payments",), key=("order_id", "payment_sequential")
    ),
    "silver_reviews": TableSpec(silver.reviews, ("raw_reviews",), key=("review_id",)),
}

GOLD_TABLES = {
    "dim_customers": TableSpec(
        dimensions.dim_customers,
        ("silver_customers", "silver_orders", "silver_payments", "state_names"),
        key=("customer_id",),
        needs_as_of=True,
    ),
    "dim_products": TableSpec(
        dimensions.dim_products,
        (
            "silver_products",
            "silver_order_items",
            "silver_reviews",
            "category_translation",
        ),
        key=("product_id",),
    ),
    "dim_sellers": TableSpec(
        dimensions.dim_sellers,
        ("silver_sellers", "silver_order_items", "silver_orders", "state_names"),
        key=("seller_id",),
    ),
    "dim_time": TableSpec(calendar.dim_time, ("raw_orders",), key=("date_key",)),
    "fact_orders": TableSpec(
        facts.fact_orders,
        ("silver_orders", "silver_order_items", "silver_payments", "silver_reviews"),
        key=("order_id",),
        cluster_by=("order_date_key", "order_id"),
        surrogate_keys=facts.ORDER_KEYS,
    ),
    "fact_order_items": TableSpec(
        facts.fact_order_items,
        ("silver_order_items", "silver_orders"),
        key=("order_id", "order_item_id"),
        cluster_by=("order_date_key", "order_id", "order_item_id"),
        surrogate_keys=facts.ITEM_KEYS,
    ),
}

FEATURE_TABLES = {
    "rfm_features": TableSpec(
        features.rfm,
        ("fact_orders", "dim_customers"),
        key=("customer_key",),
        needs_as_of=True,
    ),
    "behavior_features": TableSpec(
        features.behavior, ("fact_orders",), key=("customer_key",)
    ),
    "delay_features": TableSpec(features.delay, ("fact_orders",), key=("order_id",)),
    "seller_risk_features": TableSpec(
        features.seller_risk,
        ("dim_sellers", "fact_order_items", "fact_orders"),
        key=("seller_id",),
    ),
    "satisfaction_features": TableSpec(
        features.satisfaction, ("fact_orders",), key=("order_id",)
    ),
}

DERIVED_TABLES = {**SILVER_TABLES, **GOLD_TABLES, **FEATURE_TABLES}
