"""Fact tables at order grain and order item grain (one row per unit sold)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import money, money_mean, money_or_zero, money_sum
from tillhouse.gold.lines import count_pairs, with_purchases
from tillhouse.silver.tables import ORDER_TIMESTAMP_COLUMNS

# Surrogate keys that can be derived within the same table, mapped to their source columns.
ORDER_KEYS = {"order_key": ("order_id",)}
ITEM_KEYS = {
    **ORDER_KEYS,
    "order_item_key": ("order_id", "order_item_id"),
    "product_key": ("product_id",),
    "seller_key": ("seller_id",),
}


def _percent_of(amount: Column, total: Column) -> Column:
    return money_or_zero(F.when(total > 0, money(amount * 100 / total)))


def fact_orders(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build the order fact table with item, payment, delivery, review and margin measures.

    Items, payments and reviews are pre-aggregated to one row per order. This avoids join fan-out
    and skew, and lets Spark eliminate joins whose columns a query does not use.
    """
    item_metrics = order_items.groupBy("order_id").agg(
        F.count("*").alias("total_items"),
        count_pairs(order_items, "product_id", per="order_id").alias(
            "distinct_products"
        ),
        count_pairs(order_items, "seller_id", per="order_id").alias("distinct_sellers"),
        money_sum("price").alias("total_product_value"),
        money_sum("freight_value").alias("total_freight"),
        money_sum("total_item_value").alias("total_value"),
    )
    payment_metrics = payments.groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_set("payment_type")), ", ").alias(
            "payment_type"
        ),
        money_sum("payment_value").alias("payment_value"),
        F.count("*").alias("payment_count"),
        F.max("payment_installments").alias("max_installments"),
    )
    review_metrics = reviews.groupBy("order_id").agg(
        money_mean("review_score").alias("avg_review_score"),
        F.count("*").alias("review_count"),
    )
    product_value = money_or_zero("total_product_value")
    freight = money_or_zero("total_freight")
    total_value = money_or_zero("total_value")
    payment_value = money_or_zero("payment_value")
    return (
        orders.join(item_metrics, "order_id", "left")
        .join(payment_metrics, "order_id", "left")
        .join(review_metrics, "order_id", "left")
        .select(
            surrogate_key("order_id").alias("order_key"),
            "order_id",
            surrogate_key("customer_id").alias("customer_key"),
            F.col("order_purchase_date").alias("order_date_key"),
            "order_status",
            "payment_type",
            *ORDER_TIMESTAMP_COLUMNS,
            F.zeroifnull("total_items").alias("total_items"),
            F.zeroifnull("distinct_products").alias("distinct_products"),
            F.zeroifnull("distinct_sellers").alias("distinct_sellers"),
            product_value.alias("total_product_value"),
            freight.alias("total_freight"),
            total_value.alias("total_value"),
            payment_value.alias("payment_value"),
            F.zeroifnull("payment_count").alias("payment_count"),
            F.zeroifnull("max_installments").alias("max_installments"),
            F.col("actual_delivery_days").alias("delivery_days"),
            "estimated_delivery_days",
            "delivery_performance",
            money_or_zero("avg_review_score").alias("avg_review_score"),
            F.zeroifnull("review_count").alias("review_count"),
            money(payment_value - product_value - freight).alias("profit_margin"),
            _percent_of(money(payment_value - total_value), total_value).alias(
                "profit_margin_pct"
            ),
            _percent_of(freight, product_value).alias("freight_ratio_pct"),
        )
    )


def fact_order_items(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the order item fact table with order, customer, product, seller and date keys."""
    return with_purchases(order_items, orders).select(
        surrogate_key("order_id", "order_item_id").alias("order_item_key"),
        "order_id",
        surrogate_key("order_id").alias("order_key"),
        F.col("_customer_key").alias("customer_key"),
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("seller_id").alias("seller_key"),
        F.col("_purchase_date").alias("order_date_key"),
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "total_item_value",
    )
