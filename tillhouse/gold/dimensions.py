"""Customer, product and seller dimensions, enriched with lifetime metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import money_mean, money_or_zero, money_per, money_sum
from tillhouse.gold.lines import count_pairs, with_purchases, with_reviews
from tillhouse.operators.joins import join_lookup
from tillhouse.silver.tables import PRODUCT_SIZE_COLUMNS


def _with_state_name(
    df: DataFrame, state_col: str, state_names: DataFrame
) -> DataFrame:
    """Add ``<state_col>_name`` via a case-insensitive lookup, falling back to the state code."""
    state_lookup = state_names.groupBy(F.upper("state_code").alias(state_col)).agg(
        F.min("state_name").alias("state_name")
    )
    joined = join_lookup(df, state_lookup, state_col, "left")
    return joined.withColumn(f"{state_col}_name", F.coalesce("state_name", state_col))


def dim_customers(
    customers: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    state_names: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build the customer dimension with order history and spend across all order statuses."""
    payment_totals = payments.groupBy("order_id").agg(
        money_sum("payment_value").alias("paid")
    )
    customer_metrics = (
        orders.join(payment_totals, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_order_date"),
            F.max("order_purchase_timestamp").alias("last_order_date"),
            F.count("*").alias("total_orders"),
            money_sum("paid").alias("total_spent"),
        )
    )
    first_order_date = F.to_date("first_order_date")
    last_order_date = F.to_date("last_order_date")
    enriched = customers.join(customer_metrics, "customer_id", "left")
    return _with_state_name(enriched, "customer_state", state_names).select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "customer_state_name",
        "first_order_date",
        "last_order_date",
        F.zeroifnull("total_orders").alias("total_orders"),
        money_or_zero("total_spent").alias("total_spent"),
        F.datediff(F.lit(as_of.date()), last_order_date).alias("recency_days"),
        money_per("total_spent", "total_orders").alias("avg_order_value"),
        F.datediff(last_order_date, first_order_date).alias("customer_lifetime_days"),
    )


def dim_products(
    products: DataFrame,
    order_items: DataFrame,
    reviews: DataFrame,
    category_translation: DataFrame,
) -> DataFrame:
    """Build the product dimension with English category names and sales and review metrics.

    A review applies to a whole order and counts once per item. Reviews are pre-aggregated by
    order to avoid fan-out in the join to items. ``total_sold_quantity`` sums line numbers for
    compatibility with existing reports; ``units_sold`` is the actual unit count.
    """
    product_metrics = (
        with_reviews(order_items, reviews)
        .groupBy("product_id")
        .agg(
            count_pairs(order_items, "order_id", per="product_id").alias(
                "total_orders"
            ),
            F.count("*").alias("units_sold"),
            F.sum("order_item_id").alias("total_sold_quantity"),
            money_mean("price").alias("avg_price"),
            money_mean("freight_value").alias("avg_freight"),
            money_per(F.sum("_score_sum"), F.sum("_scores")).alias("avg_review_score"),
            F.sum("_reviews").alias("total_reviews"),
            F.sum("_positive").alias("positive_reviews"),
            F.sum("_negative").alias("negative_reviews"),
        )
    )
    enriched = products.join(product_metrics, "product_id", "left")
    return join_lookup(
        enriched, category_translation, "product_category_name", "left"
    ).select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", F.lit("Other")).alias(
            "category_name_english"
        ),
        "product_weight_g",
        *PRODUCT_SIZE_COLUMNS,
        "product_volume_cm3",
        "weight_category",
        "product_photos_qty",
        F.zeroifnull("total_orders").alias("total_orders"),
        F.zeroifnull("units_sold").alias("units_sold"),
        F.zeroifnull("total_sold_quantity").alias("total_sold_quantity"),
        money_or_zero("avg_price").alias("avg_price"),
        money_or_zero("avg_freight").alias("avg_freight"),
        money_or_zero("avg_review_score").alias("avg_review_score"),
        F.zeroifnull("total_reviews").alias("total_reviews"),
        F.zeroifnull("positive_reviews").alias("positive_reviews"),
        F.zeroifnull("negative_reviews").alias("negative_reviews"),
    )


def dim_sellers(
    sellers: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    state_names: DataFrame,
) -> DataFrame:
    """Build the seller dimension with sales metrics across all order statuses."""
    seller_metrics = (
        with_purchases(order_items, orders)
        .groupBy("seller_id")
        .agg(
            count_pairs(order_items, "order_id", per="seller_id").alias("total_orders"),
            F.count("*").alias("total_items_sold"),
            money_sum("price").alias("total_revenue"),
            money_mean("price").alias("avg_item_price"),
            F.min("_purchased_at").alias("first_sale_date"),
            F.max("_purchased_at").alias("last_sale_date"),
        )
    )
    enriched = sellers.join(seller_metrics, "seller_id", "left")
    return _with_state_name(enriched, "seller_state", state_names).select(
        surrogate_key("seller_id").alias("seller_key"),
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "seller_state_name",
        F.zeroifnull("total_orders").alias("total_orders"),
        F.zeroifnull("total_items_sold").alias("total_items_sold"),
        money_or_zero("total_revenue").alias("total_revenue"),
        money_or_zero("avg_item_price").alias("avg_item_price"),
        "first_sale_date",
        "last_sale_date",
    )
