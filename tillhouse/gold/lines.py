"""Order line enrichment shared by four Gold tables.

A table built on its own runs only the joins and aggregations it needs. A full build passes the
output of ``prepare_lines`` as the order items, so lines are shuffled by ``order_id`` only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.joins import join_prunable_lookup, join_lookup

_DIMENSION_ID_COLUMNS = ("product_id", "seller_id")
_AMOUNT_COLUMNS = ("price", "freight_value", "total_item_value")


def prepare_lines(
    order_items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add purchase details, review metrics and the first-occurrence flags for ``count_pairs``.

    Each order's lines are sorted in one task. Skewed product, seller or customer keys are safe.
    """
    order_window = Window.partitionBy("order_id")
    first_occurrence_flags = {
        f"_first_{id_col}": ~F.lag(id_col)
        .over(order_window.orderBy(id_col))
        .eqNullSafe(F.col(id_col))
        for id_col in _DIMENSION_ID_COLUMNS
    }
    return (
        order_items.select(
            "order_id", "order_item_id", *_DIMENSION_ID_COLUMNS, *_AMOUNT_COLUMNS
        )
        .withColumns(first_occurrence_flags)
        .join(
            _select_purchases(orders).dropDuplicates(["order_id"]), "order_id", "left"
        )
        .join(_aggregate_reviews(reviews), "order_id", "left")
    )


def with_purchases(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's ``_customer_key``, ``_purchased_at`` and ``_purchase_date`` if missing."""
    if "_purchased_at" in order_items.columns:
        return order_items
    return join_prunable_lookup(order_items, _select_purchases(orders), "order_id")


def with_reviews(order_items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the order's review counts and score sum if missing."""
    if "_reviews" in order_items.columns:
        return order_items
    return join_lookup(order_items, _aggregate_reviews(reviews), "order_id", "left")


def count_pairs(order_items: DataFrame, distinct_col: str, per: str) -> Column:
    """Count distinct orders per product or seller, or vice versa, when grouping by ``per``."""
    flag_col = f"_first_{per if distinct_col == 'order_id' else distinct_col}"
    return (
        F.count_if(flag_col)
        if flag_col in order_items.columns
        else F.count_distinct(distinct_col)
    )


def _select_purchases(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id",
        surrogate_key("customer_id").alias("_customer_key"),
        F.col("order_purchase_timestamp").alias("_purchased_at"),
        F.col("order_purchase_date").alias("_purchase_date"),
    )


def _aggregate_reviews(reviews: DataFrame) -> DataFrame:
    sentiment = F.col("sentiment_category")
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("_reviews"),
        F.count_if(sentiment == "POSITIVE").alias("_positive"),
        F.count_if(sentiment == "NEGATIVE").alias("_negative"),
        F.count("review_score").alias("_scores"),
        F.sum("review_score").alias("_score_sum"),
    )
