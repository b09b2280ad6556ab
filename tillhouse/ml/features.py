"""Feature tables for model training, built from the Gold layer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import is_weekend
from tillhouse.functions.numbers import (
    clamp,
    mean,
    money,
    money_or_zero,
    money_per,
    money_sum,
    ratio,
)
from tillhouse.operators.joins import join_lookup

NEUTRAL_SCORE = 3.0
# Weights of poor reviews, late deliveries and cancellations in a seller's risk score.
RISK_WEIGHTS = {"reviews": 0.4, "delay": 0.35, "cancellations": 0.25}
MAX_DELAY_DAYS = 30


def _filter_delivered(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.where(F.col("order_status") == "DELIVERED")


def _compute_delay_days() -> Column:
    """Return days past the estimated delivery date: negative if early, 0 if either date is null."""
    return F.zeroifnull(F.col("delivery_days") - F.col("estimated_delivery_days"))


def _compute_freight_ratio(freight: Column, amount: Column) -> Column:
    return clamp(ratio(freight, F.when(amount == 0, 1).otherwise(amount)), 0.0, 1.0)


def compute_lifetime_value(monetary: Column, lifespan_days: Column) -> Column:
    """Multiply spend by lifespan in years (at least one month), rounding half to even to cents."""
    scaled_lifespan = F.greatest(lifespan_days * 12, F.lit(365))
    return money(F.bround(monetary * scaled_lifespan / (12 * 365), 2))


def rfm(fact_orders: DataFrame, dim_customers: DataFrame, as_of: datetime) -> DataFrame:
    """Compute recency, frequency, spend, regularity and lifetime value from delivered orders."""
    order_date = F.col("order_date_key")
    # Calendar months are combined across years, and orders with a null date count as month 0.
    orders_by_month = [
        F.expr(
            f"sum(orders) FILTER (WHERE coalesce(month(order_date_key), 0) = {month})"
        )
        for month in range(13)
    ]
    customer_stats_df = (
        _filter_delivered(fact_orders)
        .groupBy("customer_key", order_date)
        .agg(F.count("*").alias("orders"), money_sum("payment_value").alias("paid"))
        .groupBy("customer_key")
        .agg(
            F.zeroifnull(F.datediff(F.lit(as_of.date()), F.max(order_date))).alias(
                "recency"
            ),
            F.sum("orders").alias("frequency"),
            money_sum("paid").alias("monetary"),
            F.zeroifnull(F.datediff(F.max(order_date), F.min(order_date))).alias(
                "lifespan_days"
            ),
            F.count(order_date).alias("distinct_purchase_days"),
            F.greatest(*orders_by_month).alias("peak_month_orders"),
        )
    )
    customer_states_df = dim_customers.select("customer_key", "customer_state")
    regularity = money_per(F.col("distinct_purchase_days") * 100, "lifespan_days")
    return customer_stats_df.join(customer_states_df, "customer_key").select(
        "customer_key",
        "recency",
        "frequency",
        "monetary",
        ratio("monetary", "frequency").alias("avg_order_value"),
        "lifespan_days",
        regularity.alias("purchase_regularity"),
        compute_lifetime_value(F.col("monetary"), F.col("lifespan_days")).alias(
            "predicted_clv"
        ),
        "distinct_purchase_days",
        "peak_month_orders",
        "customer_state",
    )


def behavior(fact_orders: DataFrame) -> DataFrame:
    """Compute each customer's purchasing, review and delivery features from delivered orders."""
    return (
        _filter_delivered(fact_orders)
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("order_count"),
            mean("payment_value").alias("avg_order_value"),
            mean("max_installments").alias("avg_installments"),
            _compute_freight_ratio(F.sum("total_freight"), F.sum("total_value")).alias(
                "freight_ratio"
            ),
            mean("avg_review_score").alias("avg_review_score"),
            mean(_compute_delay_days()).alias("avg_delivery_delta"),
            money_sum("payment_value").alias("predicted_clv"),
        )
    )


def delay(fact_orders: DataFrame) -> DataFrame:
    """Build features for completed orders, labelled late if delivered after the estimated date."""
    completed_df = fact_orders.where(
        F.col("order_status").isin("DELIVERED", "CANCELED")
    ).dropna(subset=["order_delivered_customer_date", "order_estimated_delivery_date"])
    return completed_df.select(
        "order_id",
        "total_freight",
        "payment_value",
        F.zeroifnull("delivery_days").alias("delivery_days"),
        F.zeroifnull("estimated_delivery_days").alias("estimated_delivery_days"),
        F.zeroifnull(F.month("order_date_key")).alias("purchase_month"),
        F.zeroifnull(is_weekend("order_date_key").cast("int")).alias(
            "is_weekend_purchase"
        ),
        (_compute_delay_days() > 0).cast("int").alias("is_late"),
    )


def seller_risk(
    dim_sellers: DataFrame, fact_order_items: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Compute each seller's item-weighted review, delay and cancellation metrics and risk score.

    Revenue and orders match ``dim_sellers``, but are recomputed here to scan the items only once.
    """
    order_outcomes_df = fact_orders.select(
        "order_id",
        "avg_review_score",
        _compute_delay_days().alias("days_late"),
        F.col("order_status").isin("CANCELED", "UNAVAILABLE").alias("fell_through"),
    )
    seller_stats_df = (
        join_lookup(fact_order_items, order_outcomes_df, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("price").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            mean("avg_review_score").alias("score"),
            mean("days_late").alias("delay"),
            (100 * F.count_if("fell_through") / F.count("*")).alias("cancelled"),
        )
    )
    review_score = F.coalesce("score", F.lit(NEUTRAL_SCORE))
    delay_days = F.zeroifnull("delay")
    cancelled_pct = F.zeroifnull("cancelled")
    risk_score = (
        RISK_WEIGHTS["reviews"] * (5 - clamp(review_score, 1, 5))
        + RISK_WEIGHTS["delay"] * clamp(delay_days, 0, MAX_DELAY_DAYS) / MAX_DELAY_DAYS
        + RISK_WEIGHTS["cancellations"] * cancelled_pct / 100
    )
    return dim_sellers.join(seller_stats_df, "seller_id", "left").select(
        "seller_id",
        money_or_zero("revenue").alias("total_revenue"),
        F.zeroifnull("orders").alias("total_orders"),
        review_score.alias("avg_review_score"),
        delay_days.alias("avg_delivery_delay"),
        cancelled_pct.alias("cancellation_rate"),
        risk_score.alias("risk_score"),
    )


def satisfaction(fact_orders: DataFrame) -> DataFrame:
    """Build features for delivered orders, labelled by review category (null if not reviewed)."""
    review_score = F.col("avg_review_score")
    return _filter_delivered(fact_orders).select(
        "order_id",
        _compute_delay_days().alias("delivery_delta"),
        _compute_freight_ratio(F.col("total_freight"), F.col("payment_value")).alias(
            "freight_ratio"
        ),
        "max_installments",
        "payment_value",
        review_score.alias("actual_review_score"),
        F.when(review_score >= 4, "POSITIVE")
        .when(review_score == 3, "NEUTRAL")
        .when(review_score > 0, "NEGATIVE")
        .alias("review_category"),
    )
