"""Reports on order fulfillment, payments and reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean, ratio
from tillhouse.measures.api import summarize
from tillhouse.reports.lookups import with_customer


def compute_delivery_sla(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute on-time performance and actual versus estimated delivery time per customer state."""
    is_delivered = F.col("order_status") == "DELIVERED"
    delivered_late = F.count_if(
        is_delivered & (F.col("delivery_performance") == "LATE")
    )
    return summarize(
        with_customer(fact_orders, dim_customers, "customer_state"),
        ["customer_state"],
        total_orders="total_orders",
        on_time_orders="on_time_orders",
        late_orders="late_orders",
        pending_orders="pending_orders",
        on_time_rate="on_time_delivery_rate",
        late_rate="late_delivery_rate",
        delivered_orders="orders_delivered",
        delivered_late_pct=ratio(
            100 * delivered_late, F.count_if(is_delivered), default=None
        ),
        avg_delivery_days="average_delivery_days",
        delivery_gap_days="estimated_vs_actual_delivery_gap",
        sla_status="delivery_sla_met",
    )


def compute_status_totals(fact_orders: DataFrame) -> DataFrame:
    """Compute order count and revenue for each order status."""
    return summarize(
        fact_orders,
        ["order_status"],
        total_orders="total_orders",
        revenue="total_revenue",
    )


def compute_status_funnel(fact_orders: DataFrame) -> DataFrame:
    """Compute each status's order share and revenue, plus metrics for its reviewed orders."""
    is_reviewed = F.col("avg_review_score") > 0
    return summarize(
        fact_orders,
        ["order_status"],
        total_orders="total_orders",
        order_share=ratio(F.count("*"), F.sum(F.count("*")).over(Window.partitionBy())),
        revenue="total_revenue",
        reviewed_orders=F.count_if(is_reviewed),
        avg_review_score=mean(F.when(is_reviewed, F.col("avg_review_score"))),
        avg_delivery_days=mean(F.when(is_reviewed, F.col("delivery_days"))),
        low_review_orders="low_review_orders",
        high_review_orders="high_review_orders",
        satisfaction_rate="review_satisfaction_rate",
    )


def compute_order_distributions(orders: DataFrame) -> DataFrame:
    """Aggregate orders by payment type, by installments and by review score in one pass."""
    dimensions = ["payment_type", "max_installments", "avg_review_score"]
    buckets = (
        orders.select(
            "payment_value", *[F.col(name).cast("string") for name in dimensions]
        )
        .unpivot("payment_value", dimensions, "dimension", "bucket")
        .dropna(subset="bucket")
    )
    return summarize(
        buckets,
        ["dimension", "bucket"],
        order_count="total_orders",
        revenue="total_revenue",
        avg_order_value="average_order_value",
    )
