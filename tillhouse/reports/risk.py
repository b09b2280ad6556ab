"""Predicted delivery risk versus actual late deliveries, by month and state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.functions.numbers import ratio
from tillhouse.measures.api import summarize
from tillhouse.reports.lookups import with_customer

ALL_PERIODS = "ALL"
NO_PERIOD = "NONE"
ALL_STATES = "all"
# Maps each output count column to its measure name.
_COUNT_COLUMNS = {
    "orders_scored": "orders_scored_for_risk",
    "high_risk_orders": "high_risk_orders",
    "medium_risk_orders": "medium_risk_orders",
    "low_risk_orders": "low_risk_orders",
    "actual_late_orders": "actual_late_in_scored_set",
}


def summarize_risk_by_month_and_state(
    delivery_risk: DataFrame,
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """Summarize risk tiers and late deliveries by purchase month and state.

    Includes totals and prior-year counts. Orders dated outside ``dim_time`` get the period NONE.
    Orders are aggregated once, and the totals are rolled up from that small result.
    """
    orders = fact_orders.select("order_id", "customer_key", "order_date_key")
    scored_orders = with_customer(
        delivery_risk.join(orders, "order_id"),
        dim_customers,
        "customer_state",
        how="left",
    ).join(
        dim_time.select("date_key"),
        F.col("order_date_key") == F.col("date_key"),
        "left",
    )
    period = F.coalesce(month_label("date_key"), F.lit(NO_PERIOD)).alias("period")
    probability_sum = F.sum("delay_probability").cast("double")
    month_state_metrics = (
        summarize(
            scored_orders,
            [period, "customer_state"],
            **_COUNT_COLUMNS,
            probabilities=probability_sum,
        )
        .withColumn("period", F.explode(F.array("period", F.lit(ALL_PERIODS))))
        .withColumn(
            "customer_state", F.explode(F.array("customer_state", F.lit(ALL_STATES)))
        )
        .groupBy("period", "customer_state")
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            ratio(F.sum("probabilities"), F.sum("orders_scored")).alias(
                "avg_delay_probability"
            ),
        )
    )
    return month_state_metrics.withColumns(
        {
            "scored_prior_year": _prior_year_value("orders_scored"),
            "high_risk_prior_year": _prior_year_value("high_risk_orders"),
        }
    )


def _prior_year_value(measure: str) -> Column:
    """Return the prior-year value for the same state and month, or 0 if it is missing.

    The result is null for the non-month periods ALL and NONE.
    """
    year = F.substring("period", 1, 4).try_cast("int")
    month = F.substring("period", 6, 2)
    prior_year_window = (
        Window.partitionBy("customer_state", month).orderBy(year).rangeBetween(-1, -1)
    )
    return F.when(
        year.isNotNull(), F.zeroifnull(F.max(measure).over(prior_year_window))
    )
