"""Predefined reports over a data directory, each evaluating a set of measures in one context.

``settings`` are passed to ``Warehouse``: the ``store`` to use (a temporary one by default)
and the ``as_of`` timestamp.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.gold.calendar import trading_calendar
from tillhouse.measures import catalog
from tillhouse.measures.api import evaluate
from tillhouse.measures.context import Between
from tillhouse.measures.periods import Period
from tillhouse.plans.warehouse import Warehouse

SEGMENT_TREND_MEASURES = (
    "total_revenue",
    "total_orders",
    "active_customers",
    "average_order_value",
    "revenue_ytd",
    "revenue_previous_year",
    "revenue_yoy_growth_pct",
    "segment_revenue_pct",
    "average_clv",
)
DELIVERED_IN_2018 = {"order_status": "DELIVERED", "year_number": 2018}


def measure_in_context(
    spark: SparkSession,
    data_dir: str,
    measures: Iterable[str] = SEGMENT_TREND_MEASURES,
    by: Iterable[str] = ("fiscal_period", "value_segment"),
    where: Mapping[str, object] | None = DELIVERED_IN_2018,
    period: Period | None = None,
    growth_over: Period | None = None,
    **settings,
) -> DataFrame:
    """Evaluate measures in a context. Defaults to 2018 delivered sales by quarter and segment."""
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.keep("fact_orders")
    return evaluate(warehouse, measures, by, where, period, growth_over)


def monthly_time_measures(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return all to-date, prior-period, moving and seasonal measures for each month with orders."""
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.keep("fact_orders", ["order_date_key", "payment_value"])
    calendar_df = trading_calendar(*warehouse.tables("fact_orders", "raw_orders"))
    warehouse.substitute("dim_time", calendar_df)
    return evaluate(
        warehouse,
        ["total_orders", "total_revenue", *catalog.TIME_MEASURES],
        by=["year_number", "month_number"],
        where={"date_key": Between()},
        selected_period="QTD",
    ).where("total_orders > 0")


def state_scorecard(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return all sales, delivery, payment and review measures for each customer state."""
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.keep("fact_orders")
    return evaluate(
        warehouse,
        [*catalog.SALES_MEASURES, *catalog.OPERATIONS_MEASURES],
        by=["customer_state"],
    )


def category_scorecard(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return all product and seller measures for each product category."""
    warehouse = Warehouse(spark, data_dir, **settings)
    key_cols = ["order_key", "product_key", "seller_key"]
    warehouse.keep(
        "fact_order_items", [*key_cols, "price", "freight_value", "total_item_value"]
    )
    review_cols = ["positive_reviews", "total_reviews"]
    warehouse.keep(
        "dim_products", ["product_key", "category_name_english", *review_cols]
    )
    return evaluate(
        warehouse, catalog.PRODUCT_SELLER_MEASURES, by=["category_name_english"]
    )
