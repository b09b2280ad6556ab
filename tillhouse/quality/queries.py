"""Predefined data quality checks and repairs for a data directory. Repairs run on a stored copy.

``settings`` are passed to ``Warehouse``: the ``store`` to use (temporary by default) and the
``as_of`` timestamp.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.periods import explode_month_and_overall
from tillhouse.plans.catalog import SILVER_TABLES
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import anomalies, repair
from tillhouse.quality.column_tests import run_suite
from tillhouse.quality.health import failed_checks, run_health_checks
from tillhouse.quality.suites import GOLD_SUITE, SILVER_SUITE
from tillhouse.sources.feeds import LOAD_ORDER_COLUMNS

log = logging.getLogger(__name__)

# The mean and standard deviation of an order's total value in normal trading.
BASELINE_ORDER_VALUE = (120.65, 153.42)


def silver_test_suite(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build the tested Silver tables, run their column tests, and store the failing rows."""
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.publish_all({test.table for test in SILVER_SUITE})
    return run_suite(warehouse, "silver", SILVER_SUITE)


def gold_test_suite(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Build the Gold tables, run their key, range and foreign key tests, and store the failures."""
    warehouse = Warehouse(spark, data_dir, **settings)
    warehouse.publish_all(SILVER_TABLES)
    warehouse.publish_gold()
    return run_suite(warehouse, "gold", GOLD_SUITE)


def gold_health_checks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the results of the six health checks, logging an error if any of them fails."""
    warehouse = Warehouse(spark, data_dir, **settings)
    results = run_health_checks(warehouse)
    if failed := failed_checks(results):
        log.error("The run FAILED its health checks: %s", ", ".join(failed))
    return results


def dq_amount_outliers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return payments more than three standard deviations from the mean amount.

    Check these first for data entry errors, incorrect units and fraud.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    payments = warehouse.table("silver_payments")
    amounts = payments.select("payment_key", "order_id", "payment_value")
    return anomalies.find_outliers(amounts, "payment_value")


def dq_distribution_shift(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Check order values for drift from the baseline, by month and overall.

    A unit change or a missing feed can go undetected by row-level checks.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    orders = explode_month_and_overall(warehouse.table("fact_orders"), "order_date_key")
    return anomalies.detect_distribution_shift(
        orders, "total_value", *BASELINE_ORDER_VALUE, by=["period"]
    )


def dq_freshness_anomaly(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Check each raw table for stale data and recent off-hours loads.

    Loads run during business hours, so off-hours rows suggest a stuck schedule or a manual load.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    tables = warehouse.raw_tables()
    return anomalies.detect_freshness_anomalies(
        tables, "ingestion_timestamp", warehouse.as_of
    )


def dq_filtered_relationship(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return positive reviews with no matching delivered order.

    Either the order's status is out of date or the review is not genuine.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    reviews, orders = warehouse.tables("silver_reviews", "silver_orders")
    return anomalies.find_orphans(
        reviews.where("sentiment_category = 'POSITIVE'"),
        "order_id",
        orders.where("order_status = 'DELIVERED'"),
        "order_id",
    ).select("review_id", "review_score", F.col("order_id").alias("failing_value"))


def dq_shipping_before_order(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return orders whose carrier handoff precedes their purchase timestamp.

    This sequence is impossible, so it indicates clock errors or swapped fields in the feed.
    """
    timestamp_columns = ("order_purchase_timestamp", "order_delivered_carrier_date")
    warehouse = Warehouse(spark, data_dir, **settings)
    orders = warehouse.table("silver_orders")
    return anomalies.find_out_of_order_events(orders, *timestamp_columns).select(
        "order_id", "order_status", *timestamp_columns
    )


def dq_unique_combination(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return products that appear in more than one line item of the same order.

    These duplicates would cause fan-out in a join on ``order_id`` and ``product_id``.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    items = warehouse.table("silver_order_items")
    return anomalies.find_duplicate_combinations(items, ["order_id", "product_id"])


def _copy_table(warehouse: Warehouse, table: str) -> str:
    """Store a copy of the table, and return the copy's name."""
    copy_name = f"{table}_repaired"
    warehouse.store.overwrite(copy_name, warehouse.table(table))
    return copy_name


def repair_duplicate_orders(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return the deduplicated raw orders, keeping the latest row for each order."""
    warehouse = Warehouse(spark, data_dir, **settings)
    copy_name = _copy_table(warehouse, "raw_orders")
    return repair.delete_duplicates(warehouse.store, copy_name, "order_id").select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        *LOAD_ORDER_COLUMNS,
        "removed_rows",
    )


def repair_short_zips(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the raw customers with missing leading zeros restored to their zip codes."""
    warehouse = Warehouse(spark, data_dir, **settings)
    copy_name = _copy_table(warehouse, "raw_customers")
    repaired = repair.pad_short_zips(
        warehouse.store, copy_name, "customer_zip_code_prefix"
    )
    return repaired.drop("ingestion_timestamp", "file_timestamp")
