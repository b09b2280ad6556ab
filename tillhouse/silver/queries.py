"""Entry points that build Silver tables from a data directory.

``settings`` are passed to ``Warehouse``: the ``store`` to use (temporary by default) and the
``as_of`` timestamp.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import DEFAULT_AS_OF
from tillhouse.operators.frames import union_all
from tillhouse.plans.warehouse import Warehouse
from tillhouse.silver.history import read_customer_history, snapshot_customers

# Cutoff times, six months apart, for backfilling from the raw history.
BACKFILL_STEPS = (datetime(2017, 12, 1), datetime(2018, 6, 1))
SNAPSHOT_TIMES = (datetime(2017, 6, 1), *BACKFILL_STEPS, DEFAULT_AS_OF)


def select_business_columns(silver_df: DataFrame) -> DataFrame:
    """Drop the metadata columns used by merges and repairs from a stored Silver table."""
    metadata_columns = (
        "ingestion_timestamp",
        "source_row",
        "merge_action",
        "removed_rows",
        "was_repaired",
    )
    return silver_df.drop(*metadata_columns)


def silver_orders(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest state of each order, with delivery performance against the estimate.

    Orders referenced only by order items are inferred, so that their sales are not dropped.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_orders"))


def silver_customers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest standardized address of each customer account, with data quality flags.

    Customers referenced only by orders are inferred, so that those orders are not orphaned.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_customers"))


def silver_products(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest record for each product, with volume and weight category."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_products"))


def silver_sellers(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest standardized address of each seller."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_sellers"))


def silver_order_items(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest version of each order item, with total value and freight percentage."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_order_items"))


def silver_payments(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest version of each payment, with the amount per installment."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_payments"))


def silver_reviews(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest version of each review, with sentiment and response time."""
    warehouse = Warehouse(spark, data_dir, **settings)
    return select_business_columns(warehouse.publish("silver_reviews"))


def customer_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = SNAPSHOT_TIMES,
    **settings
) -> DataFrame:
    """Backfill the customer history with one snapshot per run time and return all versions.

    Silver keeps only the latest address, while the history supports point-in-time lookups.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    for run_time in run_times:
        snapshot_customers(warehouse.store, warehouse.table("raw_customers"), run_time)
    return read_customer_history(warehouse.store)
