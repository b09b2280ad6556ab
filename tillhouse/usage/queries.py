"""Predefined usage reports over a data directory.

``settings`` are passed to ``Warehouse``: the ``store`` to use (temporary by default) and the
``as_of`` timestamp.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.usage import costs, ledger


def usage_daily_cost(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return credits and cost per day and compute warehouse over the last 30 days.

    The rows are upserted into the usage ledger, so they persist after the query history expires.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    query_history_df = warehouse.table("query_history")
    return ledger.upsert_daily_usage(warehouse.store, query_history_df, warehouse.as_of)


def usage_budget_status(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return rolling 30-day budget utilization per day, and log days near or over budget."""
    warehouse = Warehouse(spark, data_dir, **settings)
    status_df = materialize(
        costs.compute_budget_status(warehouse.table("query_history"))
    )
    ledger.log_budget_alerts(warehouse.store, status_df)
    return status_df


def warehouse_sizing_advice(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Recommend whether each compute warehouse should scale up, scale down or keep its size.

    Queueing costs analysts time, and idle capacity costs credits.
    """
    warehouse = Warehouse(spark, data_dir, **settings)
    return costs.recommend_warehouse_sizing(
        warehouse.table("query_history"), warehouse.as_of
    )


def run_cost_log(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Log and return the warehouse build's usage over the last 30 minutes."""
    warehouse = Warehouse(spark, data_dir, **settings)
    query_history_df = warehouse.table("query_history")
    run_cost_df = ledger.log_run_cost(
        warehouse.store, query_history_df, costs.BUILD_TAG, warehouse.as_of
    )
    return run_cost_df.drop("job_name", "run_time")


def usage_cost_summary(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Update the usage ledger, then return its total, latest usage and latest alerts."""
    warehouse = Warehouse(spark, data_dir, **settings)
    store = warehouse.store
    query_history_df = warehouse.table("query_history")
    ledger.upsert_daily_usage(store, query_history_df, warehouse.as_of)
    ledger.log_budget_alerts(store, costs.compute_budget_status(query_history_df))
    return ledger.get_cost_summary(store)
