"""Usage records persisted beyond the retention period of the source query history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import get_top_n
from tillhouse.sources.store import Store
from tillhouse.usage import costs

DAILY_USAGE_TABLE = "daily_usage"
ALERT_LOG_TABLE = "budget_alerts"
COST_LOG_TABLE = "cost_log"


def upsert_daily_usage(
    store: Store, query_history_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert the last 30 days of usage by date and warehouse, and return those rows."""
    usage_df = costs.compute_daily_usage(query_history_df, as_of)
    return store.upsert(DAILY_USAGE_TABLE, usage_df, ["usage_date", "warehouse_name"])


def log_budget_alerts(store: Store, budget_status_df: DataFrame) -> DataFrame:
    """Append budget alerts to the alert log, skipping date and severity pairs already logged."""
    alerts_df = budget_status_df.where(F.col("alert_severity").isNotNull())
    if store.exists(ALERT_LOG_TABLE):
        alerts_df = alerts_df.join(
            store.read(ALERT_LOG_TABLE), ["usage_date", "alert_severity"], "anti"
        )
    return store.add_to_log(
        ALERT_LOG_TABLE, alerts_df.select(*budget_status_df.columns)
    )


def log_run_cost(
    store: Store, query_history_df: DataFrame, job_name: str, run_time: datetime
) -> DataFrame:
    """Append the usage of the build that just finished to the cost log, and return that row."""
    audit_columns = {
        "job_name": F.lit(job_name),
        "run_time": timestamp_ntz_literal(run_time),
    }
    return store.add_to_log(
        COST_LOG_TABLE,
        costs.compute_run_cost(query_history_df, run_time).withColumns(audit_columns),
    )


def get_cost_summary(store: Store) -> DataFrame:
    """Return the ledger's ``total``, latest seven ``usage`` rows and latest five ``alert`` rows."""
    usage_df = store.read(DAILY_USAGE_TABLE)
    alerts_df = store.read(ALERT_LOG_TABLE).select(
        "usage_date",
        F.col("window_credits").alias("credits"),
        F.col("window_cost_usd").alias("cost_usd"),
        "alert_severity",
    )
    newest_first = F.desc("usage_date")
    metric_columns = ("query_count", "credits", "cost_usd")
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns]
    sections = {
        "usage": get_top_n(
            usage_df, 7, [newest_first, F.asc_nulls_last("warehouse_name")]
        ),
        "alert": get_top_n(alerts_df, 5, [newest_first]),
        "total": usage_df.agg(F.lit(1).alias("list_rank"), *sum_exprs),
    }
    return union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )
