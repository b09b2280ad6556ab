"""Credit, budget and sizing metrics from the query history of compute warehouses."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start, timestamp_ntz_literal

USD_PER_CREDIT = 3.00
BUDGET_CREDITS = 20
BUDGET_DAYS = 30
BUDGET_WARNING_PCT = 75
SCALE_UP_QUEUE_SECONDS = 30
SCALE_DOWN_LOAD_PCT = 30
BUILD_TAG = "warehouse_build"


def _sum_credits() -> Column:
    return F.zeroifnull(F.sum("credits_used"))


def _filter_recent(
    query_history_df: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    return query_history_df.where(
        F.col("start_time").between(
            timestamp_ntz_literal(as_of - lookback), timestamp_ntz_literal(as_of)
        )
    )


def _aggregate_usage(query_history_df: DataFrame, time_bucket: Column) -> DataFrame:
    return query_history_df.groupBy(time_bucket, "warehouse_name").agg(
        F.count("*").alias("query_count"),
        _sum_credits().alias("credits"),
        (_sum_credits() * USD_PER_CREDIT).alias("cost_usd"),
    )


def compute_daily_usage(query_history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return query count, credits and cost per day and warehouse over the last 30 days.

    The lookback starts at midnight, so a partial first day never overwrites a stored full day.
    """
    since_midnight = as_of - datetime.combine(as_of.date(), datetime.min.time())
    recent_df = _filter_recent(
        query_history_df, as_of, timedelta(days=BUDGET_DAYS) + since_midnight
    )
    return _aggregate_usage(recent_df, F.to_date("start_time").alias("usage_date"))


def compute_hourly_usage(query_history_df: DataFrame) -> DataFrame:
    """Return query count, credits and cost per hour and warehouse, for batch or streaming input."""
    return _aggregate_usage(
        query_history_df, hour_start("start_time").alias("hour_start")
    )


def compute_budget_status(
    query_history_df: DataFrame, budget_credits: float = BUDGET_CREDITS
) -> DataFrame:
    """Return rolling 30-day budget utilization and cumulative totals for each day with usage."""
    date_window = Window.orderBy(F.unix_date("usage_date"))
    window_credits = F.sum("day_credits").over(
        date_window.rangeBetween(1 - BUDGET_DAYS, 0)
    )
    total_credits = F.sum("day_credits").over(date_window)
    used_pct = 100 * window_credits / budget_credits
    is_healthy = used_pct <= BUDGET_WARNING_PCT
    return (
        query_history_df.groupBy(F.to_date("start_time").alias("usage_date"))
        .agg(_sum_credits().alias("day_credits"))
        .withColumns(
            {
                "window_credits": window_credits,
                "window_cost_usd": window_credits * USD_PER_CREDIT,
                "budget_used_pct": used_pct,
                "status": F.when(is_healthy, "healthy")
                .when(used_pct <= 100, "warning")
                .otherwise("over_budget"),
                "alert_severity": F.when(used_pct >= 100, "critical").when(
                    ~is_healthy, "warning"
                ),
                "total_credits": total_credits,
                "total_cost_usd": total_credits * USD_PER_CREDIT,
            }
        )
    )


def recommend_warehouse_sizing(
    query_history_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Recommend scaling up for long queue times or down for low peak load over the last 7 days."""
    max_load_pct = F.col("max_load_pct")
    return (
        _filter_recent(query_history_df, as_of, timedelta(days=7))
        .where(F.col("warehouse_name").isNotNull())
        .groupBy("warehouse_name", "warehouse_size")
        .agg(
            F.count("*").alias("query_count"),
            F.zeroifnull(F.avg("total_elapsed_time") / 1000).alias("avg_elapsed_sec"),
            F.zeroifnull(F.avg("queued_overload_time") / 1000).alias("avg_queue_sec"),
            F.zeroifnull(F.max("query_load_percent")).alias("max_load_pct"),
        )
        .withColumn(
            "recommendation",
            F.when(F.col("avg_queue_sec") > SCALE_UP_QUEUE_SECONDS, "scale_up")
            .when(
                (max_load_pct < SCALE_DOWN_LOAD_PCT) & (max_load_pct != 0), "scale_down"
            )
            .otherwise("keep_current"),
        )
    )


def compute_run_cost(
    query_history_df: DataFrame, as_of: datetime, tag: str = BUILD_TAG
) -> DataFrame:
    """Return one row with the query count and credits for ``tag`` over the last 30 minutes."""
    return (
        _filter_recent(query_history_df, as_of, timedelta(minutes=30))
        .where(F.col("query_tag") == tag)
        .agg(
            F.lit(tag).alias("query_tag"),
            F.count("*").alias("query_count"),
            _sum_credits().alias("credits_used"),
        )
    )
