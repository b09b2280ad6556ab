"""Reusable data quality checks. Each returns the failing rows, or a result per group."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.audit import STALE_AFTER_HOURS
from tillhouse.functions.dates import hours_crossed, timestamp_ntz_literal
from tillhouse.functions.numbers import mean, ratio
from tillhouse.operators.frames import summarize_tables
from tillhouse.operators.joins import join_lookup


def find_outliers(df: DataFrame, column: str, max_z_score: float = 3) -> DataFrame:
    """Return rows whose absolute ``z_score`` (using sample stddev) exceeds ``max_z_score``."""
    moments = F.struct(
        mean(column).alias("mean"), F.stddev_samp(column).alias("deviation")
    )
    z_score = ratio(F.col(column) - F.col("_moments.mean"), "_moments.deviation")
    return (
        df.withColumn("_moments", df.agg(moments).scalar())
        .select(*df.columns, z_score.alias("z_score"))
        .where(F.abs("z_score") > max_z_score)
    )


def detect_distribution_shift(
    df: DataFrame,
    column: str,
    baseline_mean: float,
    baseline_stddev: float,
    by: Sequence[str] = (),
    max_z_score: float = 2,
    max_stddev_ratio: float = 3,
    min_rows: int = 100,
) -> DataFrame:
    """Flag each group as ``failed`` on mean drift, increased variance or too small a sample."""
    z_score = F.abs(F.col("current_mean") - baseline_mean) / baseline_stddev
    stddev_ratio = F.col("current_stddev") / baseline_stddev
    failed = (
        (z_score > max_z_score)
        | (stddev_ratio > max_stddev_ratio)
        | (F.col("row_count") < min_rows)
    )
    return (
        df.groupBy(*by)
        .agg(
            F.count(column).alias("row_count"),
            mean(column).alias("current_mean"),
            F.stddev_samp(column).alias("current_stddev"),
        )
        .withColumns(
            {
                "mean_z_score": z_score,
                "stddev_ratio": stddev_ratio,
                "failed": failed.eqNullSafe(True),
            }
        )
    )


def detect_freshness_anomalies(
    tables: Mapping[str, DataFrame],
    column: str,
    as_of: datetime,
    max_age_hours: int = STALE_AFTER_HOURS,
    business_hours: tuple[int, int] = (6, 23),
) -> DataFrame:
    """Flag each table as ``failed`` if it is stale or has too many off-hours rows.

    Off-hours rows from the last seven days may make up at most 10% of the table's total rows.
    """
    is_recent = F.col(column) >= timestamp_ntz_literal(as_of - timedelta(days=7))
    row_count = F.count("*")
    latest_timestamp = F.max(column)
    age_hours = hours_crossed(latest_timestamp, timestamp_ntz_literal(as_of))
    off_hours_count = F.count_if(is_recent & ~F.hour(column).between(*business_hours))
    metrics = [
        row_count.alias("total_records"),
        latest_timestamp.alias("latest_record"),
        age_hours.alias("hours_since_latest"),
        off_hours_count.alias("off_hours_count"),
        ((age_hours > max_age_hours) | (off_hours_count * 10 > row_count))
        .eqNullSafe(True)
        .alias("failed"),
    ]
    return summarize_tables(tables, lambda _: metrics)


def find_orphans(
    df: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no match in ``parent_df``.

    Filter either input first to narrow the check.
    """
    parent_keys = parent_df.select(F.col(parent_key).alias(column))
    non_null_df = df.where(F.col(column).isNotNull())
    return join_lookup(non_null_df, parent_keys, column, "anti").select(*df.columns)


def find_out_of_order_events(
    df: DataFrame, earlier_column: str, later_column: str
) -> DataFrame:
    """Return rows where ``later_column`` is strictly before ``earlier_column``."""
    return df.where(F.col(later_column) < F.col(earlier_column))


def find_duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated value combinations of ``columns``, with their ``row_count``."""
    return (
        df.groupBy(*columns).agg(F.count("*").alias("row_count")).where("row_count > 1")
    )
