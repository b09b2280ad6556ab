"""Helpers for aggregating by calendar period, with grand totals and gap filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label
from tillhouse.operators.frames import create_literal_df

OVERALL = "ALL"


def explode_periods(df: DataFrame, *labels: Column) -> DataFrame:
    """Explode each row into one row per ``period``: ``ALL`` and each non-null label.

    Group by ``period`` immediately so partial aggregation combines the copies before the shuffle.
    """
    periods = F.explode(F.array(F.lit(OVERALL), *labels))
    return df.withColumn("period", periods).where(F.col("period").isNotNull())


def explode_month_and_overall(df: DataFrame, date_col: str) -> DataFrame:
    """Emit each row for its month and for ``ALL``. Rows with a null date appear only in ``ALL``."""
    return explode_periods(df, month_label(date_col))


def ensure_overall_row(summary: DataFrame) -> DataFrame:
    """Ensure the summary has an ``ALL`` row, even for empty input, and fill null metrics with 0."""
    overall = create_literal_df(summary.sparkSession, [[OVERALL]], "period string")
    return summary.join(overall, "period", "full").fillna(0)


def fill_date_gaps(df: DataFrame, date_col: str, unit: str) -> DataFrame:
    """Add a row of nulls for each missing ``day`` or ``month`` between the first and last dates.

    ``df`` must have at most one row per day or month start, so the date range bounds its size.
    """
    step = F.expr(f"interval 1 {unit}")
    span_end = F.coalesce(
        F.lead(date_col).over(Window.orderBy(date_col)) - step, date_col
    )
    metric_cols = [name for name in df.columns if name != date_col]
    return (
        df.withColumn("_span", F.sequence(date_col, span_end, step))
        .select(F.posexplode("_span").alias("_offset", date_col), *metric_cols)
        .select(
            date_col,
            *[
                F.when(F.col("_offset") == 0, F.col(name)).alias(name)
                for name in metric_cols
            ],
        )
    )
