"""Global and per-group top-N selection, and deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in a leading ``list_rank`` column.

    Each task keeps its local top ``n``, so only those rows reach the global sort.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(rank.alias("list_rank"), "*")


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], n: int, order: Sequence[Column], rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 without ties.

    Spark also applies limits of up to 1000 before the shuffle (a partial ``WindowGroupLimit``),
    so even a heavily skewed group shuffles at most ``n`` rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``order_cols`` descending with nulls last."""
    latest_first = [F.desc_nulls_last(name) for name in order_cols]
    return get_top_n_per_group(df, keys, 1, latest_first, "_age").drop("_age")
