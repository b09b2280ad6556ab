"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize_tables(
    tables: Mapping[str, DataFrame],
    build_aggregates: Callable[[DataFrame], Sequence[Column]],
) -> DataFrame:
    """Return one row of aggregates per table, including empty ones, with its ``table_name``."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), *build_aggregates(df))
        for name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from a literal embedded in the query plan.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows it is small.
    """
    columns = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
