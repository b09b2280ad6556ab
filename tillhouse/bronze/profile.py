"""Column profiling for raw tables. All columns of a table are profiled in a single scan.

For JSON document tables, the top-level document keys are treated as columns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.bronze.audit import record_columns
from tillhouse.functions.numbers import money_per
from tillhouse.functions.parsing import parse_json_document
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.frames import create_literal_df, summarize_tables, union_all


def profile_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null counts, exact distinct counts and string lengths of each field's raw values."""
    row_counts = summarize_tables(tables, lambda _: [F.count("*").alias("total_rows")])
    null_count = F.col("total_rows") - F.col("filled")
    return (
        union_all(
            _with_table_name(name, _unpivot_fields(df)) for name, df in tables.items()
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("value").alias("occurrences"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("occurrences").alias("filled"),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
        )
        .join(row_counts, "table_name")
        .select(
            "table_name",
            "column_name",
            "total_rows",
            null_count.alias("null_count"),
            money_per(null_count * 100, "total_rows")
            .cast("decimal(5,2)")
            .alias("null_rate"),
            "distinct_count",
            "min_length",
            "max_length",
        )
    )


def estimate_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct counts to within 5%, shuffling only one sketch per field and task."""
    return union_all(
        _with_table_name(name, _estimate_field_cardinality(df))
        for name, df in tables.items()
    )


def _with_table_name(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), "*")


def _unpivot_fields(df: DataFrame) -> DataFrame:
    """Unpivot each record into one (``column_name``, ``value``) row per field."""
    if "raw_data" in df.columns:
        keys = F.explode(F.array_distinct(F.map_keys("document"))).alias("column_name")
        return (
            df.select(parse_json_document("raw_data").alias("document"))
            .select("document", keys)
            .select(
                "column_name", F.col("document")[F.col("column_name")].alias("value")
            )
        )
    fields = record_columns(df)
    # Null placeholders keep every field in the output for an empty table without affecting counts.
    placeholders = create_literal_df(
        df.sparkSession, [[field] for field in fields], "column_name string"
    )
    return union_all([df.unpivot([], fields, "column_name", "value"), placeholders])


def _estimate_field_cardinality(df: DataFrame) -> DataFrame:
    if "raw_data" in df.columns:
        return (
            _unpivot_fields(df)
            .groupBy("column_name")
            .agg(*_cardinality_aggregates("value"))
        )
    field_stats = [
        F.struct(F.lit(field).alias("column_name"), *_cardinality_aggregates(field))
        for field in record_columns(df)
    ]
    return df.agg(F.array(*field_stats).alias("fields")).select(F.inline("fields"))


def _cardinality_aggregates(column: str) -> list[Column]:
    return [
        F.count(column).alias("non_null_count"),
        F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
    ]
