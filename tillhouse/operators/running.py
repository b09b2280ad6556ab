"""Distributed running totals and row numbers for data too large to sort in one task.

An unpartitioned window, or a skewed window partition, runs in a single task. These operators split
the sort order into blocks, process them in parallel, and add the offset from preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

_BLOCK_BITS = 14
# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def get_block_id(int_value: Column) -> Column:
    """Return a block ID for ``add_running_totals``, with 16,384 consecutive integers per block."""
    return F.shiftright(int_value, _BLOCK_BITS)


def add_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order: Sequence[Column],
    block: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each value.

    Both are computed per ``within`` group. ``order`` must have no ties within a group, and
    ``block`` must be non-decreasing in that order. No task sorts more than one block at a time,
    and the cross-block step processes only one aggregate row per block.
    """
    blocked_df = df.withColumn("_block", F.struct(*within, block.alias("_position")))
    group_window = Window.partitionBy(*[f"_block.{name}" for name in within]).orderBy(
        "_block._position"
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocked_df.groupBy("_block")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "_block",
            *[
                F.sum(name).over(preceding_blocks).alias(f"_before_{name}")
                for name in values
            ],
            *[F.sum(name).over(all_blocks).alias(f"total_{name}") for name in values],
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"_before_{name}")
        + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        blocked_df.join(offsets, "_block")
        .withColumns(running_totals)
        .drop("_block", *[f"_before_{name}" for name in values])
    )


def add_row_numbers(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``row_position`` (1 to n in ascending order) and ``total_rows`` for any sort key.

    Each range partition forms a block. The input partition ID breaks ties, so heavily duplicated
    rows are still distributed across tasks. Range boundaries are sampled, so the sorted rows are
    materialized before they are counted.
    """
    sort_keys = [*order, "_origin"]
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*df.columns, F.monotonically_increasing_id().alias("_place")),
        HIGH_COMPRESSION_CODEC,
    ).withColumn("_block", F.shiftright("_place", _INDEX_BITS))
    block_window = Window.orderBy("_block")
    all_blocks = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sorted_df.groupBy("_block")
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            "_block",
            (F.sum("rows").over(block_window) - F.col("last_place")).alias("_shift"),
            F.sum("rows").over(all_blocks).alias("total_rows"),
        )
    )
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of table size.
    return sorted_df.join(F.broadcast(offsets), "_block").select(
        *df.columns,
        (F.col("_place") + F.col("_shift")).alias("row_position"),
        "total_rows",
    )
