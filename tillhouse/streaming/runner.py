"""Helpers for starting streaming queries that write micro-batches to a store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.store import Store

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Process all available data and stop, or trigger at interval ``every`` (e.g. "5 minutes").

    The checkpoint is kept in the store under the job's ``name``, so a restart resumes where the
    last run ended. Spark replays any uncommitted batch, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Permanently pin streams first started in this block to ``count`` state store partitions.

    The default is the session's shuffle partition count. Each partition writes files every batch.
    """
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
