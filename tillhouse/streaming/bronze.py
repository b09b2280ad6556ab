"""Streaming ingestion of CSV files into Bronze.

Each micro-batch goes through the batch loader, which skips data already in Bronze, so replaying
a batch after a restart is idempotent. Files that fail to load are logged and skipped.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.bronze.ingest import load_files
from tillhouse.clock import utc_now
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.landing import stream_landing_folder
from tillhouse.sources.records import whole_records
from tillhouse.sources.scratch import materialized
from tillhouse.sources.store import Store
from tillhouse.streaming.runner import start_stream


def ingest_folder(
    store: Store,
    folder: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Ingest new files from a landing folder. Files must be moved into place atomically."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with whole_records(batch_df) as records_df, materialized(
            records_df
        ) as lines_df:
            load_files(lines_df, store, clock())

    stream_df = stream_landing_folder(store.spark, folder, files_per_batch)
    return start_stream(stream_df, store, "landing_folder", load_batch, every)


def ingest_line_files(
    store: Store,
    folder: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Ingest Parquet files with the ``landing_lines`` schema. Each export must arrive complete."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df) as lines_df:
            load_files(lines_df, store, clock())

    stream_df = stream_input(store.spark, folder, "landing_lines", files_per_batch)
    return start_stream(stream_df, store, "landing_lines", load_batch, every)
