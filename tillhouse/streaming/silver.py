"""Streaming upserts from raw records into Silver tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.frames import union_all
from tillhouse.plans.catalog import SILVER_TABLES
from tillhouse.silver.incremental import merge_batch
from tillhouse.sources.store import Store
from tillhouse.streaming.runner import start_stream


def upsert_silver(
    table_name: str,
    raw_streams: Mapping[str, DataFrame],
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts into Silver table ``table_name`` from its raw input streams.

    The stored table is the only state, and the latest load timestamps take precedence. No
    watermark is needed, late records are always accepted, and the result is unaffected by arrival
    order or replayed batches.
    """
    spec = SILVER_TABLES[table_name]
    primary_stream, *secondary_streams = (
        raw_streams[raw_table] for raw_table in spec.inputs
    )
    # Secondary streams only contribute keys, so their rows have a null ingestion timestamp.
    combined_stream = union_all(
        [primary_stream, *(stream.select(*spec.key) for stream in secondary_streams)]
    )
    is_key_only = F.col("ingestion_timestamp").isNull()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        key_dfs = [batch_df.where(is_key_only) for _ in secondary_streams]
        merge_batch(
            store, table_name, spec.build(batch_df.where(~is_key_only), *key_dfs)
        )

    return start_stream(
        combined_stream, store, table_name, process_batch, trigger_interval
    )
