"""Hourly credit metering from a stream of completed queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.store import Store
from tillhouse.streaming.runner import start_stream, state_partitions
from tillhouse.usage.costs import compute_hourly_usage

HOURLY_USAGE_TABLE = "hourly_usage"
STATE_PARTITIONS = 8


def meter_hourly_usage(
    query_history_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts running totals for the hours and warehouses in each micro-batch.

    There is no watermark, because late-arriving queries must still be billed. The state stays
    small: it grows by one row per hour and warehouse, not per query.
    """

    def process_batch(totals_df: DataFrame, _: int) -> None:
        store.upsert(HOURLY_USAGE_TABLE, totals_df, ["hour_start", "warehouse_name"])

    with state_partitions(query_history_df.sparkSession, STATE_PARTITIONS):
        return start_stream(
            compute_hourly_usage(query_history_df),
            store,
            HOURLY_USAGE_TABLE,
            process_batch,
            trigger_interval,
        )
