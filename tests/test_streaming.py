"""Test that streaming results match batch results regardless of arrival order or failure point."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FEBRUARY,
    FailingStore,
    arrow_table,
    file_lines,
    with_load_metadata,
)
from tests.compare import (
    assert_same_frames,
    assert_same_rows,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tillhouse.bronze.ingest import LINEAGE_LOG, stored_documents
from tillhouse.sources.inputs import stream_input
from tillhouse.streaming.bronze import ingest_line_files
from tillhouse.streaming.sellers import (
    CURRENT_LINES_TABLE,
    read_seller_totals,
    track_seller_totals,
)
from tillhouse.streaming.silver import upsert_silver
from tillhouse.streaming.usage import (
    HOURLY_USAGE_TABLE,
    STATE_PARTITIONS,
    meter_hourly_usage,
)

HEADER = "order_id,payment_type,payment_value"


@pytest.fixture
def odd_stream(spark, odd_dir, tmp_path):
    """Return a factory that streams an edge-case table as three files, one per micro-batch."""

    def create_stream(name: str):
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        input_dir = tmp_path / name
        input_dir.mkdir()
        for part in range(3):
            pq.write_table(table[part::3], input_dir / f"{part}.parquet")
        return stream_input(spark, str(input_dir), name, files_per_batch=1)

    return create_stream


def run_with_failure(start_query, store, table: str, after_writes: int) -> None:
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query(FailingStore(store, table, after_writes)).awaitTermination()
    start_query(store).awaitTermination()


@pytest.mark.parametrize(
    "table, inputs",
    [
        ("silver_orders", ["raw_orders", "raw_order_items"]),
        ("silver_payments", ["raw_payments"]),
    ],
)
def test_streaming_silver_matches_batch_rebuild(
    store, odd_stream, odd_warehouse, table, inputs
):
    streams = {name: odd_stream(name) for name in inputs}
    run_with_failure(
        lambda target: upsert_silver(table, streams, target), store, table, 1
    )
    assert_same_frames(
        store.read(table).drop("merge_action"), odd_warehouse.table(table)
    )


@pytest.mark.parametrize("batches_done", [0, 1])
def test_seller_totals_are_idempotent_on_batch_replay(
    store, odd_stream, odd_warehouse, batches_done
):
    order_items = odd_stream("raw_order_items")
    run_with_failure(
        lambda target: track_seller_totals(order_items, target),
        store,
        CURRENT_LINES_TABLE,
        batches_done,
    )
    totals = read_seller_totals(store)
    sellers_with_sales = odd_warehouse.table("dim_sellers").where(
        "total_items_sold > 0"
    )
    assert_same_frames(totals, sellers_with_sales.select(*totals.columns))


def test_correction_reassigns_order_item_to_another_seller(spark, store, tmp_path):
    item_key = {"order_id": "o", "order_item_id": "1"}
    original = with_load_metadata(dict(item_key, seller_id="wrong", price="10"))
    corrected = with_load_metadata(
        dict(item_key, seller_id="right", price="12"), loaded_at=FEBRUARY
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    steps = [(original, "wrong", 10), (corrected, "right", 12), (original, "right", 12)]
    for i, (records, seller, revenue) in enumerate(steps):
        pq.write_table(
            arrow_table("raw_order_items", records), input_dir / f"{i}.parquet"
        )
        stream = stream_input(
            spark, str(input_dir), "raw_order_items", files_per_batch=1
        )
        track_seller_totals(stream, store).awaitTermination()
        assert collect_rows(read_seller_totals(store)) == [(seller, 1, 1, revenue)]


def test_hourly_usage_counts_late_arriving_queries_once(
    store, odd_stream, odd_warehouse
):
    queries = odd_stream("query_history")
    run_with_failure(
        lambda target: meter_hourly_usage(queries, target), store, HOURLY_USAGE_TABLE, 1
    )
    credits = defaultdict(list)
    for record in collect_records(odd_warehouse.table("query_history")):
        hour = record["start_time"].replace(minute=0, second=0, microsecond=0)
        credits[hour, record["warehouse_name"]].append(record["credits_used"] or 0.0)
    usage = store.read(HOURLY_USAGE_TABLE)[
        ["hour_start", "warehouse_name", "query_count", "credits"]
    ]
    assert_same_rows(
        collect_rows(usage),
        [(*key, len(vals), sum(vals)) for key, vals in credits.items()],
    )


def test_usage_state_partition_count_ignores_session_shuffle_setting(
    spark, store, odd_stream, configure
):
    configure({"spark.sql.shuffle.partitions": 500})
    streaming_query = meter_hourly_usage(odd_stream("query_history"), store)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    streaming_query.awaitTermination()
    assert (
        streaming_query.lastProgress.stateOperators[0].numShufflePartitions
        == STATE_PARTITIONS
    )


def test_line_files_load_exactly_once_and_respect_batch_size(store, tmp_path):
    paths = [f"payments/payments_export_{i}.csv" for i in range(3)]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, path in enumerate(paths):
        lines = file_lines({path: [HEADER, "o1,boleto,1"]})
        pq.write_table(arrow_table("landing_lines", lines), input_dir / f"{i}.parquet")
    run_with_failure(
        lambda target: ingest_line_files(target, str(input_dir), 2),
        store,
        LINEAGE_LOG,
        1,
    )

    documents = stored_documents(store)
    assert collect_by_key(documents, "source_file", "source_row") == dict.fromkeys(
        paths, 1
    )
    batch_counts = documents.groupBy("ingestion_timestamp").count()
    assert [file_count for _, file_count in sorted(collect_rows(batch_counts))] == [
        2,
        1,
    ]
