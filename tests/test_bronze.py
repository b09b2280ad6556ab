import csv
import io
import re

import pytest

from tests.builders import (
    FEBRUARY,
    JANUARY,
    Stopped,
    FailingStore,
    landing_table,
)
from tests.compare import collect_by_key, collect_records, collect_rows
from tillhouse.bronze import ingest, queries
from tillhouse.sources.feeds import FEEDS

PAYMENTS = "payments/payments_export_1.csv"
BROKEN = "payments/payments_export_2.csv"
SELLERS = "sellers/sellers_export.csv"
HEADER = "order_id,payment_type,payment_value"
FILES = {
    PAYMENTS: [HEADER, "o1,boleto,1", "o1,boleto,1", "o2,voucher,2"],
    # Intentionally malformed so that it fails header validation.
    BROKEN: ["not a header", "at all"],
    SELLERS: [",".join(FEEDS["sellers"].fields), "s1,123,,VL"],
}


def stored_rows(store) -> list[tuple]:
    return sorted(
        collect_rows(ingest.stored_documents(store).select("source_file", "source_row"))
    )


def test_loads_only_selected_feed_and_reload_adds_no_duplicates(spark, store):
    landing_df = landing_table(spark, FILES)
    first_load_df = ingest.load_files(landing_df, store, JANUARY, feeds=["payments"])
    assert collect_by_key(first_load_df, "source_file", "status", "rows_loaded") == {
        PAYMENTS: ("SUCCESS", 3),
        BROKEN: ("FAILED", 0),
    }
    assert (
        "payment_value"
        in collect_by_key(first_load_df, "source_file", "error_message")[BROKEN]
    )

    second_load_df = ingest.load_files(landing_df, store, FEBRUARY)
    assert collect_by_key(second_load_df, "source_file", "rows_loaded") == {
        PAYMENTS: 0,
        BROKEN: 0,
        SELLERS: 1,
    }
    assert stored_rows(store) == [
        (PAYMENTS, 1),
        (PAYMENTS, 2),
        (PAYMENTS, 3),
        (SELLERS, 1),
    ]
    assert collect_by_key(
        store.read(ingest.VALIDATION_LOG), "table_name", "row_count", "is_valid"
    ) == {
        "bronze_payments": (3, True),
        "bronze_sellers": (1, True),
    }
    assert set(collect_rows(ingest.get_completed_files(store))) == {
        (PAYMENTS, JANUARY),
        (SELLERS, JANUARY),
    }


def test_load_report_includes_unlogged_rows_from_interrupted_load(spark, store):
    landing_df = landing_table(spark, FILES)
    ingest.load_files(landing_df, store, JANUARY, records_per_file=1)
    with pytest.raises(Stopped):
        failing_store = FailingStore(store, ingest.LINEAGE_LOG, 1)
        ingest.load_files(
            landing_df, failing_store, JANUARY, ["payments"], records_per_file=1
        )
    report_df = ingest.build_load_report(store)
    assert collect_by_key(report_df, *report_df.columns) == {
        PAYMENTS: ("bronze_payments", 2, "IN_PROGRESS", None, None, 1, 2, 1),
        BROKEN: ("bronze_payments", 2, "IN_PROGRESS", None, None, 0, 0, 1),
        SELLERS: ("bronze_sellers", 1, "SUCCESS", 1, None, 1, 1, 0),
    }


def test_load_resumes_for_appended_file_and_fails_for_rewritten_file(spark, store):
    rows_by_scenario = {
        "grown": ["o1,a,1", "o2,a,1", "o3,a,1", "o4,a,1"],
        "mended_ahead": ["o1,a,1", "o2,a,1", "o3,a,9"],
        "replaced": ["o4,a,1", "o5,a,1", "o6,a,1"],
        "shrunk": ["o1,a,1"],
    }
    updated_files = {
        f"payments/payments_export_{name}": [HEADER, *rows]
        for name, rows in rows_by_scenario.items()
    }
    initial_files = dict.fromkeys(updated_files, [HEADER, "o1,a,1", "o2,a,1", "o3,a,1"])
    ingest.load_files(
        landing_table(spark, initial_files), store, JANUARY, records_per_file=2
    )
    lineage_df = ingest.load_files(
        landing_table(spark, updated_files, FEBRUARY), store, FEBRUARY
    )
    outcomes = collect_by_key(
        lineage_df, "source_file", "status", "rows_total", "error_message"
    )
    assert [outcomes[path] for path in updated_files] == [
        ("SUCCESS", 4, None),
        ("SUCCESS", 3, None),
        *[("FAILED", 2, ingest.REWRITTEN_FILE_ERROR)] * 2,
    ]


def test_batched_load_has_no_gaps_or_overlaps_across_blocks(spark, store):
    landing_df = landing_table(
        spark, {PAYMENTS: [HEADER, *[f"o{row},a,1" for row in range(1, 5001)]]}
    )
    for batch_size in (1638, 1, None):
        ingest.load_files(landing_df, store, JANUARY, records_per_file=batch_size)
    loaded_df = ingest.as_raw_table(ingest.stored_documents(store), FEEDS["payments"])
    assert collect_by_key(loaded_df, "source_row", "order_id") == {
        row: f"o{row}" for row in range(1, 5001)
    }


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_approx_cardinality_is_within_tolerance_of_exact_profile(spark, request, data):
    data_dir = request.getfixturevalue(data)
    approx_df = queries.bronze_cardinality_approx(spark, data_dir)
    exact_df = queries.bronze_profile(spark, data_dir)
    for stats in collect_records(
        approx_df.join(exact_df, ["table_name", "column_name"], "full")
    ):
        assert stats["non_null_count"] == stats["total_rows"] - stats["null_count"]
        assert stats["approx_distinct"] == pytest.approx(
            stats["distinct_count"], rel=0.05, abs=2
        )
