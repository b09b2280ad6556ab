import json

from tests.builders import FEBRUARY, raw_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import anomalies, column_tests, repair
from tillhouse.quality.health import MIN_ROWS, failed_checks, run_health_checks


def test_each_column_test_type_counts_and_stores_failures(spark, store, empty_dir):
    rows = [("a", "p", 1), ("a", "gone", 9), (None, None, None), (None, "p", 0)]
    store.overwrite(
        "child",
        create_literal_df(spark, rows, "id string, parent_id string, score int"),
    )
    store.overwrite("parent", create_literal_df(spark, [("p",), (None,)], "id string"))
    suite = [
        *column_tests.unique_key("child", "id"),
        column_tests.relationship("child", "parent_id", "parent", "id"),
        column_tests.between("child", "score", 0, 9),
        column_tests.accepted_values("child", "score", [1]),
    ]
    results = column_tests.run_suite(Warehouse(spark, empty_dir, store), "own", suite)
    assert collect_by_key(results, "test_name", "failures", "status") == {
        "unique": (2, "warn"),
        "not_null": (2, "warn"),
        "relationships": (1, "warn"),
        "between": (0, "pass"),
        "accepted_values": (2, "warn"),
    }
    failure = (
        store.read("own_test_failures").where("test_name = 'relationships'").first()
    )
    assert json.loads(failure.failing_row) == {
        "id": "a",
        "parent_id": "gone",
        "score": 9,
    }


def test_outlier_threshold_is_exclusive(spark):
    def get_outliers(values, threshold):
        df = create_literal_df(spark, [(value,) for value in values], "amount int")
        return collect_by_key(
            anomalies.find_outliers(df, "amount", threshold), "amount", "z_score"
        )

    assert get_outliers([-2, 0, 2, None], 0.5) == {-2: -1.0, 2: 1.0}
    assert (
        get_outliers([-2, 0, 2], 1)
        == get_outliers([5, 5, 5], 0)
        == get_outliers([5], 0)
        == {}
    )


def test_distribution_shift_flags_mean_drift_high_variance_and_low_row_count(spark):
    groups = {"steady": [9, 11], "moved": [13, 13], "wider": [5, 15], "thin": [10]}
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    df = create_literal_df(spark, rows, "name string, amount int")
    results = anomalies.detect_distribution_shift(
        df, "amount", 10, 1, by=["name"], min_rows=2
    )
    assert collect_by_key(results, "name", "failed") == {
        name: name != "steady" for name in groups
    }


def test_empty_warehouse_fails_all_but_the_orphan_check(spark, empty_dir):
    results = run_health_checks(Warehouse(spark, empty_dir))
    assert failed_checks(results) == [
        "freshness",
        *[f"rows_{name}" for name in sorted(MIN_ROWS)],
    ]


def test_delete_duplicates_removes_no_rows_on_rerun(spark, store):
    latest_record = {
        "order_id": "o",
        "order_status": "new",
        "ingestion_timestamp": FEBRUARY,
    }
    orders = raw_table(
        spark, "orders", latest_record, {"order_id": "o", "order_status": "old"}, {}
    )
    store.overwrite("orders", orders.union(orders))
    for removed_count in (3, 0):
        repair.delete_duplicates(store, "orders", "order_id")
        deduplicated = collect_rows(
            store.read("orders").select("order_id", "order_status", "removed_rows")
        )
        assert_same_rows(
            deduplicated,
            [("o", "new", removed_count), (None, None, 0), (None, None, 0)],
        )


def test_pad_short_zips_repairs_no_rows_on_rerun(spark, store):
    locations = create_literal_df(
        spark, [("",), (" 1",), ("123456",), (None,)], "zip string"
    )
    store.overwrite("places", locations)
    for was_repaired in (True, False):
        repair.pad_short_zips(store, "places", "zip")
        zips = collect_by_key(store.read("places"), "zip", "was_repaired")
        assert zips == {
            "00000": was_repaired,
            "000 1": was_repaired,
            "123456": False,
            None: False,
        }
