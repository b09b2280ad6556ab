"""Check query plans for the optimizations that keep jobs fast on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import FEBRUARY, JANUARY, landing_table
from tests.compare import assert_same_frames, collect_rows
from tillhouse.bronze import ingest
from tillhouse.measures.api import evaluate
from tillhouse.measures.periods import YTD
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.catalog import GOLD_TABLES
from tillhouse.plans.jobs import JOBS
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.column_tests import unique
from tillhouse.reports import queries as reports
from tillhouse.silver import tables
from tillhouse.sources.paths import SharedPath
from tillhouse.sources.store import Store


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, modelled, plan_of
):
    for name, job in JOBS.items():
        if job.__module__ == reports.__name__:
            plan = plan_of(job(spark, modelled.data_dir, store=modelled.store))
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython", plan
            ), name


def test_report_on_raw_tables_prunes_unused_tables_and_columns(spark, odd_dir, plan_of):
    plan = plan_of(reports.order_status_totals(spark, odd_dir))
    assert "raw_payments" in plan
    assert not re.search("raw_reviews|freight_value|order_approved_at|md5", plan)


@pytest.mark.parametrize("name", ["top_sellers", "category_revenue_rank"])
def test_item_reports_skip_unnecessary_orders_join(spark, odd_dir, plan_of, name):
    assert "raw_orders" not in plan_of(JOBS[name](spark, odd_dir))


def test_partial_deduplication_runs_before_single_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(Warehouse(spark, odd_dir).table("silver_orders"))
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_dashboard_filters_are_pushed_down_to_scan(spark, odd_warehouse, plan_of):
    cards = reports.dashboard_cards(
        spark, odd_warehouse.data_dir, store=odd_warehouse.store
    )
    assert "GreaterThanOrEqual(order_date_key,2016-10-15)" in plan_of(cards)


def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS text"
    )
    joined = join_lookup(df, df.groupBy("key").count(), "key")
    result = joined.groupBy("key").agg(F.max("text"), F.max("count"))
    assert len(result.collect()) == 60_001
    assert "skew=true" in plan_of(result)


def test_unfiltered_trend_does_not_scan_customers(spark, odd_dir, plan_of):
    assert "raw_customers" not in plan_of(
        reports.dashboard_billed_trend(spark, odd_dir)
    )


def test_ytd_active_customers_are_aggregated_before_calendar_join(
    odd_warehouse, plan_of
):
    plan = plan_of(
        evaluate(odd_warehouse, ["active_customers"], ["date_key"], period=YTD)
    )
    after_join, _ = plan.split("BroadcastHashJoin")
    assert "customer_key" not in after_join and "member" not in after_join


def test_gold_tables_reuse_order_items_and_match_standalone_builds(
    spark, store, odd_warehouse, plan_of, monkeypatch
):
    silver_store = Store(spark, odd_warehouse.store.root)
    plans = {}

    def capture_plan_and_redirect_write(name: str, df):
        plans[name] = plan_of(df)
        return store.overwrite(name, df)

    monkeypatch.setattr(silver_store, "overwrite", capture_plan_and_redirect_write)
    monkeypatch.setattr("tillhouse.session.MAX_CONCURRENT_JOBS", 1)
    warehouse = Warehouse(spark, odd_warehouse.data_dir, silver_store)
    warehouse.publish_gold()
    for name in GOLD_TABLES:
        assert not re.search(
            r"silver_order_items|Expand|count\(distinct", plans[name]
        ), name
    for name in [*GOLD_TABLES, "silver_order_items"]:
        assert_same_frames(warehouse.table(name), odd_warehouse.table(name))


@pytest.mark.parametrize("cells", [1, 1 << 19])
def test_uniqueness_check_is_exact_and_filters_before_shuffle(
    spark, store, empty_dir, plan_of, monkeypatch, cells
):
    monkeypatch.setattr("tillhouse.operators.repeats._FILTER_CELLS", cells)
    store.overwrite(
        "t", spark.range(0, 1200, 1, 2).selectExpr("string(id % 1000) AS name")
    )
    duplicates = unique("t", "name").failing_rows(Warehouse(spark, empty_dir, store))
    _, before_shuffle = plan_of(duplicates).split("Exchange hashpartitioning(name")
    assert re.search("BroadcastHashJoin.*LeftSemi", before_shuffle)
    assert dict(collect_rows(duplicates)) == {str(i): 2 for i in range(200)}


def test_loading_new_files_does_not_read_existing_bronze_data(
    spark, store, monkeypatch
):
    lines = ["order_id,payment_type,payment_value", "o,boleto,1"]
    ingest.load_files(
        landing_table(spark, {"payments/payments_export_1.csv": lines}), store, JANUARY
    )
    monkeypatch.setattr(
        ingest, "stored_documents", lambda _: pytest.fail("Bronze was opened")
    )
    new_lines = landing_table(spark, {"payments/payments_export_2.csv": lines})
    lineage = ingest.load_files(new_lines, store, FEBRUARY)
    assert collect_rows(lineage.select("status", "rows_total")) == [("SUCCESS", 1)]


def test_directory_listing_avoids_a_py4j_call_per_entry(spark, tmp_path, monkeypatch):
    names = [f"write={number:03d} 100% é" for number in range(100)]
    for name in names:
        (tmp_path / name).mkdir()
    directory = SharedPath(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    original_send, commands = client.send_command, []

    def record_command(command: str, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_command)
    assert directory.child_names() == names
    assert 0 < sum(command.startswith("c\n") for command in commands) < 20
