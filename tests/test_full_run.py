"""End-to-end CLI tests for the pipeline and related commands."""

import re
import time
from decimal import Decimal

import pytest

from tests.builders import with_load_metadata, write_files, write_inputs
from tests.compare import assert_same_frames, collect_by_key, collect_rows
from tillhouse.bronze.ingest import LINEAGE_LOG, build_load_report, stored_documents
from tillhouse.cli import main
from tillhouse.reports.rankings import top_sellers
from tillhouse.silver.history import read_customer_history
from tillhouse.usage.ledger import COST_LOG_TABLE

ITEMS = "order_items/order_items_export.csv"
LANDING_FILES = {
    ITEMS: (
        "price,order_id,order_item_id,product_id,seller_id,freight_value\n"
        "12.50,old,1,p,s,1\n"
        "7.00,unsent,1,p,s,1\n"
    ),
    "payments/payments_export.csv": "order_id,payment_type,payment_value\nold,boleto,13.50\n",
    "reviews/reviews_export.csv": "review_id\nr1\n",
}


@pytest.fixture
def data_dir(tmp_path):
    write_files(tmp_path / "data" / "landing", LANDING_FILES)
    raw_tables = {
        "raw_orders": with_load_metadata({"order_id": "old", "customer_id": "c"}),
        "raw_order_items": with_load_metadata(
            {"order_id": "old", "order_item_id": "1", "price": "99"}
        ),
        "raw_customers": with_load_metadata(
            {"customer_id": "c", "customer_unique_id": "u"}
        ),
    }
    return write_inputs(tmp_path / "data", raw_tables)


def test_incremental_load_then_merge_and_snapshot(store, data_dir, capsys):
    landing_args = ["--landing", f"{data_dir}/landing", "--store", store.root]
    data_args = ["--data", data_dir, "--store", store.root]
    main(["load", *landing_args, "--feed", "order_items", "--records-per-file", "1"])
    assert "PARTIAL" in capsys.readouterr().out

    main(["watch", *landing_args])
    main(["files", "--store", store.root])
    stdout = capsys.readouterr().out
    assert (
        "PARTIAL" not in stdout
        and stdout.count("SUCCESS") == 2
        and stdout.count("FAILED") == 1
    )

    main(["merge", *data_args])
    prices = collect_by_key(store.read("silver_order_items"), "order_id", "price")
    assert prices == {"old": Decimal("12.50"), "unsent": 7}

    main(["snapshot", *data_args])
    assert collect_by_key(
        read_customer_history(store), "customer_id", "is_current"
    ) == {"c": True}


def test_job_sql_and_measure_commands_read_from_store(
    spark, odd_warehouse, empty_dir, tmp_path
):
    def run_command(*args: str):
        output_path = str(tmp_path / args[0])
        path_args = [
            "--data",
            empty_dir,
            "--store",
            odd_warehouse.store.root,
            "--output",
            output_path,
        ]
        assert main([*args, *path_args]) == 0
        return spark.read.parquet(output_path)

    sellers_df = odd_warehouse.table("dim_sellers")
    assert_same_frames(run_command("job", "top_sellers"), top_sellers(sellers_df))
    sql_df = run_command(
        "sql", "SELECT count_if(year(order_date_key) = 2018) AS n FROM fact_orders"
    )
    measure_df = run_command("measure", "total_orders", "--where", "year_number=2018")
    assert collect_rows(sql_df) == collect_rows(measure_df) != [(0,)]


def test_jobs_command_lists_job_descriptions(capsys):
    main(["jobs"])
    assert "The ten sellers with the highest revenue." in capsys.readouterr().out
