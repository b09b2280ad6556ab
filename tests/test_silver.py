from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import APRIL, FEBRUARY, JANUARY, MARCH, raw_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tillhouse.silver import tables
from tillhouse.silver.history import read_customer_history, snapshot_customers


def test_deduplication_keeps_latest_record_without_merging_fields(spark):
    orders = raw_table(
        spark,
        "orders",
        {"order_id": "by time", "customer_id": "new", "ingestion_timestamp": FEBRUARY},
        {
            "order_id": "by time",
            "customer_id": "old",
            "source_file": "z",
            "order_status": "x",
        },
        {"order_id": "by file", "customer_id": "new", "source_file": "b.csv"},
        {"order_id": "by file", "customer_id": "old"},
        {"order_id": "", "customer_id": "old"},
        {"order_id": "", "customer_id": "new", "order_status": " shipped "},
        {"order_id": None, "customer_id": "lost"},
    )
    items = raw_table(
        spark, "order_items", {"order_id": "by file"}, {"order_id": "unsent"}, {}
    )
    cleaned = tables.orders(orders, items)
    assert collect_by_key(
        cleaned, "order_id", "customer_id", "order_status", "is_inferred"
    ) == {
        "by time": ("new", None, 0),
        "by file": ("new", None, 0),
        "": ("new", "SHIPPED", 0),
        "unsent": ("UNKNOWN", "UNAVAILABLE", 1),
    }


def test_delivery_performance_uses_seconds_and_duration_uses_calendar_days(spark):
    expected = {
        "2018-01-05 00:00:00": (4, "ON_TIME"),
        "2018-01-05 00:00:01": (4, "LATE"),
        "soon": (None, "PENDING"),
    }
    base_order = {
        "order_purchase_timestamp": "2018-01-01 23:59:59",
        "order_estimated_delivery_date": "2018-01-05",
    }
    records = [
        dict(base_order, order_id=ts, order_delivered_customer_date=ts)
        for ts in expected
    ]
    orders = tables.orders(
        raw_table(spark, "orders", *records), raw_table(spark, "order_items")
    )
    assert (
        collect_by_key(
            orders, "order_id", "actual_delivery_days", "delivery_performance"
        )
        == expected
    )


def test_address_quality_flags_use_raw_values(spark):
    raw_customers = raw_table(
        spark,
        "customers",
        {
            "customer_id": "short",
            "customer_zip_code_prefix": " 12",
            "customer_city": " ",
        },
        {
            "customer_id": "fine",
            "customer_zip_code_prefix": "123",
            "customer_city": "x",
        },
        {"customer_id": "blank"},
    )
    customers = tables.customers(
        raw_customers, raw_table(spark, "orders", {"customer_id": "unsent"})
    )
    columns = (
        "customer_zip_code_prefix",
        "is_invalid_zip",
        "is_missing_city",
        "source_file",
    )
    assert collect_by_key(customers, "customer_id", *columns) == {
        "short": ("00 12", True, True, "a.csv"),
        "fine": ("00123", False, False, "a.csv"),
        "blank": (None, True, True, "a.csv"),
        "unsent": ("00000", False, False, "inferred_from_orders"),
        "UNKNOWN": ("00000", False, False, "system"),
    }


def test_weight_category_upper_bounds_are_inclusive(spark):
    expected = {
        "500": "LIGHT",
        "500.000001": "MEDIUM",
        "10000": "HEAVY",
        "?": "VERY_HEAVY",
    }
    records = [{"product_id": grams, "product_weight_g": grams} for grams in expected]
    products = tables.products(
        raw_table(spark, "products", *records), raw_table(spark, "order_items")
    )
    assert collect_by_key(products, "product_id", "weight_category") == expected


def test_volume_is_rounded_once(spark):
    expected = {
        "0.005 1 1": Decimal("0.01"),
        "0.005 0.999999 1.000001": Decimal("0.00"),
        "-0.005 1 1": Decimal("-0.01"),
        "2 ? 3": Decimal("0.00"),
        " ".join(["999999999.999999"] * 3): Decimal("999999999999997000000000000.00"),
    }
    records = [
        dict(zip(tables.PRODUCT_SIZE_COLUMNS, key.split()), product_id=key)
        for key in expected
    ]
    products = tables.products(
        raw_table(spark, "products", *records), raw_table(spark, "order_items")
    )
    assert collect_by_key(products, "product_id", "product_volume_cm3") == expected


def test_order_item_ids_are_compared_numerically_and_totals_use_unrounded_amounts(
    spark,
):
    raw_items = raw_table(
        spark,
        "order_items",
        {"order_id": "o", "order_item_id": "01", "price": "9", "freight_value": "9"},
        {
            "order_id": "o",
            "order_item_id": "1.0",
            "price": "1.004",
            "freight_value": "0.004",
        },
        {"order_id": "o", "order_item_id": "2", "price": "0", "freight_value": "5"},
        {"order_id": "o", "order_item_id": "3", "price": "5"},
        {"order_id": "o", "order_item_id": "?", "price": "5"},
    )
    items = tables.order_items(raw_items)
    assert collect_by_key(
        items, "order_item_id", "total_item_value", "freight_percentage"
    ) == {
        1: (Decimal("1.01"), Decimal("0.40")),
        2: (5, 0),
        3: (None, None),
    }


def test_null_payment_sequences_are_deduplicated_as_one_key(spark):
    base_payment = {"order_id": "o", "payment_value": "10"}
    raw_payments = raw_table(
        spark,
        "payments",
        dict(base_payment, payment_sequential="1", payment_installments="0"),
        dict(base_payment, payment_sequential="?", payment_installments="2"),
        dict(base_payment, payment_installments="3"),
    )
    installments = collect_by_key(
        tables.payments(raw_payments), "payment_sequential", "installment_value"
    )
    assert installments == {1: 10, None: Decimal("3.33")}


def test_customer_history_tracks_updates_deletes_and_reinserts(spark, store):
    day = timedelta(days=1)

    def make_customer(customer_id, loaded_at, city, unique_id="person"):
        fields = (
            "customer_id",
            "ingestion_timestamp",
            "customer_city",
            "customer_unique_id",
        )
        return dict(zip(fields, (customer_id, loaded_at, city, unique_id)))

    customers = raw_table(
        spark,
        "customers",
        make_customer("moves", JANUARY, "first"),
        make_customer("moves", JANUARY + day, "never seen"),
        make_customer("moves", JANUARY + 2 * day, "second"),
        make_customer("returns", JANUARY, "first"),
        make_customer("returns", JANUARY + day, "erased", unique_id=None),
        make_customer("returns", MARCH, "back"),
    )
    for run_time in (JANUARY, FEBRUARY, FEBRUARY, APRIL):
        snapshot_customers(store, customers, run_time)
    columns = ("customer_id", "customer_city", "valid_from", "valid_to", "is_current")
    assert_same_rows(
        collect_rows(read_customer_history(store).select(*columns)),
        [
            ("moves", "First", JANUARY, JANUARY + 2 * day, False),
            ("moves", "Second", JANUARY + 2 * day, None, True),
            ("returns", "First", JANUARY, FEBRUARY, False),
            ("returns", "Back", MARCH, None, True),
        ],
    )
