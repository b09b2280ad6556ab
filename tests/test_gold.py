from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import raw_table, with_load_metadata, write_inputs
from tests.compare import collect_by_key, collect_records
from tillhouse.gold.calendar import dim_time
from tillhouse.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Build a warehouse with three orders.

    "full" has two items, two payments and two reviews, "untyped" has only a payment with no
    payment type, and "bare" has no child records.
    """
    line_item = {
        "order_id": "full",
        "product_id": "p",
        "seller_id": "s",
        "freight_value": "5",
    }
    payment = {"order_id": "full", "payment_value": "25"}
    raw_tables = {
        "raw_orders": with_load_metadata(
            *[
                {"order_id": key, "customer_id": "c"}
                for key in ("full", "untyped", "bare")
            ]
        ),
        "raw_order_items": with_load_metadata(
            dict(line_item, order_item_id="1", price="10"),
            dict(line_item, order_item_id="2", price="20.01"),
        ),
        "raw_payments": with_load_metadata(
            dict(payment, payment_sequential="1", payment_type="voucher"),
            dict(payment, payment_sequential="2", payment_type="boleto"),
            {"order_id": "untyped"},
            dict(payment, order_id="unknown order"),
        ),
        "raw_reviews": with_load_metadata(
            {"review_id": "r1", "order_id": "full", "review_score": "5"},
            {"review_id": "r2", "order_id": "full", "review_score": "2"},
        ),
    }
    return Warehouse(spark, write_inputs(tmp_path_factory.mktemp("shop"), raw_tables))


def test_item_payment_and_review_joins_do_not_fan_out(shop):
    columns = (
        "total_value",
        "payment_value",
        "payment_type",
        "avg_review_score",
        "profit_margin",
    )
    assert collect_by_key(shop.table("fact_orders"), "order_id", *columns) == {
        "full": (
            Decimal("40.01"),
            50,
            "boleto, voucher",
            Decimal("3.5"),
            Decimal("9.99"),
        ),
        "untyped": (0, 0, "", 0, 0),
        "bare": (0, 0, None, 0, 0),
    }


def test_dim_products_counts_each_review_once_per_item(shop):
    columns = (
        "total_orders",
        "units_sold",
        "total_sold_quantity",
        "avg_price",
        "total_reviews",
    )
    products = collect_by_key(shop.table("dim_products"), "product_id", *columns)
    assert products == {"p": (1, 2, 3, Decimal("15.01"), 4)}


def test_customer_avg_order_value_includes_unpaid_orders(shop):
    columns = ("total_orders", "avg_order_value")
    customers = collect_by_key(shop.table("dim_customers"), "customer_id", *columns)
    assert customers == {"c": (3, Decimal("16.67")), "UNKNOWN": (0, 0)}


def test_dim_time_derives_current_date_from_latest_load(spark):
    days = collect_records(
        dim_time(raw_table(spark, "orders", {}, loaded_at=datetime(2018, 3, 2, 23)))
    )

    def get_flagged_dates(flag: str) -> list[date]:
        return [day["date_key"] for day in days if day[flag]]

    assert len(days) == 3652
    assert get_flagged_dates("is_today") == [date(2018, 3, 2)]
    assert get_flagged_dates("is_current_mtd") == [date(2018, 3, 1), date(2018, 3, 2)]
    assert len(get_flagged_dates("is_holiday")) == 22
    assert all(
        day["week_of_year"] == day["date_key"].isocalendar().week for day in days
    )


def test_dim_time_current_date_flags_are_false_for_empty_input(spark):
    days = collect_records(dim_time(raw_table(spark, "orders")))
    assert {(day["is_today"], day["is_current_mtd"]) for day in days} == {
        (False, False)
    }
