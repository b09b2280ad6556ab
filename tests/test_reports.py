"""Test reports against hand-calculated results for a small set of orders."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import with_load_metadata, write_inputs
from tests.compare import collect_by_key, collect_records, collect_rows
from tillhouse.ml.features import compute_lifetime_value
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import queries, rankings, segments
from tillhouse.reports.dashboard import OrderFilter

# State, status, purchase date and amount of each order. No order falls in February 2018.
ORDERS = [
    ("AA", "delivered", "2017-12-31", 400),
    ("AA", "canceled", "2018-01-15", 100),
    ("BB", "delivered", "2018-01-31", 300),
    ("CC", "delivered", "2018-03-01", 200),
    ("DD", "shipped", "2018-03-02", 90),
    ("EE", "delivered", "2018-04-01", 50),
    ("FF", "delivered", "2018-04-02", 50),
    ("GG", "delivered", "2018-04-03", 10),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    records = [
        {
            **dict.fromkeys(("order_id", "customer_id", "order_item_id"), str(index)),
            **dict.fromkeys(("payment_value", "price"), str(amount)),
            "freight_value": "0",
            "customer_state": state,
            "order_status": status,
            "order_purchase_timestamp": purchase_date,
            "payment_type": "boleto",
        }
        for index, (state, status, purchase_date, amount) in enumerate(ORDERS, start=1)
    ]
    table_names = ("raw_orders", "raw_customers", "raw_payments", "raw_order_items")
    tables = dict.fromkeys(table_names, with_load_metadata(*records))
    warehouse = Warehouse(
        spark, write_inputs(tmp_path_factory.mktemp("reports"), tables)
    )
    warehouse.publish_all(["fact_orders", "dim_customers", "dim_time"])
    return warehouse


@pytest.fixture
def report(shop):
    return lambda job, **kwargs: job(
        shop.spark, shop.data_dir, store=shop.store, **kwargs
    )


def test_revenue_growth_includes_months_without_orders(report):
    monthly_growth = report(queries.revenue_growth)
    assert collect_by_key(
        monthly_growth, "month_start", "revenue_prev_month", "revenue_mom_growth"
    ) == {
        date(2017, 12, 1): (0, 0),
        date(2018, 1, 1): (400, 0),
        date(2018, 2, 1): (400, -1),
        date(2018, 3, 1): (0, 0),
        date(2018, 4, 1): (290, pytest.approx(110 / 290 - 1)),
    }


def test_top_five_flag_includes_ties_but_top_states_list_breaks_them(report, shop):
    ranked = report(queries.state_revenue_rank)
    state_ranks = collect_by_key(
        ranked, "customer_state", "revenue_rank", "in_top_5", "top_5_concentration"
    )
    assert state_ranks["EE"] == state_ranks["FF"] == (5, True, 1190 / 1200)
    assert state_ranks["GG"] == (6, False, 1190 / 1200)
    top_states = rankings.get_top_states(
        *shop.tables("fact_orders", "dim_customers"), count=5
    )
    assert collect_by_key(top_states, "list_rank", "customer_state")[5] == "EE"


def test_dashboard_panels_apply_filters(report):
    order_filter = OrderFilter(
        last_day=date(2018, 1, 31), statuses=["DELIVERED"], states=["AA", "CC"]
    )
    trend = report(queries.dashboard_billed_trend, chosen=order_filter)
    assert collect_by_key(trend, "month_name", "item_value") == {"Mar": 200}
    states = report(queries.top_states_by_revenue, chosen=order_filter)
    assert collect_by_key(states, "customer_state", "revenue") == {"AA": 400}
    distributions = report(queries.order_distributions, chosen=order_filter)
    payments = distributions.where("dimension = 'payment_type'")
    assert collect_by_key(payments, "bucket", "order_count") == {"boleto": 1}

    page = report(
        queries.dashboard_page, selections={"own": order_filter, "all": OrderFilter()}
    )
    revenue = {row[:3]: row[4] for row in collect_rows(page)}
    assert (
        revenue["own", "month", "2018-03"] == 200
        and revenue["all", "month", "2018-03"] == 290
    )
    assert (
        revenue["own", "customer_state", "AA"]
        == revenue["own", "order_status", "DELIVERED"]
    )
    assert revenue["all", "payment_type", "boleto"] == 1200


def test_lifetime_value_rounds_half_to_even(spark):
    # A new customer's tenure counts as 1/12 of a year, giving 0.005, 0.015 and 0.025 before rounding.
    spends = create_literal_df(
        spark, [("0.06",), ("0.18",), ("0.30",)], "spend decimal(18,2)"
    )
    values = collect_rows(
        spends.select(compute_lifetime_value(F.col("spend"), F.lit(0)))
    )
    assert values == [(0,), (Decimal("0.02"),), (Decimal("0.02"),)]


def test_high_risk_sellers_are_selected_by_segment_label_or_risk_score(spark):
    sellers = create_literal_df(
        spark,
        [
            ("labelled", "High-Risk / Poor Quality", 0.1, 30),
            ("scored", "Average Seller", 0.5001, 20),
            ("borderline", "Average Seller", 0.5, 99),
            ("large", "Established High-Revenue Seller", 0.2, 60_000),
        ],
        "seller_id string, segment_label string, risk_score double, total_revenue decimal(18,2)",
    )
    locations = sellers.selectExpr(
        "seller_id", "'town' AS seller_city", "'VL' AS seller_state"
    )
    high_risk_sellers = segments.get_top_high_risk_sellers(sellers, locations)
    assert collect_by_key(high_risk_sellers, "list_rank", "seller_id") == {
        1: "labelled",
        2: "scored",
    }
    [overview] = collect_records(segments.compute_seller_overview(sellers))
    assert (overview["established_sellers"], overview["high_risk_sellers"]) == (1, 1)
