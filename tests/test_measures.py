from collections import Counter
from datetime import date, datetime, timedelta
from statistics import fmean, median, pstdev

import pytest

from tests.builders import with_load_metadata, write_inputs
from tests.compare import (
    assert_matches_sql_on_tables,
    collect_by_key,
    collect_records,
    collect_rows,
)
from tillhouse.measures import catalog, queries
from tillhouse.measures.api import evaluate
from tillhouse.measures.context import Between
from tillhouse.measures.periods import PRIOR_MONTH, PRIOR_YEAR, YTD, Trailing
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.warehouse import Warehouse

# Customer, state, purchase date and amount of each order.
SALES = [
    ("ana", "VL", "2017-02-10", 40),
    ("ana", "VL", "2018-01-31", 100),
    ("ana", "VL", "2018-02-01", 660),
    ("bia", "QR", "2018-02-28", 150),
    ("cai", None, "2018-04-05", 30),
    ("cai", None, None, 20),
]
# Delay probability, risk tier and actual late flag for each order in SALES.
RISKS = [
    (0.9, "HIGH RISK", 1),
    (0.1, "LOW RISK", 0),
    (0.7, "HIGH RISK", 0),
    (0.5, "MEDIUM RISK", 1),
    (0.2, "LOW RISK", 0),
    (0.8, "HIGH RISK", 1),
]
RISK_MEASURES = [
    "orders_scored_for_risk",
    "high_risk_orders",
    "medium_risk_orders",
    "low_risk_orders",
    "actual_late_in_scored_set",
    "avg_delay_probability",
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    records = [
        {
            "order_id": str(order_id),
            "customer_id": customer_id,
            "customer_state": state,
            "order_purchase_timestamp": purchase_date,
            "payment_value": str(amount),
        }
        for order_id, (customer_id, state, purchase_date, amount) in enumerate(SALES)
    ]
    raw_tables = dict.fromkeys(
        ("raw_orders", "raw_customers", "raw_payments"), with_load_metadata(*records)
    )
    data_dir = write_inputs(tmp_path_factory.mktemp("shop"), raw_tables)
    warehouse = Warehouse(spark, data_dir, as_of=datetime(2018, 3, 2))
    warehouse.publish_all(["fact_orders", "dim_customers", "dim_time"])
    scores = [(str(order_id), *risk) for order_id, risk in enumerate(RISKS)]
    schema = "order_id string, delay_probability decimal(5,4), risk_tier string, is_late_actual int"
    warehouse.store.overwrite("delivery_risk", create_literal_df(spark, scores, schema))
    return warehouse


def test_time_intelligence_measures_include_dates_outside_filter(shop):
    measures = [
        "total_revenue",
        "revenue_ytd",
        "revenue_previous_month",
        "revenue_previous_year",
    ]
    filters = {"year_number": 2018, "month_number": [2, 3, 4]}
    assert collect_by_key(
        evaluate(shop, measures, ["month_name"], filters), "month_name", *measures
    ) == {
        "Feb": (810, 910, 100, 40),
        "Mar": (0, 910, 810, 0),
        "Apr": (30, 940, 0, 0),
    }


def test_period_applies_to_additive_and_distinct_count_measures(shop):
    filters = {"date_key": Between(date(2018, 2, 1), date(2018, 2, 28))}
    measures = ["active_customers", "total_orders"]
    assert collect_rows(evaluate(shop, measures, where=filters, period=YTD)) == [(2, 3)]
    assert collect_rows(
        evaluate(shop, measures, where=filters, period=PRIOR_MONTH)
    ) == [(1, 1)]


@pytest.mark.parametrize(
    "by, where, period, expected",
    [
        (
            "month_name",
            {},
            None,
            {
                "Jan": (1, 0, 0, 1, 0, 0.1),
                "Feb": (3, 2, 1, 0, 2, 0.7),
                "Apr": (1, 0, 0, 1, 0, 0.2),
                None: (1, 1, 0, 0, 1, 0.8),
            },
        ),
        (
            "customer_state",
            {"year_number": 2018},
            None,
            {
                "VL": (2, 1, 0, 1, 0, 0.4),
                "QR": (1, 0, 1, 0, 1, 0.5),
                None: (1, 0, 0, 1, 0, 0.2),
            },
        ),
        (
            "year_number",
            {"customer_state": "VL"},
            PRIOR_YEAR,
            {2018: (1, 1, 0, 0, 1, 0.9), 2019: (2, 1, 0, 1, 0, 0.4)},
        ),
    ],
)
def test_delivery_risk_measures_respect_grouping_filters_and_periods(
    shop, by, where, period, expected
):
    actual = collect_by_key(
        evaluate(shop, RISK_MEASURES, [by], where, period), by, *RISK_MEASURES
    )
    assert actual == {
        group_key: pytest.approx(values) for group_key, values in expected.items()
    }


def test_grouped_delivery_risk_counts_sum_to_grand_total(shop):
    count_measures = RISK_MEASURES[:-1]
    grouped_df = evaluate(shop, count_measures, ["month_start_date", "customer_state"])
    assert collect_rows(grouped_df.groupBy().sum(*count_measures)) == collect_rows(
        evaluate(shop, count_measures)
    )
    assert collect_rows(evaluate(shop, count_measures)) == [(6, 3, 1, 2, 3)]


@pytest.mark.parametrize(
    "period, first_day",
    [
        (YTD, lambda day: date(day.year, 1, 1)),
        (Trailing(45), lambda day: day - timedelta(44)),
    ],
)
def test_daily_windowed_distinct_counts_match_brute_force(
    sample_warehouse, period, first_day
):
    orders_df = sample_warehouse.table("fact_orders").dropna(subset="order_date_key")
    orders = collect_rows(
        orders_df.select("order_date_key", "delivery_performance", "customer_key")
    )
    days = [date(2017, 11, 1) + timedelta(offset) for offset in range(150)]
    expected = Counter(
        (day, performance)
        for day in days
        for performance, _ in {
            row[1:] for row in orders if first_day(day) <= row[0] <= day
        }
    )
    group_by = ["date_key", "delivery_performance"]
    filters = {"date_key": Between(days[0], days[-1])}
    actual = collect_rows(
        evaluate(sample_warehouse, ["active_customers"], group_by, filters, period)
    )
    assert {(day, performance): count for day, performance, count in actual} == expected


def test_growth_applies_to_any_measure_and_is_zero_after_empty_month(shop):
    measures = ["active_customers", "total_revenue"]
    filters = {"fiscal_period": "FY2018-Q1"}
    growth_df = evaluate(
        shop, measures, ["month_name"], filters, growth_over=PRIOR_MONTH
    )
    assert collect_by_key(growth_df, "month_name", *measures) == {
        "Jan": (0, 0),
        "Feb": (1, 7.1),
        "Mar": (-1, -1),
    }


def test_single_member_filter_preserves_global_rank_and_abc_class(shop):
    assert collect_rows(
        evaluate(shop, ["state_revenue_rank"], where={"customer_state": "QR"})
    ) == [(2,)]
    abc_df = evaluate(
        shop, ["abc_class", "total_revenue"], where={"customer_id": "bia"}
    )
    assert collect_rows(abc_df) == [("B - Medium Value", 150)]


def test_rejects_inapplicable_filter_or_period(shop):
    with pytest.raises(ValueError, match="filtered by category_name_english"):
        evaluate(shop, ["total_revenue"], where={"category_name_english": "toys"})
    with pytest.raises(ValueError, match="changes with time"):
        evaluate(shop, ["total_customer_base"], period=PRIOR_YEAR)


def test_orders_with_null_dates_are_included_unless_filtered_by_date(shop):
    yearly_df = evaluate(shop, ["total_revenue"], ["year_number"])
    assert collect_by_key(yearly_df, "year_number", "total_revenue") == {
        2017: 40,
        2018: 940,
        None: 20,
    }
    last_30_days_df = evaluate(
        shop, ["selected_period_revenue"], selected_period="Last 30 Days"
    )
    assert collect_rows(last_30_days_df) == [(810,)]


def test_state_ranking_ignores_state_filter(shop):
    measures = [
        "state_revenue_rank",
        "top_5_states_revenue",
        "top_5_states_concentration",
    ]
    ranked_df = evaluate(
        shop, measures, ["customer_state"], {"customer_state": ["QR", None]}
    )
    assert collect_by_key(ranked_df, "customer_state", *measures) == {
        "QR": (2, 1000, 1),
        None: (3, 1000, 1),
    }


def test_customer_abc_class_is_based_on_cumulative_revenue(shop):
    measures = ["cumulative_revenue_pct", "abc_class", "top_20_pct_contribution"]
    assert collect_by_key(
        evaluate(shop, measures, ["customer_id"]), "customer_id", *measures
    ) == {
        "ana": (0.8, "A - High Value", 0.8),
        "bia": (0.95, "B - Medium Value", 0.8),
        "cai": (1.0, "C - Low Value", 0.8),
        "UNKNOWN": (1.0, "C - Low Value", 0.8),
    }


def test_cross_group_measures_are_returned_for_every_group(shop):
    monthly_df = evaluate(
        shop, ["monthly_revenue_average"], ["month_name"], {"year_number": 2018}
    )
    assert collect_by_key(monthly_df, *monthly_df.columns) == dict.fromkeys(
        ["Jan", "Feb", "Apr"], 940 / 3
    )
    abc_df = evaluate(shop, ["abc_class"], ["customer_state", "customer_id"])
    assert ("QR", "bia", "B - Medium Value") in collect_rows(abc_df)


@pytest.mark.parametrize(
    "measure, by",
    [
        ("no_such_measure", []),
        ("total_revenue", ["no_such_attribute"]),
        ("total_revenue", ["category_name_english"]),
        ("state_revenue_rank", ["year_number"]),
    ],
)
def test_rejects_unknown_measure_or_invalid_grouping(shop, measure, by):
    with pytest.raises(ValueError):
        evaluate(shop, [measure], by)


def test_model_measures_match_underlying_scores(modelled):
    measures = [*catalog.CUSTOMER_VALUE_MEASURES, *catalog.MODEL_MEASURES]
    [actual] = collect_records(evaluate(modelled, measures, clv_threshold=50))
    clv_by_customer = collect_by_key(
        modelled.table("customer_clv"), "customer_key", "predicted_clv"
    )
    clv_values = [float(value) for value in clv_by_customer.values()]
    orders = collect_rows(
        modelled.table("fact_orders").select("customer_key", "payment_value")
    )
    segment_revenue = sum(
        amount for customer_key, amount in orders if customer_key in clv_by_customer
    )
    expected = {
        "average_clv": fmean(clv_values),
        "median_clv": median(clv_values),
        "clv_coefficient_of_variation": pstdev(clv_values) / fmean(clv_values),
        "pct_customers_above_threshold": fmean(value >= 50 for value in clv_values),
        "revenue_from_above_threshold": sum(
            amount
            for customer_key, amount in orders
            if clv_by_customer.get(customer_key, 0) >= 50
        ),
        "segment_revenue_pct": float(
            segment_revenue / sum(amount for _, amount in orders)
        ),
        "sellers_scored": modelled.table("dim_sellers").count(),
        "total_models_run": actual["models_retained"] + actual["models_dropped"],
        "orders_scored_for_risk": sum(
            actual[f"{tier}_risk_orders"] for tier in ("low", "medium", "high")
        ),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    segments = ("champions", "loyal", "potential", "at_risk", "hibernating")
    assert sum(actual[f"{segment}_count"] for segment in segments) == len(
        clv_by_customer
    )


def test_measure_in_context_groups_by_quarter_and_value_segment_by_default(
    spark, modelled
):
    reference_sql = """
        WITH cells(q, value_segment) AS (
            FROM range(1, 5), (SELECT segment_label FROM customer_clv UNION SELECT NULL)
        ), sales AS (
            SELECT *, segment_label IS NOT DISTINCT FROM value_segment AS own,
                year(order_date_key) AS y, quarter(order_date_key) - q AS later,
                y = 2018 AND later = 0 AS now
            FROM cells, fact_orders LEFT JOIN customer_clv USING (customer_key)
            WHERE order_status = 'DELIVERED'
        )
        SELECT 'FY2018-Q' || q AS fiscal_period, value_segment,
            sum(if(own AND now, payment_value, 0)) AS total_revenue,
            count(*) FILTER (own AND now) AS total_orders,
            count(DISTINCT customer_key) FILTER (own AND now) AS active_customers,
            ifnull(avg(payment_value) FILTER (own AND now), 0) AS average_order_value,
            sum(if(own AND y = 2018 AND later <= 0, payment_value, 0)) AS revenue_ytd,
            sum(if(own AND y = 2017 AND later = 0, payment_value, 0)) AS revenue_previous_year,
            ifnull(total_revenue::DOUBLE / nullif(revenue_previous_year, 0) - 1, 0)
                AS revenue_yoy_growth_pct,
            if(value_segment IS NULL, 0, total_revenue::DOUBLE / sum(payment_value) FILTER (now))
                AS segment_revenue_pct,
            (SELECT avg(predicted_clv) FROM customer_clv AS c WHERE c.segment_label = value_segment)
                AS average_clv
        FROM sales
        GROUP BY q, value_segment
        HAVING bool_or(own AND (y = 2018 AND later <= 0 OR y = 2017 AND later = 0))
    """
    result_df = queries.measure_in_context(
        spark, modelled.data_dir, store=modelled.store
    )
    orders_df, scores_df = modelled.tables("fact_orders", "customer_clv")
    assert_matches_sql_on_tables(
        result_df, reference_sql, fact_orders=orders_df, customer_clv=scores_df
    )
