"""Test approximate distinct counts and quantiles against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.compare import collect_by_key, collect_rows
from tillhouse.reports.customers import (
    estimate_active_customers,
    estimate_value_quantiles,
)


@pytest.fixture(params=["odd_warehouse", "sample_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimate_counts_distinct_customers_per_period(warehouse):
    orders_df = warehouse.table("fact_orders")
    customers_by_period = defaultdict(list)
    for day, customer_key in collect_rows(
        orders_df.select("order_date_key", "customer_key")
    ):
        periods = (
            [f"{day:%Y-%m}", f"{day:%Y}-Q{(day.month + 2) // 3}", f"{day:%Y}"]
            if day
            else []
        )
        for period in ["ALL", *periods]:
            customers_by_period[period].append(customer_key)
    estimates_df = estimate_active_customers(orders_df)
    assert collect_by_key(
        estimates_df, "period", "order_count", "approx_customers"
    ) == {
        period: (
            len(customer_keys),
            pytest.approx(len(set(customer_keys)), rel=0.05, abs=2),
        )
        for period, customer_keys in customers_by_period.items()
    }


def test_approximate_quantiles_are_input_values_within_rank_tolerance(warehouse):
    rfm_df = warehouse.table("rfm_features")
    values = sorted(value for (value,) in collect_rows(rfm_df.select("predicted_clv")))
    estimates = collect_rows(estimate_value_quantiles(rfm_df))
    assert [percentile for percentile, *_ in estimates] == [25, 50, 75, 90, 99]
    for percentile, customer_count, value in estimates:
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * len(values) + 1
        assert customer_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= customer_count * percentile / 100
            <= max_rank + tolerance
        )
    assert collect_rows(estimate_value_quantiles(rfm_df.limit(0))) == []
