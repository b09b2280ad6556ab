from datetime import timedelta

from tests.builders import JANUARY, input_table
from tests.compare import assert_same_rows, collect_by_key, collect_rows
from tillhouse.usage import costs, ledger


def make_query_history(spark, *entries: tuple):
    """Build query history from tuples of days since January 1, credits and optional warehouse name."""
    fields = ("start_time", "credits_used", "warehouse_name")
    records = [
        dict(zip(fields, (JANUARY + timedelta(days), *rest))) for days, *rest in entries
    ]
    return input_table(spark, "query_history", records)


def test_budget_window_is_thirty_calendar_days_and_alerts_are_logged_once(spark, store):
    status = costs.compute_budget_status(
        make_query_history(spark, (0, 15), (1, 1), (2, 4), (29, 1), (30, None))
    )
    assert collect_by_key(status, "window_credits", "status", "alert_severity") == {
        15: ("healthy", None),
        16: ("warning", "warning"),
        20: ("warning", "critical"),
        21: ("over_budget", "critical"),
        6: ("healthy", None),
    }
    ledger.log_budget_alerts(store, status)
    ledger.log_budget_alerts(store, status)
    assert store.read(ledger.ALERT_LOG_TABLE).count() == 3


def test_daily_usage_upsert_preserves_full_day_totals_per_warehouse(spark, store):
    history = [(0.1, 1, "a"), (0.9, 2, "a"), (0.1, 4, None)]
    ledger.upsert_daily_usage(
        store, make_query_history(spark, *history), JANUARY + timedelta(0.5)
    )
    ledger.upsert_daily_usage(
        store, make_query_history(spark, *history), JANUARY + timedelta(30.5)
    )
    ledger.upsert_daily_usage(store, make_query_history(spark), JANUARY + timedelta(90))
    daily_usage = store.read(ledger.DAILY_USAGE_TABLE).select(
        "warehouse_name", "credits", "cost_usd"
    )
    assert_same_rows(collect_rows(daily_usage), [("a", 3.0, 9.0), (None, 4.0, 12.0)])


def test_run_without_queries_logs_zero_cost(spark, store):
    ledger.log_run_cost(store, make_query_history(spark), "nightly", JANUARY)
    assert collect_rows(store.read(ledger.COST_LOG_TABLE)) == [
        ("warehouse_build", 0, 0.0, "nightly", JANUARY)
    ]
