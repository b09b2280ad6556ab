"""Revenue trends: period-to-date totals, growth, moving averages, seasonality and anomalies.

Orders are pre-aggregated by day, so each window processes at most one row per calendar day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money, money_or_zero, money_sum, ratio
from tillhouse.measures.api import summarize
from tillhouse.measures.catalog import ANOMALY_Z_SCORE_THRESHOLD
from tillhouse.operators.periods import fill_date_gaps

_TO_DATE_UNITS = {"mtd": "month", "qtd": "quarter", "ytd": "year"}


def _aggregate_daily(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    date_key = F.col("order_date_key").alias("date_key")
    daily_totals = summarize(
        fact_orders, [date_key], revenue="total_revenue", order_count="total_orders"
    )
    return daily_totals.join(dim_time.select("date_key"), "date_key")


def _aggregate_monthly(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    return summarize(
        _aggregate_daily(fact_orders, dim_time),
        [F.trunc("date_key", "month").alias("month_start")],
        revenue=F.sum("revenue"),
        order_count=F.sum("order_count"),
    )


def _lag_by_calendar_months(measure: str, months: int) -> Column:
    """Return the value from exactly ``months`` calendar months earlier, or null if it is missing.

    Uses a range frame because ``lag`` counts rows and would return the wrong month after a gap.
    """
    month_window = Window.orderBy(F.year("month_start") * 12 + F.month("month_start"))
    return F.max(measure).over(month_window.rangeBetween(-months, -months))


def compute_period_to_date(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute daily revenue and order counts with MTD, QTD and YTD running totals."""
    windows = {
        name: Window.partitionBy(F.trunc("date_key", unit)).orderBy("date_key")
        for name, unit in _TO_DATE_UNITS.items()
    }
    revenue = F.sum("revenue")
    order_count = F.sum("order_count")
    daily_totals = fill_date_gaps(
        _aggregate_daily(fact_orders, dim_time), "date_key", "day"
    ).fillna(0)
    return daily_totals.select(
        "date_key",
        "revenue",
        *[
            money(revenue.over(window)).alias(f"revenue_{name}")
            for name, window in windows.items()
        ],
        "order_count",
        *[
            order_count.over(window).alias(f"orders_{name}")
            for name, window in windows.items()
        ],
    )


def compute_growth(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compare each month with 1, 3 and 12 months earlier. Months without orders count as 0."""

    def growth_rate(current_col: str, prior_col: str) -> Column:
        return ratio(F.col(current_col) - F.col(prior_col), prior_col)

    monthly_totals = fill_date_gaps(
        _aggregate_monthly(fact_orders, dim_time), "month_start", "month"
    ).fillna(0)
    return monthly_totals.select(
        "month_start",
        "revenue",
        money_or_zero(_lag_by_calendar_months("revenue", 1)).alias(
            "revenue_prev_month"
        ),
        money_or_zero(_lag_by_calendar_months("revenue", 3)).alias(
            "revenue_prev_quarter"
        ),
        money_or_zero(_lag_by_calendar_months("revenue", 12)).alias(
            "revenue_prev_year"
        ),
        "order_count",
        F.zeroifnull(_lag_by_calendar_months("order_count", 1)).alias(
            "orders_prev_month"
        ),
    ).withColumns(
        {
            "revenue_mom_growth": growth_rate("revenue", "revenue_prev_month"),
            "revenue_yoy_growth": growth_rate("revenue", "revenue_prev_year"),
            "orders_mom_growth": growth_rate("order_count", "orders_prev_month"),
        }
    )


def compute_moving_averages(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute trailing 7-day and 30-day averages of daily revenue, ignoring days without orders."""

    def moving_average(window_days: int) -> Column:
        window = Window.orderBy("date_key").rowsBetween(1 - window_days, 0)
        average = ratio(
            F.sum("revenue").over(window), F.count("revenue").over(window), default=None
        )
        return average.alias(f"revenue_{window_days}d_avg")

    daily_totals = fill_date_gaps(
        _aggregate_daily(fact_orders, dim_time), "date_key", "day"
    )
    return daily_totals.select(
        "date_key", "revenue", moving_average(7), moving_average(30)
    )


def summarize_selected_periods(fact_orders: DataFrame, report_date: date) -> DataFrame:
    """Aggregate revenue and order counts for each period selector option in one pass."""
    order_date = F.col("order_date_key")
    end_date = F.lit(report_date)
    period_filters = {
        **{
            name.upper(): order_date.between(F.trunc(end_date, unit), end_date)
            for name, unit in _TO_DATE_UNITS.items()
        },
        "Last 30 Days": order_date.between(report_date - timedelta(days=29), end_date),
        "All Time": F.lit(True),
    }
    totals = [
        F.struct(
            F.lit(name).alias("period"),
            money_sum(F.when(in_period, F.col("payment_value"))).alias("revenue"),
            F.count_if(in_period).alias("order_count"),
        )
        for name, in_period in period_filters.items()
    ]
    return fact_orders.agg(F.array(*totals).alias("periods")).select(
        F.inline("periods")
    )


def compute_seasonality(fact_orders: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Compute the seasonality index, z-score and anomaly flag for each month with orders.

    The index compares revenue with the same month of the prior year. The z-score is computed
    within each calendar year.
    """
    year_window = Window.partitionBy(F.year("month_start"))
    revenue = F.col("revenue")
    average = F.col("year_monthly_avg")
    z_score = ratio(revenue - average, "year_monthly_stddev")
    anomaly_flag = F.when(
        F.abs(z_score) > ANOMALY_Z_SCORE_THRESHOLD, "Anomaly"
    ).otherwise("Normal")
    return (
        _aggregate_monthly(fact_orders, dim_time)
        .select(
            "month_start",
            revenue,
            ratio(revenue, _lag_by_calendar_months("revenue", 12), None).alias(
                "seasonality_index"
            ),
            ratio(
                F.sum(revenue).over(year_window), F.count("*").over(year_window)
            ).alias("year_monthly_avg"),
            F.stddev_pop(revenue).over(year_window).alias("year_monthly_stddev"),
        )
        .withColumn("month_vs_average", ratio(revenue, average) - 1)
        .withColumns({"z_score": z_score, "anomaly_flag": anomaly_flag})
    )
