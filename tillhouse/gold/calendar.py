"""The calendar dimension."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of_week, is_weekend, quarter_name

FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2025, 12, 30)

# Public holidays for the two full trading years: fixed-date holidays, plus Carnival and Good
# Friday, whose dates depend on Easter.
FIXED_HOLIDAYS = (
    "01-01",
    "04-21",
    "05-01",
    "09-07",
    "10-12",
    "11-02",
    "11-15",
    "12-25",
)
MOVING_HOLIDAYS = {2017: ("02-27", "02-28", "04-14"), 2018: ("02-12", "02-13", "03-30")}
HOLIDAYS = tuple(
    date.fromisoformat(f"{year}-{month_day}")
    for year, moving_holidays in MOVING_HOLIDAYS.items()
    for month_day in FIXED_HOLIDAYS + moving_holidays
)


def dim_time(
    raw_orders: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    holidays: Collection[date] = HOLIDAYS,
) -> DataFrame:
    """Build one row per day, with ISO weeks, fiscal periods, and weekend and holiday flags.

    "Today" is the latest order ingestion date, so month-to-date reports stop at the latest load.
    """
    date_spine = raw_orders.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("date_key"))
    return _with_calendar_attributes(date_spine, raw_orders, holidays)


def trading_calendar(
    fact_orders: DataFrame, raw_orders: DataFrame, holidays: Collection[date] = HOLIDAYS
) -> DataFrame:
    """Build ``dim_time`` rows for every day of each year with orders, with no fixed date range.

    Years without orders are skipped, so an outlier date adds only its own year to the calendar.
    """
    years = (
        fact_orders.select(F.year("order_date_key").alias("year")).dropna().distinct()
    )
    dates = F.expr("sequence(make_date(year, 1, 1), make_date(year, 12, 31))")
    return _with_calendar_attributes(
        years.select(F.explode(dates).alias("date_key")), raw_orders, holidays
    )


def _with_calendar_attributes(
    date_spine: DataFrame, raw_orders: DataFrame, holidays: Collection[date]
) -> DataFrame:
    latest_load_date = raw_orders.agg(F.to_date(F.max("ingestion_timestamp"))).scalar()
    day, today = F.col("date_key"), F.col("today")
    return date_spine.withColumn("today", latest_load_date).select(
        day,
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        F.dayofyear(day).alias("day_of_year"),
        F.weekofyear(day).alias("week_of_year"),
        F.date_sub(day, F.weekday(day)).alias("week_start_date"),
        F.month(day).alias("month_number"),
        F.monthname(day).alias("month_name"),
        F.trunc(day, "month").alias("month_start_date"),
        F.last_day(day).alias("month_end_date"),
        F.quarter(day).alias("quarter_number"),
        quarter_name(day).alias("quarter_name"),
        F.trunc(day, "quarter").alias("quarter_start_date"),
        F.year(day).alias("year_number"),
        F.format_string("FY%d-%s", F.year(day), quarter_name(day)).alias(
            "fiscal_period"
        ),
        is_weekend(day).alias("is_weekend"),
        day.isin(*holidays).alias("is_holiday"),
        day.eqNullSafe(today).alias("is_today"),
        day.between(F.trunc(today, "month"), today)
        .eqNullSafe(True)
        .alias("is_current_mtd"),
    )
