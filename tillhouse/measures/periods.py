"""Time intelligence: each period maps a report group's dates to the dates to aggregate over.

Periods operate on the calendar, never on fact tables. ``dates_df`` has one row per group and date,
with the date in ``order_date_key`` and the group keys in the remaining columns.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.measures.star import FACT_DATE


def _get_group_columns(dates_df: DataFrame) -> list[str]:
    return [name for name in dates_df.columns if name != FACT_DATE]


def _get_last_date_per_group(dates_df: DataFrame) -> DataFrame:
    return dates_df.groupBy(*_get_group_columns(dates_df)).agg(
        F.max(FACT_DATE).alias(FACT_DATE)
    )


def _explode_date_range(
    dates_df: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    ranges_df = dates_df.withColumn(FACT_DATE, F.sequence(start_date, end_date))
    return ranges_df.withColumn(FACT_DATE, F.explode(FACT_DATE))


@dataclass(frozen=True)
class ToDate:
    """The period from the start of the ``month``, ``quarter`` or ``year`` through the group's last date."""

    unit: str

    def apply(self, dates_df: DataFrame) -> DataFrame:
        return _explode_date_range(
            _get_last_date_per_group(dates_df),
            F.trunc(FACT_DATE, self.unit),
            F.col(FACT_DATE),
        )


@dataclass(frozen=True)
class Trailing:
    """A trailing window of ``length`` days through ``ending`` (default: the group's last date)."""

    length: int
    ending: date | None = None

    def apply(self, dates_df: DataFrame) -> DataFrame:
        end_date = F.lit(self.ending) if self.ending else F.col(FACT_DATE)
        return _explode_date_range(
            _get_last_date_per_group(dates_df),
            F.date_sub(end_date, self.length - 1),
            end_date,
        )


@dataclass(frozen=True)
class MonthsEarlier:
    """Dates shifted back by ``months``. A range ending at month end still does after the shift."""

    months: int

    def apply(self, dates_df: DataFrame) -> DataFrame:
        date_col = F.col(FACT_DATE)
        adjacent_days_window = (
            Window.partitionBy(*_get_group_columns(dates_df))
            .orderBy(F.unix_date(date_col))
            .rangeBetween(-1, 1)
        )
        range_reaches_month_end = (date_col == F.last_day(date_col)) & (
            F.count("*").over(adjacent_days_window) > 1
        )
        shifted_date = F.add_months(date_col, -self.months)
        end_date = F.when(range_reaches_month_end, F.last_day(shifted_date)).otherwise(
            shifted_date
        )
        return _explode_date_range(dates_df, shifted_date, end_date).distinct()


Period = ToDate | Trailing | MonthsEarlier

MTD = ToDate("month")
QTD = ToDate("quarter")
YTD = ToDate("year")
PRIOR_MONTH = MonthsEarlier(1)
PRIOR_QUARTER = MonthsEarlier(3)
PRIOR_YEAR = MonthsEarlier(12)

NAMED_PERIODS = {
    "MTD": MTD,
    "QTD": QTD,
    "YTD": YTD,
    "Prior Month": PRIOR_MONTH,
    "Prior Quarter": PRIOR_QUARTER,
    "Prior Year": PRIOR_YEAR,
}
