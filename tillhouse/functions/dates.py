"""Date arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECONDS_PER_HOUR = 3_600_000_000


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would make it timezone-aware."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries between two timestamps, e.g. 2 for 10:59 to 12:01."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 24 + F.hour(end) - F.hour(start)


def hours_elapsed(start: Column, end: Column) -> Column:
    """Return the elapsed time between two timestamps in fractional hours."""
    seconds = (end - start).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint") / _MICROSECONDS_PER_HOUR


def day_of_week(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date) - 1


def is_weekend(date: Column | str) -> Column:
    return day_of_week(date).isin(0, 6)


def month_label(date: Column | str) -> Column:
    """Format the month as ``YYYY-MM``."""
    return F.substring(F.to_date(date).cast("string"), 1, 7)


def quarter_name(date: Column | str) -> Column:
    """Format the calendar quarter as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))
