"""Safe division and exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
USD_PER_REAL = Decimal("0.20")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(
    dividend: Column | str, divisor: Column | str, default: float | None = 0.0
) -> Column:
    """Divide without rounding. Return ``default`` if the divisor is 0 or either operand is null."""
    quotient = F.try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def money(amount: Column | str) -> Column:
    """Cast an amount to a decimal with scale 2, rounding half away from zero."""
    return _to_column(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    return money(F.zeroifnull(amount))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def money_per(total: Column | str, count: Column | str) -> Column:
    """Divide a scale-2 total by a count, rounding to two decimals. Return 0 if the count is 0.

    The total is cast to a lower precision first. This leaves the quotient enough scale that
    Spark's intermediate rounding cannot produce a half cent and cause a double-rounding error.
    """
    return money_or_zero(F.try_divide(_to_column(total).cast("decimal(20,2)"), count))


def money_mean(amount: Column | str) -> Column:
    """Return the mean of a group's non-null amounts to two decimals, or 0 if there are none."""
    return money_per(F.sum(amount), F.count(amount))


def mean(value: Column | str) -> Column:
    """Return a group's unrounded mean. Spark's ``avg`` would round a decimal mean to six places."""
    return ratio(F.sum(value), F.count(value), default=None)


def to_cents(amount: Column | str) -> Column:
    return (money(amount) * 100).cast("bigint")


def from_cents(cents: Column | str, places: int = 2) -> Column:
    return (_to_column(cents).cast("decimal(20,0)") / 100).cast(f"decimal(18,{places})")


def to_usd(
    amount: Column | str, rate: Decimal = USD_PER_REAL, places: int = 2
) -> Column:
    """Convert BRL to USD at ``rate`` using exact arithmetic, then round half away from zero."""
    return (_to_column(amount) * F.lit(rate)).cast(f"decimal(18,{places})")


def currency_text(amount: Column | str) -> Column:
    """Format an amount for reports, e.g. ``R$ 1,234.50``."""
    return F.concat(F.lit("R$ "), F.format_number(amount, 2))
