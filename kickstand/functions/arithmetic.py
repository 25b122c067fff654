"""Exact decimal arithmetic. Each result is rounded once, using HALF_UP (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def safe_divide(
    dividend: Column, divisor: Column, digits: int, places: int = 2
) -> Column:
    """Return the quotient as ``decimal(digits, places)``, or null if the divisor is zero or null.

    Spark's ``avg`` and ``/`` round intermediate results, so a value just below a midpoint can end
    up rounded up. Truncating to one extra decimal place avoids this double rounding.
    """
    scale_factor = 10 ** (places + 1)
    scaled = dividend.cast("decimal(26,2)") * scale_factor
    divisor = F.when(divisor != 0, divisor)
    truncated = ((scaled - scaled % divisor) / divisor).cast("decimal(29,0)")
    return (truncated * F.lit(1 / Decimal(scale_factor))).cast(
        f"decimal({digits},{places})"
    )


def mean(column: str, digits: int = 12) -> Column:
    """Aggregate a column to its exact mean, rounded to two decimal places."""
    return safe_divide(F.sum(column), F.count(column), digits)


def percent(part: Column, total: Column, digits: int = 5) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return safe_divide(part * 100, total, digits)


def sum_money(amount: Column | str) -> Column:
    """Sum a monetary column, returning zero instead of null if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
