"""Conversions between dates and the YYYYMMDD integer keys of the calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_to_key(date: str) -> Column:
    return F.expr(
        f"CAST(year({date}) * 10000 + month({date}) * 100 + day({date}) AS bigint)"
    )


def key_to_date(key: str) -> Column:
    """Convert a date key to a date, or null if the key is not a valid eight-digit date."""
    date_string = f"concat_ws('-', {key} div 10000, {key} div 100 % 100, {key} % 100)"
    return F.expr(
        f"IF({key} BETWEEN 10000000 AND 99999999, try_cast({date_string} AS date), NULL)"
    )


def key_to_year_month(key: str) -> Column:
    """Extract the YYYYMM part of a date key without a calendar lookup."""
    return F.expr(f"{key} div 100")


def is_weekend(date: str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(date) >= 5
