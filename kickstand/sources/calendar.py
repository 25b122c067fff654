"""Generate the date dimension for any date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.dates import is_weekend, date_to_key

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a ``dim_calendar`` row for each day from ``start_date`` to ``end_date`` inclusive.

    Day and month names are looked up rather than formatted, because formatting depends on the
    session time zone, and some zones have skipped whole days.
    """
    dates_df = spark.range((end_date - start_date).days + 1).selectExpr(
        f"date_add(DATE '{start_date.isoformat()}', CAST(id AS int)) AS date_value"
    )
    return dates_df.select(
        date_to_key("date_value").alias("date_key"),
        "date_value",
        F.day("date_value").cast("smallint").alias("day_of_month"),
        F.month("date_value").cast("smallint").alias("month"),
        F.year("date_value").cast("smallint").alias("year"),
        F.lit(DAY_NAMES)[F.weekday("date_value")].alias("day_name"),
        F.lit(MONTH_NAMES)[F.month("date_value") - 1].alias("month_name"),
        is_weekend("date_value").alias("is_weekend"),
    )
