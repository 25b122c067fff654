"""Calendar dimension maintenance: detect missing dates and invalid date keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.dates import key_to_date
from kickstand.sources.calendar import build_calendar
from kickstand.sources.tables import Source, open_tables

# The date range allowed by the schema.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2100, 12, 31)


def calendar_dimension(
    spark: SparkSession,
    source: Source,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Build the date dimension, flagging dates missing from the stored calendar as ``is_new``."""
    existing_keys = open_tables(spark, source)["dim_calendar"].selectExpr(
        "date_key", "false AS is_new"
    )
    return (
        build_calendar(spark, start_date, end_date)
        .join(existing_keys, "date_key", "left")
        .fillna(True, ["is_new"])
    )


def date_key_to_date(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every date key in the calendar and the change log, flagging invalid ones.

    ``as_date`` is null if the key is not a valid date. ``in_calendar`` is true only if the
    calendar maps the key to that same date.
    """
    tables = open_tables(spark, source)
    change_log_keys = tables["rental_changes"].selectExpr(
        "explode(array(booking_date_key, pickup_date_key, return_date_key)) AS date_key"
    )
    return (
        tables["dim_calendar"]
        .select("date_key", "date_value")
        .unionByName(change_log_keys.dropna(), allowMissingColumns=True)
        .groupBy("date_key")
        .agg(F.max("date_value").alias("stored"))
        .withColumn("as_date", key_to_date("date_key"))
        .selectExpr(
            "date_key", "as_date", "coalesce(as_date = stored, false) AS in_calendar"
        )
    )
