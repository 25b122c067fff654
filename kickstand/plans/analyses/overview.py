"""Warehouse overview: row counts, the booking funnel and headline KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import sum_money, percent
from kickstand.functions.measures import has_incident, is_completed, is_lost
from kickstand.operators.frames import union_all
from kickstand.operators.totals import aggregate_bookings
from kickstand.sources.tables import Source, open_tables

MAIN_TABLES = (
    "dim_branch",
    "dim_calendar",
    "dim_customer",
    "dim_motorcycle",
    "fact_rental",
)


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in the five main tables, as a sanity check after a load."""
    tables = open_tables(spark, source)
    counts = (
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS rows")
        for name in MAIN_TABLES
    )
    return union_all(counts).orderBy("table_name")


def status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of bookings in each status."""
    # An unpartitioned window is safe here because there is only one row per status.
    total_bookings = F.sum("bookings").over(Window.partitionBy())
    return (
        aggregate_bookings(open_tables(spark, source), "status", measures=["bookings"])
        .withColumnRenamed("status", "rental_status")
        .withColumn("pct", percent(F.col("bookings"), total_bookings))
        .orderBy(F.desc("bookings"), "rental_status")
    )


def headline_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of KPIs: bookings by status, date range, revenue and three key rates."""
    booking_count = F.count("*")
    return open_tables(spark, source)["fact_rental"].agg(
        booking_count.alias("bookings"),
        *[
            F.count_if(F.col("status") == status).alias(f"{status}_bookings")
            for status in ("completed", "active", "cancelled", "no_show")
        ],
        F.min("booking_date_key").alias("first_booking_date_key"),
        F.max("booking_date_key").alias("last_booking_date_key"),
        sum_money("total_amount").alias("revenue_gross_eur"),
        sum_money(F.when(is_completed(), F.col("total_amount"))).alias(
            "revenue_completed_eur"
        ),
        percent(F.count("promo_id"), booking_count).alias("promo_pct"),
        percent(F.count_if(is_lost()), booking_count).alias("lost_pct"),
        percent(F.count_if(has_incident()), booking_count).alias("incident_pct"),
    )
