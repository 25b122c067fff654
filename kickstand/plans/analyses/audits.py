"""Data quality audits of the warehouse: declared rules, and errors those rules don't catch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.measures import VAT_RATE, expected_tax, net_before_tax
from kickstand.operators.audit import audit
from kickstand.operators.dimensions import with_dates
from kickstand.operators.groups import find_duplicates_by_key
from kickstand.schema import MONEY_TYPE
from kickstand.sources.tables import Source, open_tables

# Bookings that match on all of these columns are duplicate submissions of the same booking.
BOOKING_DEDUP_KEY = [
    "customer_id",
    "motorcycle_id",
    "booking_date_key",
    "pickup_date_key",
    "return_date_key",
    "total_amount",
]


def warehouse_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the violations of each declared rule, since the stored tables don't enforce them."""
    return audit(open_tables(spark, source))


def tax_audit(
    spark: SparkSession, source: Source, rate: Decimal | float = VAT_RATE, n: int = 10
) -> DataFrame:
    """Return the ``n`` bookings whose stored tax differs most from the tax expected at ``rate``.

    Bookings are ranked by the unrounded absolute difference, with ties broken by lowest id.
    """
    tax_diff = F.col("tax_amount") - expected_tax(rate)
    return (
        open_tables(spark, source)["fact_rental"]
        .withColumn("distance", F.abs(tax_diff))
        .orderBy(F.desc("distance"), "rental_id")
        .limit(n)
        .select(
            "rental_id",
            "subtotal",
            "discount_amount",
            "tax_amount",
            expected_tax(rate).cast(MONEY_TYPE).alias("expected_tax"),
            tax_diff.cast("decimal(13,2)").alias("tax_diff"),
        )
    )


def rental_days_between(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of calendar days between pickup and return for each booking."""
    tables = open_tables(spark, source)
    return with_dates(tables["fact_rental"], tables, "pickup", "return").select(
        "rental_id", F.datediff("return_date", "pickup_date").alias("days_between")
    )


def booking_reconciliation(
    spark: SparkSession, source: Source, rate: Decimal | float = VAT_RATE
) -> DataFrame:
    """Return the bookings whose tax, total or charged days don't match their other columns.

    The days check is skipped if the pickup or return date is missing from the calendar.
    """
    tables = open_tables(spark, source)
    checks = {
        "tax": ("tax_amount", expected_tax(rate)),
        "total": ("total_amount", net_before_tax() + F.col("tax_amount")),
        "days": ("rental_days", F.datediff("return_date", "pickup_date")),
    }
    decimal_type = "decimal(14,2)"
    comparisons = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.col(stored_col).cast(decimal_type).alias("stored"),
            expected.cast(decimal_type).alias("expected"),
        )
        for rule, (stored_col, expected) in checks.items()
    ]
    return (
        with_dates(tables["fact_rental"], tables, "pickup", "return", how="left")
        .select("rental_id", F.inline(F.array(*comparisons)))
        .where("stored <> expected")
        .withColumn(
            "difference", (F.col("stored") - F.col("expected")).cast(decimal_type)
        )
    )


def duplicate_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings resubmitted under a new id, which pass key constraints but inflate revenue."""
    bookings = open_tables(spark, source)["fact_rental"]
    return (
        find_duplicates_by_key(bookings, BOOKING_DEDUP_KEY, "rental_id")
        .where("rental_id <> first_id")
        .selectExpr(
            "rental_id",
            "first_id AS original_rental_id",
            "group_size",
            "customer_id",
            "total_amount",
        )
    )
