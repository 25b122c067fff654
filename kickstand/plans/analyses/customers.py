"""Customer analyses: spend, retention and identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE, mean, sum_money, percent
from kickstand.functions.measures import is_completed
from kickstand.operators import ordered
from kickstand.operators.components import connected_components
from kickstand.operators.dimensions import with_customer, with_dates
from kickstand.operators.groups import find_duplicates_by_key
from kickstand.operators.totals import aggregate_bookings
from kickstand.schema import MONEY_TYPE
from kickstand.sources.tables import Source, Tables, open_tables

# Shorter values are extensions or placeholders rather than real phone numbers.
MIN_PHONE_DIGITS = 7


def _completed_spend(tables: Tables) -> DataFrame:
    totals = aggregate_bookings(tables, "customer_id", status="completed")
    return totals.withColumnRenamed("revenue", "total_spent_eur")


def top_customers(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by spend on completed bookings, breaking ties by lowest id."""
    tables = open_tables(spark, source)
    customer_spend = with_customer(_completed_spend(tables), tables).select(
        "customer_id",
        "first_name",
        "last_name",
        "nationality",
        "is_tourist",
        "total_spent_eur",
        "bookings",
    )
    return ordered.top_n(
        customer_spend, n, [F.desc("total_spent_eur"), "customer_id"], "rn_spend"
    )


def above_average_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the premium segment: customers whose completed spend is above the mean.

    Customers without a completed booking are excluded from the mean.
    """
    tables = open_tables(spark, source)
    customer_spend = with_customer(_completed_spend(tables), tables)
    spend = F.col("total_spent_eur")
    totals = customer_spend.agg(
        F.expr("struct(sum(total_spent_eur) AS spend, count(*) AS n)")
    ).scalar()
    # Multiply by the count instead of dividing by it to keep the comparison exact.
    return (
        customer_spend.where(spend * totals["n"] > totals["spend"])
        .select("customer_id", "first_name", "last_name", spend)
        .orderBy(spend.desc(), "customer_id")
    )


def customer_value_deciles(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by completed spend, with their decile and the cumulative spend."""
    spend = _completed_spend(open_tables(spark, source)).drop("bookings")
    by_spend = ordered.range_partition(
        spend, [], [F.desc("total_spent_eur"), "customer_id"]
    )
    ranked = by_spend.scan(
        rn_spend=ordered.row_number(), so_far=ordered.running_sum("total_spent_eur")
    )
    customer_count = by_spend.rows.agg(F.count("*")).scalar()
    return ranked.rows.withColumn("customers", customer_count).select(
        "customer_id",
        "total_spent_eur",
        "rn_spend",
        F.expr("int(1 + 10 * (rn_spend - 1) div customers)").alias("decile"),
        F.col("so_far").cast(MONEY_TOTAL_TYPE).alias("cumulative_spent_eur"),
    )


def repeat_customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the tourists and locals who have booked, with their mean bookings per customer."""
    tables = open_tables(spark, source)
    per_customer = aggregate_bookings(tables, "customer_id", measures=["bookings"])
    return (
        with_customer(per_customer, tables)
        .groupBy("is_tourist")
        .agg(
            F.count("*").alias("customers"),
            mean("bookings", digits=10).alias("avg_bookings_per_customer"),
        )
        .orderBy(F.desc("is_tourist"))
    )


def signup_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention per sign-up month cohort, split into tourists and locals.

    A customer is active in a month if they have a completed booking in it. Bookings dated before
    the sign-up month are excluded.
    """
    tables = open_tables(spark, source)
    cohort_keys = ["cohort_month", "is_tourist"]
    customer_cohorts = with_dates(tables["dim_customer"], tables, "created").select(
        "customer_id",
        F.trunc("created_date", "month").alias("cohort_month"),
        "is_tourist",
    )
    customer_months = (
        with_dates(tables["fact_rental"].where(is_completed()), tables, "booking")
        .groupBy("customer_id", F.trunc("booking_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
    )
    activity = (
        customer_months.join(customer_cohorts, "customer_id")
        .where("month >= cohort_month")
        .groupBy(*cohort_keys, "month")
        .agg(F.count("*").alias("active_customers"), sum_money("spend").alias("spend"))
    )
    cohort_sizes = customer_cohorts.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_size")
    )
    return activity.join(cohort_sizes, cohort_keys).select(
        *cohort_keys,
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        F.col("spend").alias("revenue_gross_eur"),
    )


def customer_ticket_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each completed booking's total with the same customer's previous one.

    Rows are returned in comparison order: by customer, booking date and rental id.
    """
    tables = open_tables(spark, source)
    bookings = with_dates(
        tables["fact_rental"].where(is_completed()), tables, "booking"
    ).select("rental_id", "customer_id", "booking_date", "total_amount")
    history = ordered.range_partition(
        bookings, ["customer_id"], ["booking_date", "rental_id"]
    ).scan(prev_total_amount=ordered.lag_value("total_amount"))
    delta = F.col("total_amount") - F.col("prev_total_amount")
    return history.rows.withColumn("delta_vs_prev", delta.cast(MONEY_TYPE))


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve customer identities by grouping accounts transitively linked by email or phone.

    Emails are compared ignoring ASCII case and surrounding spaces, and phones by digits only.
    """
    accounts = open_tables(spark, source)["dim_customer"]
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    contacts = (
        accounts.withColumns(
            {"email": email, "phone": F.regexp_replace("phone", "[^0-9]+", "")}
        )
        .unpivot("customer_id", ["email", "phone"], "kind", "contact")
        .where(f"length(contact) >= IF(kind = 'phone', {MIN_PHONE_DIGITS}, 1)")
    )
    # Link each account to the first one with the same contact to avoid generating all pairs.
    edges = find_duplicates_by_key(contacts, ["kind", "contact"], "customer_id").select(
        "customer_id", "first_id"
    )
    components = connected_components(accounts.select("customer_id"), edges)
    return components.toDF("customer_id", "group_id", "group_size")
