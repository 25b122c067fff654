"""Enriched and summary views over the star schema, and the net revenue lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions import measures
from kickstand.functions.arithmetic import sum_money, percent, safe_divide
from kickstand.operators import dimensions
from kickstand.schema import MONEY_TYPE
from kickstand.sources.tables import Source, Tables, open_tables

ENRICHED_COLUMNS = [
    "rental_id",
    "booking_reference",
    "status AS rental_status",
    "deposit_status",
    "created_at",
    "customer_id",
    "first_name",
    "last_name",
    "nationality",
    "is_tourist",
    "motorcycle_id",
    "brand",
    "motorcycle_model",
    "motorcycle_category",
    "engine_cc",
    "branch_pickup_id AS pickup_branch_id",
    "pickup_branch_name",
    "pickup_city",
    "pickup_province",
    "pickup_autonomous_community",
    "branch_return_id AS return_branch_id",
    "return_branch_name",
    "channel_name",
    "payment_method",
    "promo_code",
    "booking_date",
    "pickup_date",
    "return_date",
    "rental_days",
    "daily_rate",
    "subtotal",
    "discount_amount",
    "net_before_tax",
    "tax_amount",
    "total_amount",
    "deposit_amount",
    "damage_fee",
    "traffic_fines",
    "has_incident",
]

# Join the largest dimensions first, so rows are still narrow if a shuffle is needed.
_ENRICHED_JOINS = [
    dimensions.with_customer,
    dimensions.with_motorcycle,
    lambda df, tables: dimensions.with_branch(df, tables, "return"),
    dimensions.with_pickup_province,
    dimensions.with_channel,
    dimensions.with_payment_method,
    lambda df, tables: dimensions.with_dates(df, tables, "booking", "pickup", "return"),
    dimensions.with_promo_code,
]

SUMMARY_KEY = ["pickup_autonomous_community", "pickup_province", "booking_month"]
SUMMARY_COUNTS = [
    "total_bookings",
    "completed_bookings",
    "lost_bookings",
    "rental_days",
    "incident_count",
]
SUMMARY_AMOUNTS = ["revenue_gross_eur", "revenue_net_before_tax_eur"]


def rental_enriched(
    spark: SparkSession, source: Source, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the denormalized view of bookings joined to their dimensions.

    A booking is dropped if any foreign key other than its promotion has no matching dimension
    row. Passing ``columns`` skips the joins that supply none of them, which Spark would not prune
    on its own. This returns the same rows as long as referential integrity holds.
    """
    tables = open_tables(spark, source)
    df = tables["fact_rental"]
    for join_dimension in _ENRICHED_JOINS:
        joined = join_dimension(df, tables)
        if not columns or set(columns) & (set(joined.columns) - set(df.columns)):
            df = joined
    derived_columns = {
        "net_before_tax": measures.net_before_tax(),
        "has_incident": measures.has_incident(),
    }
    exprs_by_name = {
        expression.split()[-1]: expression for expression in ENRICHED_COLUMNS
    }
    return df.withColumns(derived_columns).selectExpr(
        *[exprs_by_name[name] for name in columns or exprs_by_name]
    )


def enriched_preview(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows of the enriched view, ordered by booking id.

    The ids are found using only the join keys, and only the matching rows are then enriched.
    """
    tables = open_tables(spark, source)
    id_rows = (
        rental_enriched(spark, tables).select("rental_id").orderBy("rental_id").take(n)
    )
    # The id filter is pushed down to the scan, which reads only the matching pages. The limit
    # gives Spark a small size estimate, so it never shuffles a dimension for these rows.
    id_filter = F.col("rental_id").isin([row.rental_id for row in id_rows])
    bookings = tables["fact_rental"].where(id_filter).limit(n)
    enriched = rental_enriched(spark, tables.replace(fact_rental=bookings))
    return enriched.orderBy("rental_id").limit(n)


def rental_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize volume, lost bookings, revenue and incidents by pickup province and booking month.

    Revenue is booked revenue, so it includes lost bookings.
    """
    tables = open_tables(spark, source)
    return finalize_summary(compute_summary_totals(tables["fact_rental"], tables))


def compute_summary_totals(
    bookings: DataFrame, tables: Tables, also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute additive summary totals, which can be summed across disjoint sets of bookings."""
    branch_totals = (
        dimensions.with_dates(bookings, tables, "booking")
        .groupBy(
            *also_by,
            "branch_pickup_id",
            F.trunc("booking_date", "month").alias("booking_month"),
        )
        .agg(
            F.count("*").alias("total_bookings"),
            F.count_if(measures.is_completed()).alias("completed_bookings"),
            F.count_if(measures.is_lost()).alias("lost_bookings"),
            F.sum("rental_days").alias("rental_days"),
            F.count_if(measures.has_incident()).alias("incident_count"),
            F.sum("total_amount").alias("revenue_gross_eur"),
            F.sum(measures.net_before_tax()).alias("revenue_net_before_tax_eur"),
        )
    )
    return merge_summary_totals(
        dimensions.with_pickup_province(branch_totals, tables), also_by
    )


def merge_summary_totals(totals: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Combine additive summary rows into one per province and month."""
    return totals.groupBy(*also_by, *SUMMARY_KEY).agg(
        *[F.sum(name).alias(name) for name in SUMMARY_COUNTS],
        *[sum_money(name).alias(name) for name in SUMMARY_AMOUNTS],
    )


def finalize_summary(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the published summary columns from additive totals, retaining ``extra_columns``."""
    booking_count = F.col("total_bookings")
    return totals.select(
        *SUMMARY_KEY,
        "total_bookings",
        "completed_bookings",
        "lost_bookings",
        percent(F.col("lost_bookings"), booking_count).alias("lost_booking_rate_pct"),
        *SUMMARY_AMOUNTS,
        safe_divide(F.col("rental_days"), booking_count, digits=10).alias(
            "avg_rental_days"
        ),
        "incident_count",
        *extra_columns,
    )


def with_net_revenue(rental_ids: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``net_revenue`` for each ``rental_id``, using zero if the booking is lost or unknown."""
    # Semi-join first: a left join can't broadcast its left side, so even a few ids would
    # shuffle all bookings.
    matched_bookings = bookings.join(
        rental_ids.select("rental_id").distinct(), "rental_id", "left_semi"
    )
    revenue = matched_bookings.select(
        "rental_id", measures.net_revenue().alias("net_revenue")
    )
    return rental_ids.join(revenue, "rental_id", "left").withColumn(
        "net_revenue", F.coalesce("net_revenue", F.lit(0).cast(MONEY_TYPE))
    )


def net_revenue_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the stored net revenue before tax for every booking in the change log."""
    tables = open_tables(spark, source)
    rental_ids = tables["rental_changes"].select("rental_id").distinct()
    return with_net_revenue(rental_ids, tables["fact_rental"])
