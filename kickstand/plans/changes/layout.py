"""Cluster the bookings and query them with partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.dates import key_to_year_month
from kickstand.operators.frames import union_all
from kickstand.operators.totals import aggregate_bookings
from kickstand.plans.analyses.views import rental_summary
from kickstand.plans.changes.revisions import publish_revision
from kickstand.sources.clustering import MONTH_PARTITION_COLUMN, stage_bookings
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables

# Default drill-down period, as the first and last booking date keys.
SUMMER_SEASON = (20250604, 20250915)


def write_clustered(
    tables: Tables,
    store: Store,
    sort_columns: Sequence[str] = ("branch_pickup_id", "customer_id"),
) -> Tables:
    """Publish ``fact_rental`` partitioned by booking month and sorted by ``sort_columns``.

    Returns the tables with the clustered copy, usable as a source for any job and for
    ``filter_bookings``. Later loads and changes to the store preserve the layout.
    """
    clustered = stage_bookings(store, tables["fact_rental"], sort_columns)
    publish_revision(store, tables, {"fact_rental": clustered})
    return tables.replace(fact_rental=clustered)


def filter_bookings(
    spark: SparkSession,
    source: Source,
    period: tuple[int, int] | None = None,
    branch_id: int | None = None,
    customer_id: int | None = None,
) -> Tables:
    """Return the source tables with the bookings filtered, for use in any analysis.

    ``period`` is an inclusive range of booking date keys, and ``branch_id`` is the pickup branch.
    On clustered bookings, the period prunes month partitions, and Parquet statistics and Bloom
    filters skip other branches and customers. The layout never affects which rows are returned.
    """
    tables = open_tables(spark, source)
    bookings = tables["fact_rental"]
    stored_table = tables.stored("fact_rental")
    if period:
        if stored_table and MONTH_PARTITION_COLUMN in stored_table.layout:
            start_key, end_key = period
            bookings = stored_table.read(
                spark,
                f"{MONTH_PARTITION_COLUMN} BETWEEN {start_key:d} div 100 AND {end_key:d} div 100",
            )
        bookings = bookings.where(F.col("booking_date_key").between(*period))
    for column, value in (
        ("branch_pickup_id", branch_id),
        ("customer_id", customer_id),
    ):
        if value is not None:
            bookings = bookings.where(F.col(column) == value)
    return tables.replace(fact_rental=bookings)


def clustered_write(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the bookings in a clustered layout and return control totals from the stored copy."""
    clustered = write_clustered(open_tables(spark, source), Store(spark, out_dir))[
        "fact_rental"
    ]
    return clustered.groupBy(
        key_to_year_month("booking_date_key").alias(MONTH_PARTITION_COLUMN),
        "branch_pickup_id",
    ).agg(
        F.count("*").alias("bookings"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").alias("revenue_gross_eur"),
        F.min("booking_date_key").alias("first_date_key"),
        F.max("booking_date_key").alias("last_date_key"),
    )


def booking_drilldown(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    period: tuple[int, int] = SUMMER_SEASON,
    branch_id: int | None = None,
    customer_id: int | None = None,
) -> DataFrame:
    """Cluster the bookings, then summarize one period, one pickup branch and one customer.

    Each ``scope`` is an independent query on the stored copy, aggregated by province and month.
    The branch and customer default to those with the highest completed revenue, with ties broken
    by the lower id; a defaulted scope is omitted if there are no completed bookings. To query the
    same copy again, pass ``filter_bookings(spark, out_dir, ...)`` to any analysis.
    """
    tables = write_clustered(open_tables(spark, source), Store(spark, out_dir))

    def summarize_scope(scope: str, scope_id: int | None, **filters) -> DataFrame:
        return rental_summary(spark, filter_bookings(spark, tables, **filters)).select(
            F.lit(scope).alias("scope"),
            F.lit(scope_id).cast("bigint").alias("scope_id"),
            "*",
        )

    def resolve_scope_ids(requested_id: int | None, key: str) -> list[int]:
        if requested_id is not None:
            return [requested_id]
        revenue_by_key = aggregate_bookings(tables, key, status="completed")
        return [
            row[key]
            for row in revenue_by_key.orderBy(F.desc("revenue"), key)
            .select(key)
            .take(1)
        ]

    branch_ids = resolve_scope_ids(branch_id, "branch_pickup_id")
    customer_ids = resolve_scope_ids(customer_id, "customer_id")
    return union_all(
        [
            summarize_scope("period", None, period=period),
            *[
                summarize_scope("branch", branch, branch_id=branch)
                for branch in branch_ids
            ],
            *[
                summarize_scope("customer", customer, customer_id=customer)
                for customer in customer_ids
            ],
        ]
    )
