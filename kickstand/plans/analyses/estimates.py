"""Approximate analyses using mergeable sketches, whose size doesn't grow with the booking count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.dates import key_to_year_month
from kickstand.functions.measures import is_completed
from kickstand.operators.dimensions import with_branch, with_channel, with_motorcycle
from kickstand.schema import MONEY_TYPE
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, open_tables

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_LOG_REGISTERS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
TICKET_PERCENTILES = (50, 90, 99)

# Route sketches are merged in two stages so that no task receives a sketch from every scan task.
SKETCH_MERGE_PARTITIONS = 512


def approx_distinct_customers(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per province and month, with subtotals and a grand total.

    Stores one HyperLogLog sketch per province and month as ``customer_sketches``. The totals are
    unions of the stored sketches and have null in the rolled-up columns.
    """
    tables = open_tables(spark, source)
    sketches = (
        with_branch(tables["fact_rental"], tables, "pickup")
        .groupBy(
            F.col("pickup_province_id").alias("province_id"),
            key_to_year_month("booking_date_key").alias("booking_month"),
        )
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("customer_id", HLL_LOG_REGISTERS).alias("customers"),
        )
    )
    return (
        Store(spark, out_dir)
        .save("customer_sketches", sketches)
        .cube("province_id", "booking_month")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper percentiles of completed booking totals by channel and category."""
    tables = open_tables(spark, source)
    completed = tables["fact_rental"].where(is_completed())
    # Convert to cents because the sketch uses doubles, which represent whole cents exactly.
    quantiles_cents = F.percentile_approx(
        (F.col("total_amount") * 100).cast("bigint"),
        [percentile / 100 for percentile in TICKET_PERCENTILES],
        QUANTILE_ACCURACY,
    ).cast("array<decimal(12,0)>")
    return (
        with_channel(with_motorcycle(completed, tables), tables)
        .groupBy("channel_name", "motorcycle_category")
        .agg(
            F.count("*").alias("bookings"),
            *[
                (quantiles_cents[index] / 100)
                .cast(MONEY_TYPE)
                .alias(f"p{percentile}_eur")
                for index, percentile in enumerate(TICKET_PERCENTILES)
            ],
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find the routes with at least ``1 / one_in`` of all bookings, in a single pass.

    Uses a frequent-items sketch instead of exact counts per route. The sketch never undercounts a
    reported route and overcounts by less than half the threshold, so no frequent route is missed
    and none below half the threshold is returned.
    """
    # The sketch overcounts by at most 3.5 * total bookings / number of tracked routes.
    max_items_tracked = math.ceil(3.5 * 2 * one_in)
    route_key_sql = "concat_ws('>', branch_pickup_id, branch_return_id)"
    sketches = (
        open_tables(spark, source)["fact_rental"]
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate({route_key_sql}, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("bookings"),
        )
    )
    top_routes_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * one_in})"
    # Group by a constant: in a global aggregation, an empty partition would yield an empty sketch,
    # which Spark can't combine.
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(top_routes_sql).alias("routes"),
            F.sum("bookings").alias("all_bookings"),
        )
        .selectExpr("inline(routes) AS (route, approx_bookings)", "all_bookings")
        .where(f"approx_bookings * {one_in} >= all_bookings")
        .selectExpr(
            "CAST(split_part(route, '>', 1) AS bigint) AS branch_pickup_id",
            "CAST(split_part(route, '>', 2) AS bigint) AS branch_return_id",
            "approx_bookings",
            "all_bookings",
        )
    )
