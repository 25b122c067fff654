"""Branch network analyses: flows between branches, peak demand and fleet rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.measures import is_completed
from kickstand.operators import ordered
from kickstand.operators.components import connected_components
from kickstand.operators.dimensions import with_branch, with_dates
from kickstand.operators.totals import aggregate_bookings
from kickstand.operators.walks import random_walk
from kickstand.plans.analyses.fleet import hire_periods
from kickstand.session import checkpoint_rows
from kickstand.sources.tables import Source, Tables, open_tables


def _bookings_per_route(tables: Tables, status: str | None = None) -> DataFrame:
    """Count bookings per pickup and return branch, excluding routes with an unknown branch."""
    route_keys = ["branch_pickup_id", "branch_return_id"]
    counts = aggregate_bookings(
        tables, *route_keys, measures=["bookings"], status=status
    )
    return with_branch(counts, tables, "pickup", "return")


def _completed_routes(tables: Tables) -> DataFrame:
    return _bookings_per_route(tables, "completed").withColumnsRenamed(
        {"branch_pickup_id": "origin", "branch_return_id": "target"}
    )


def branch_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings per pickup and return branch, including same-branch returns."""
    tables = open_tables(spark, source)
    name_columns = ["pickup_branch_name", "return_branch_name"]
    return (
        _bookings_per_route(tables)
        .groupBy(*name_columns)
        .agg(F.sum("bookings").alias("bookings"))
        .orderBy(F.desc("bookings"), *name_columns)
    )


def branch_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent hires per branch and month, for fleet sizing.

    The load changes only when a hire starts or ends, so this processes intervals of constant load,
    split at month boundaries, instead of exploding each booking into days.
    """
    load_changes = (
        hire_periods(open_tables(spark, source))
        .selectExpr(
            "branch_pickup_id AS branch_id",
            "stack(2, pickup_date, 1, return_date, -1) AS (first_day, step)",
        )
        .groupBy("branch_id", "first_day")
        .agg(F.sum("step").alias("step"))
    )
    # Each window partition has at most one row per calendar day, regardless of booking volume.
    daily_window = Window.partitionBy("branch_id").orderBy("first_day")
    intervals = load_changes.withColumns(
        {
            "on_hire": F.sum("step").over(daily_window),
            "final_day": F.date_sub(F.lead("first_day").over(daily_window), 1),
        }
    ).where("on_hire > 0")

    months_sql = "sequence(trunc(first_day, 'month'), final_day, INTERVAL 1 MONTH)"
    monthly_intervals = intervals.withColumn(
        "month", F.explode(F.expr(months_sql))
    ).withColumns(
        {
            "first_day": F.greatest("first_day", "month"),
            "final_day": F.least("final_day", F.last_day("month")),
        }
    )
    return monthly_intervals.groupBy("branch_id", "month").agg(
        F.sum(F.col("on_hire") * (F.datediff("final_day", "first_day") + 1)).alias(
            "hire_days"
        ),
        F.max("on_hire").alias("peak_on_hire"),
        F.min_by("first_day", F.struct(-F.col("on_hire"), "first_day")).alias(
            "peak_date"
        ),
    )


def branch_imbalance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each branch's monthly and cumulative net gain of motorcycles from one-way rentals."""
    tables = open_tables(spark, source)
    completed = tables["fact_rental"].where(is_completed())
    one_way = completed.where("branch_pickup_id <> branch_return_id")
    movements = with_dates(one_way, tables, "pickup", "return").selectExpr(
        """stack(2, branch_pickup_id, pickup_date, false, branch_return_id, return_date, true)
        AS (branch_id, day, arrives)"""
    )
    running_window = Window.partitionBy("branch_id").orderBy("month")
    return (
        movements.groupBy("branch_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_gain", F.col("arrivals") - F.col("departures"))
        .withColumn("running_gain", F.sum("net_gain").over(running_window))
    )


def fleet_rebalancing_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Plan transfers within each province to offset the imbalance from completed one-way rentals.

    Surpluses and deficits are each sorted by size, largest first, and the k-th surplus motorcycle
    fills the k-th vacancy. A running sum gives each branch's end offset on its side. The sending
    and receiving branches are constant between consecutive offsets, so sorting the offsets of
    both sides together yields the plan without a cross join of branches.
    """
    routes = _completed_routes(open_tables(spark, source)).where("origin <> target")
    balances = (
        routes.selectExpr(
            """stack(2, pickup_province_id, origin, -bookings, return_province_id, target, bookings)
            AS (province_id, branch_id, gain)"""
        )
        .groupBy("province_id", "branch_id")
        .agg((F.sum("gain") > 0).alias("gives"), F.abs(F.sum("gain")).alias("quantity"))
        .where("quantity > 0")
    )
    partition_keys = ["province_id", "gives"]
    sorted_balances = ordered.range_partition(
        balances, partition_keys, [F.desc("quantity"), "branch_id"]
    )
    end_offsets = sorted_balances.scan(place=ordered.running_sum("quantity")).rows

    # In descending order, an offset belongs to the branch with the lowest end offset seen so far
    # on each side.
    branch_offset = F.struct("place", "branch_id")
    intervals = ordered.range_partition(
        end_offsets, ["province_id"], [F.desc("place"), "gives"]
    ).scan(
        giver=ordered.running_min(F.when(F.col("gives"), branch_offset)),
        taker=ordered.running_min(F.when(~F.col("gives"), branch_offset)),
        next_place=ordered.lead_value("place"),
    )
    return intervals.rows.selectExpr(
        "province_id",
        "giver.branch_id AS from_branch_id",
        "taker.branch_id AS to_branch_id",
        "place - coalesce(next_place, 0) AS motorcycles",
    ).where(
        "from_branch_id IS NOT NULL AND to_branch_id IS NOT NULL AND motorcycles > 0"
    )


def branch_exchange_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Group branches connected by bidirectional routes into zones that can share a fleet.

    ``leaving_bookings`` counts a branch's completed rentals that ended in another zone.
    """
    tables = open_tables(spark, source)
    one_way = _completed_routes(tables).where("origin <> target")
    routes = checkpoint_rows(one_way.select("origin", "target", "bookings"))
    bidirectional_edges = (
        routes.groupBy(F.least("origin", "target"), F.greatest("origin", "target"))
        .count()
        .where("count = 2")
        .drop("count")
    )
    components = connected_components(
        tables["dim_branch"].select("branch_id"), bidirectional_edges
    )
    zones = checkpoint_rows(components.toDF("branch_id", "zone_id", "zone_branches"))
    cross_zone_counts = (
        routes.join(
            zones.selectExpr("branch_id AS target", "zone_id AS target_zone"), "target"
        )
        .join(
            zones.selectExpr("branch_id AS origin", "zone_id AS origin_zone"), "origin"
        )
        .where("origin_zone <> target_zone")
        .groupBy(F.col("origin").alias("branch_id"))
        .agg(F.sum("bookings").alias("leaving_bookings"))
    )
    return zones.join(cross_zone_counts, "branch_id", "left").fillna(
        0, ["leaving_bookings"]
    )


def fleet_drift(spark: SparkSession, source: Source, rentals: int = 20) -> DataFrame:
    """Project the fleet distribution after ``rentals`` more rentals each, without rebalancing.

    Runs a random walk starting from the distribution of completed pickups. At each step, a
    branch's share is redistributed in proportion to where its past rentals were returned. A
    branch without pickups keeps its share.
    """
    tables = open_tables(spark, source)
    routes = _completed_routes(tables).select("origin", "target", "bookings")
    shares = random_walk(
        tables["dim_branch"].select("branch_id"), routes, steps=rentals
    )
    return shares.toDF("branch_id", "start_share", "final_share")
