"""Risk analyses of damage fees, traffic fines and deposit coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import sum_money, percent
from kickstand.functions.measures import has_incident
from kickstand.operators import ordered
from kickstand.operators.dimensions import (
    with_channel,
    with_motorcycle,
    with_pickup_province,
)
from kickstand.operators.totals import gathered, aggregate_bookings
from kickstand.session import materialize_as_parquet
from kickstand.sources.tables import Source, open_tables


def deposit_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, damages and fines by deposit status."""
    tables = open_tables(spark, source)
    return (
        gathered(
            aggregate_bookings(
                tables, "deposit_status", measures=["bookings", "damages", "fines"]
            )
        )
        .withColumnsRenamed({"damages": "damage_eur", "fines": "fines_eur"})
        .orderBy(F.desc("bookings"), "deposit_status")
    )


def incident_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of bookings with damage or fines, by pickup province and channel."""
    tables = open_tables(spark, source)
    measures = ["bookings", "incidents"]
    branch_totals = aggregate_bookings(
        tables, "branch_pickup_id", "channel_id", measures=measures
    )
    incident_count = F.sum("incidents")
    booking_count = F.sum("bookings")
    return (
        with_channel(with_pickup_province(branch_totals, tables), tables)
        .groupBy("pickup_province", "channel_name")
        .agg(
            incident_count.alias("incident_bookings"),
            booking_count.alias("bookings"),
            percent(incident_count, booking_count).alias("incident_rate_pct"),
        )
        .transform(gathered)
        .orderBy(
            F.desc("incident_rate_pct"),
            F.desc("bookings"),
            "pickup_province",
            "channel_name",
        )
    )


def deposit_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the deposit shortfall and 95th percentile incident cost by category and channel.

    The percentile is exact. It is derived from cumulative counts over the distinct costs, because
    Spark's exact percentile would hold all costs of a group in a single task's memory.
    """
    tables = open_tables(spark, source)
    group_keys = ["motorcycle_category", "channel_name"]
    cost = F.col("damage_fee") + F.col("traffic_fines")
    shortfall = F.when(cost > F.col("deposit_amount"), cost - F.col("deposit_amount"))
    cost_counts = (
        with_channel(
            with_motorcycle(tables["fact_rental"].where(has_incident()), tables), tables
        )
        .groupBy(*group_keys, cost.alias("cost"))
        .agg(
            F.count("*").alias("cases"),
            F.count(shortfall).alias("cases_uncovered"),
            F.sum(shortfall).alias("excess"),
        )
    )
    partitioned_costs = ordered.range_partition(cost_counts, group_keys, ["cost"])
    totals = partitioned_costs.rows.groupBy(*group_keys).agg(
        F.sum("cases").alias("incidents"),
        sum_money(F.col("cost") * F.col("cases")).alias("cost_eur"),
        F.sum("cases_uncovered").alias("uncovered"),
        sum_money("excess").alias("shortfall_eur"),
    )
    cumulative_counts = partitioned_costs.scan(
        covered=ordered.running_sum("cases")
    ).rows
    return (
        cumulative_counts.join(materialize_as_parquet(totals), group_keys)
        .where(
            "covered * 100 >= incidents * 95 AND (covered - cases) * 100 < incidents * 95"
        )
        .selectExpr(*totals.columns, "cost AS cost_p95_eur")
    )
