"""Fleet analyses: utilization, most booked models, idle time and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions import measures
from kickstand.functions.arithmetic import safe_divide
from kickstand.operators import ordered
from kickstand.operators.dimensions import with_dates, with_motorcycle
from kickstand.operators.groups import (
    aggregate_groups,
    join_group_aggregates,
    split_hot_keys,
)
from kickstand.operators.totals import aggregate_bookings, volume_and_revenue
from kickstand.sources.tables import Source, Tables, open_tables

_HIRE_PERIOD_COLUMNS = ["motorcycle_id", "pickup_date", "return_date"]


def _completed_per_motorcycle(tables: Tables) -> DataFrame:
    return with_motorcycle(
        aggregate_bookings(tables, "motorcycle_id", status="completed"), tables
    )


def fleet_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Count bookings for every motorcycle, least used first, to find idle assets."""
    tables = open_tables(spark, source)
    counts = aggregate_bookings(tables, "motorcycle_id", measures=["bookings"])
    return (
        tables["dim_motorcycle"]
        .join(counts, "motorcycle_id", "left")
        .selectExpr(
            "motorcycle_id",
            "brand",
            "model",
            "category",
            "status AS motorcycle_status",
            "coalesce(bookings, 0) AS bookings",
        )
        .orderBy("bookings", "motorcycle_id")
    )


def brand_category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate completed bookings and revenue by brand and category, to guide purchases."""
    return (
        _completed_per_motorcycle(open_tables(spark, source))
        .groupBy("brand", "motorcycle_category")
        .agg(*volume_and_revenue())
        .orderBy(F.desc("revenue_gross_eur"), "brand", "motorcycle_category")
    )


def completed_per_model(tables: Tables) -> DataFrame:
    """Count completed bookings per brand and model, across engine sizes."""
    return (
        _completed_per_motorcycle(tables)
        .groupBy("brand", "motorcycle_model")
        .agg(F.sum("bookings").alias("bookings"))
    )


def most_booked_models(spark: SparkSession, source: Source, n: int = 1) -> DataFrame:
    """Return the ``n`` brand and model pairs with the most completed bookings."""
    models = completed_per_model(open_tables(spark, source))
    return models.orderBy(F.desc("bookings"), "brand", "motorcycle_model").limit(n)


def above_category_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return motorcycles with more completed bookings than their category's mean.

    Motorcycles without a completed booking are excluded from the mean.
    """
    motorcycles = _completed_per_motorcycle(open_tables(spark, source))
    group_keys = ["motorcycle_category"]
    aggregates = {"category_bookings": F.sum("bookings"), "category_size": F.count("*")}
    category_totals = aggregate_groups(
        motorcycles, group_keys, "motorcycle_id", **aggregates
    )
    average = safe_divide(
        F.col("category_bookings"), F.col("category_size"), digits=18, places=6
    )
    return (
        join_group_aggregates(motorcycles, category_totals, group_keys, "motorcycle_id")
        .where("bookings > category_bookings div category_size")
        .select(
            "motorcycle_id",
            "brand",
            "motorcycle_model",
            "motorcycle_category",
            "bookings",
            average.alias("avg_bookings"),
        )
        .orderBy("motorcycle_category", F.desc("bookings"), "motorcycle_id")
    )


def hire_periods(tables: Tables) -> DataFrame:
    """Return bookings that occupy a motorcycle over the interval ``[pickup_date, return_date)``."""
    on_hire = tables["fact_rental"].where(
        F.col("status").isin(*measures.ON_HIRE_STATUSES)
    )
    return with_dates(on_hire, tables, "pickup", "return").where(
        "pickup_date < return_date"
    )


def double_booked_motorcycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find bookings that overlap others for the same motorcycle, with their overlap count.

    Hires are shuffled once, by motorcycle. Hot keys (motorcycles with too many hires for one task)
    are first aggregated to their distinct periods, whose number is bounded by the calendar.
    """
    tables = open_tables(spark, source)
    hires = hire_periods(tables).select("rental_id", *_HIRE_PERIOD_COLUMNS)
    # A task holds up to three rows per hire: the hire, plus pickup and return events on overlap.
    regular_hires, hot_hires = split_hot_keys(
        hires, "motorcycle_id", tables["fact_rental"], growth=3
    )
    overlaps = _find_overlapping_periods(regular_hires.withColumn("count", F.lit(1)))
    if hot_hires is None:
        return overlaps
    return overlaps.unionByName(
        hot_hires.join(
            _find_overlapping_periods(hot_hires.groupBy(*_HIRE_PERIOD_COLUMNS).count()),
            _HIRE_PERIOD_COLUMNS,
        )
    )


def _find_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Return the periods that overlap other hires, with the overlap count in ``clashes``.

    Each input row represents ``count`` hires. A sweep line avoids a self-join: a hire overlaps all
    hires that started before its end, except those that ended by its start. Both are running
    counts over a motorcycle's pickup and return events.
    """
    motorcycle_window = Window.partitionBy("motorcycle_id")

    # Filter out non-overlapping hires first. They don't affect other hires' counts, and can be
    # identified from the latest preceding return and the next pickup.
    pickup_window = motorcycle_window.orderBy("pickup_date")
    preceding_window = pickup_window.rowsBetween(Window.unboundedPreceding, -1)
    adjacent_dates = {
        "held_until": F.max("return_date").over(preceding_window),
        "next_pickup": F.lead("pickup_date").over(pickup_window),
    }
    events = (
        periods.withColumns(adjacent_dates)
        .where("count > 1 OR pickup_date < held_until OR next_pickup < return_date")
        .withColumn("is_pickup", F.explode(F.lit([True, False])))
    )

    # Returns sort before pickups on the same day.
    event_window = motorcycle_window.orderBy(
        F.expr("IF(is_pickup, pickup_date, return_date)"), "is_pickup"
    )
    event_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = {
        "begun": F.expr("sum(IF(is_pickup, count, 0))").over(event_window),
        "ended": F.expr("sum(IF(is_pickup, 0, count))").over(event_window),
    }
    # Both counts are non-decreasing, so a period's max(begun) is the value at its return and its
    # min(ended) is the value at its pickup.
    period_window = Window.partitionBy(*_HIRE_PERIOD_COLUMNS)
    return (
        events.withColumns(running_counts)
        .withColumn(
            "clashes",
            F.max("begun").over(period_window) - F.min("ended").over(period_window) - 1,
        )
        .where("is_pickup")
        .select(*periods.drop("count").columns, "clashes")
    )


def motorcycle_idle_and_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count each motorcycle's idle days and transfers between completed rentals.

    A transfer is counted when a rental's pickup branch differs from the previous return branch.
    """
    tables = open_tables(spark, source)
    completed = tables["fact_rental"].where(measures.is_completed())
    rentals = with_dates(completed, tables, "pickup", "return").select(
        "motorcycle_id",
        "rental_id",
        "pickup_date",
        "return_date",
        "branch_pickup_id",
        "branch_return_id",
    )
    history = ordered.range_partition(
        rentals, ["motorcycle_id"], ["pickup_date", "rental_id"]
    ).scan(
        free_since=ordered.preceding_max("return_date"),
        left_at=ordered.lag_value("branch_return_id"),
    )
    idle_days = F.datediff(F.greatest("pickup_date", "free_since"), "free_since")
    usage = history.rows.groupBy("motorcycle_id").agg(
        F.count("*").alias("rentals"),
        F.count_if(F.col("branch_pickup_id") != F.col("left_at")).alias("transfers"),
        F.sum(idle_days).alias("idle_days"),
        F.max(idle_days).alias("longest_idle_days"),
    )
    return (
        tables["dim_motorcycle"]
        .select("motorcycle_id")
        .join(usage, "motorcycle_id", "left")
        .fillna(0, ["rentals", "transfers", "idle_days"])
    )
