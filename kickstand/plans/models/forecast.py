"""Forecast monthly demand per branch, one year ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.dates import key_to_year_month
from kickstand.session import checkpoint_rows
from kickstand.sources.tables import Source, open_tables

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DECAY = 0.5


def demand_forecast(spark: SparkSession, source: Source, year: int = 2025) -> DataFrame:
    """Forecast each branch's monthly pickups in ``year`` from all earlier pickups.

    Most branches have too little data to estimate seasonality, so demand is forecast for the
    whole network and then allocated by each branch's share of recent pickups. Actual pickups and
    a flat baseline (the previous year's monthly average) are included for comparison.
    """
    monthly_pickups = checkpoint_rows(
        open_tables(spark, source)["fact_rental"]
        .groupBy(
            "branch_pickup_id",
            key_to_year_month("pickup_date_key").alias("pickup_month"),
        )
        .agg(F.count("*").alias("pickups"))
    )
    history = monthly_pickups.where(F.col("pickup_month") <= year * 100).selectExpr(
        "branch_pickup_id",
        "pickup_month % 100 AS month",
        f"{year} - pickup_month div 100 AS years_ago",
        "pickups",
        f"pickups * pow({YEARLY_DECAY}, years_ago) AS weighted",
    )
    branch_totals = history.groupBy("branch_pickup_id").agg(
        F.sum("weighted").alias("branch_weight"),
        F.expr(
            "sum(IF(years_ago = 1 AND month BETWEEN 1 AND 12, pickups, 0)) AS last_year"
        ),
    )
    return (
        branch_totals.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(_forecast_network_demand(history), "month", "left")
        .withColumn("pickup_month", F.col("month").cast("bigint") + year * 100)
        .join(monthly_pickups, ["branch_pickup_id", "pickup_month"], "left")
        .selectExpr(
            "branch_pickup_id",
            "pickup_month",
            "coalesce(pickups, 0) AS actual_bookings",
            "last_year / 12 AS baseline_bookings",
            "coalesce(branch_weight * pickups_per_weight, 0D) AS forecast_bookings",
        )
    )


def _forecast_network_demand(history: DataFrame) -> DataFrame:
    """Return the expected pickups per unit of branch weight for each calendar month.

    The network forecast is the same month last year times the median year-over-year growth of
    the twelve months. The median is robust to a ramp-up period or a single outlier month.
    """
    monthly_totals = history.groupBy("month").agg(
        F.sum("weighted").alias("weight"),
        F.expr("sum(IF(years_ago = 1, pickups, 0)) AS last_year"),
        F.expr("sum(IF(years_ago = 2, pickups, 0)) AS year_before"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    all_months = Window.partitionBy()
    growth = F.percentile(F.try_divide("last_year", "year_before"), 0.5).over(
        all_months
    )
    growth = F.coalesce(growth, F.lit(1.0))
    pickups_per_weight = F.try_divide(
        F.col("last_year") * growth, F.sum("weight").over(all_months)
    )
    return monthly_totals.select(
        "month", pickups_per_weight.alias("pickups_per_weight")
    )
