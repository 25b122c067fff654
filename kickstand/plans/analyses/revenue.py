"""Revenue analyses by channel, location, promotion, duration and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE, percent
from kickstand.functions.dates import is_weekend
from kickstand.functions.measures import (
    BAND_NAMES,
    BAND_NAMES_WITH_DAYS,
    is_completed,
    net_revenue,
)
from kickstand.operators import dimensions
from kickstand.operators.totals import (
    gathered,
    avg_per_booking,
    total,
    aggregate_bookings,
    volume_and_revenue,
)
from kickstand.sources.tables import Source, Tables, open_tables


def revenue_by_channel(
    spark: SparkSession, source: Source, status: str | None = None
) -> DataFrame:
    """Aggregate bookings, gross revenue and mean booking total per sales channel.

    Includes all bookings unless ``status`` is given.
    """
    tables = open_tables(spark, source)
    return (
        gathered(
            dimensions.with_channel(
                aggregate_bookings(tables, "channel_id", status=status), tables
            )
        )
        .groupBy("channel_name")
        .agg(*volume_and_revenue(), avg_per_booking("revenue").alias("avg_ticket_eur"))
        .orderBy(F.desc("revenue_gross_eur"), "channel_name")
    )


def completed_revenue_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue from completed bookings per sales channel."""
    return revenue_by_channel(spark, source, status="completed")


def revenue_by_province(
    spark: SparkSession, source: Source, status: str | None = None
) -> DataFrame:
    """Aggregate bookings, gross revenue and mean duration per pickup province.

    Includes all bookings unless ``status`` is given.
    """
    tables = open_tables(spark, source)
    measures = ["bookings", "revenue", "days"]
    per_branch = aggregate_bookings(
        tables, "branch_pickup_id", measures=measures, status=status
    )
    return (
        dimensions.with_pickup_province(per_branch, tables)
        .groupBy("pickup_autonomous_community", "pickup_province")
        .agg(
            *volume_and_revenue(), avg_per_booking("days", digits=10).alias("avg_days")
        )
        .transform(gathered)
        .orderBy(F.desc("revenue_gross_eur"), "pickup_province")
    )


def completed_revenue_by_province(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue from completed bookings per pickup province."""
    return revenue_by_province(spark, source, status="completed")


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up yearly completed revenue by branch, province, community and overall, with growth.

    Growth is year over year, and null if the previous calendar year had no revenue.
    """
    tables = open_tables(spark, source)
    per_branch = (
        dimensions.with_dates(
            tables["fact_rental"].where(is_completed()), tables, "booking"
        )
        .groupBy("branch_pickup_id", F.year("booking_date").alias("booking_year"))
        .agg(F.count("*").alias("bookings"), F.sum("total_amount").alias("revenue"))
    )
    with_location = dimensions.with_pickup_province(
        per_branch, tables
    ).withColumnsRenamed(
        {
            "pickup_autonomous_community": "autonomous_community",
            "pickup_province": "province_name",
            "branch_pickup_id": "branch_id",
        }
    )
    location_keys = ["autonomous_community", "province_name", "branch_id"]
    levels = {
        "branch": location_keys,
        "province": location_keys[:2],
        "community": location_keys[:1],
        "total": [],
    }
    rolled_up = with_location.groupingSets(
        [[*columns, "booking_year"] for columns in levels.values()],
        *location_keys,
        "booking_year",
    ).agg(
        F.lit(list(levels))[F.bit_count(F.grouping_id())].alias("level"),
        *volume_and_revenue(),
    )

    revenue = F.col("revenue_gross_eur")
    prev_year_window = (
        Window.partitionBy(*location_keys).orderBy("booking_year").rangeBetween(-1, -1)
    )
    prev_revenue = F.max(revenue).over(prev_year_window)
    return rolled_up.select(
        "level",
        *location_keys,
        "booking_year",
        "bookings",
        revenue,
        percent(revenue - prev_revenue, prev_revenue, digits=22).alias("growth_pct"),
    )


def promo_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, discounts and revenue per promo code, including bookings without one."""
    tables = open_tables(spark, source)
    per_promo = aggregate_bookings(
        tables, "promo_id", measures=["bookings", "discounts", "revenue"]
    )
    return (
        gathered(dimensions.with_promo_code(per_promo, tables))
        .groupBy("promo_code")
        .agg(
            total("bookings").alias("bookings"),
            total("discounts").alias("total_discount_given_eur"),
            total("revenue").alias("revenue_gross_eur"),
        )
        .orderBy(F.desc("bookings"), "promo_code")
    )


def duration_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, mean total and mean duration for short, medium and long rentals."""
    measures = ["bookings", "revenue", "days"]
    return (
        gathered(
            aggregate_bookings(
                open_tables(spark, source), "duration_band", measures=measures
            )
        )
        .groupBy(_duration_segment(BAND_NAMES_WITH_DAYS))
        .agg(
            total("bookings").alias("bookings"),
            avg_per_booking("revenue").alias("avg_ticket_eur"),
            avg_per_booking("days", digits=10).alias("avg_days"),
        )
        .orderBy(F.desc("bookings"), "duration_segment")
    )


def rate_by_duration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the mean daily rate and mean total of completed bookings across duration segments."""
    tables = open_tables(spark, source)
    measures = ["bookings", "daily_rates", "revenue"]
    return (
        gathered(
            aggregate_bookings(
                tables, "duration_band", measures=measures, status="completed"
            )
        )
        .groupBy(_duration_segment(BAND_NAMES))
        .agg(
            avg_per_booking("daily_rates").alias("avg_daily_rate"),
            avg_per_booking("revenue").alias("avg_total"),
        )
        .orderBy(F.desc("avg_daily_rate"), "duration_segment")
    )


def _duration_segment(labels: tuple[str, str, str]) -> Column:
    return F.lit(list(labels))[F.col("duration_band")].alias("duration_segment")


def weekend_vs_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekend and weekday bookings, based on the booking date, not the calendar's flag."""
    tables = open_tables(spark, source)
    day_type = F.when(is_weekend("booking_date"), "Weekend").otherwise("Weekday")
    return (
        gathered(
            dimensions.with_dates(
                aggregate_bookings(tables, "booking_date_key"), tables, "booking"
            )
        )
        .groupBy(day_type.alias("day_type"))
        .agg(
            total("bookings").alias("bookings"),
            avg_per_booking("revenue").alias("avg_ticket_eur"),
        )
        .orderBy(F.desc("bookings"), "day_type")
    )


def monthly_revenue(tables: Tables) -> DataFrame:
    """Aggregate completed bookings and revenue per booking month.

    The result is small enough for an unpartitioned window.
    """
    per_day = aggregate_bookings(tables, "booking_date_key", status="completed")
    return (
        gathered(dimensions.with_dates(per_day, tables, "booking"))
        .groupBy(F.trunc("booking_date", "month").alias("month"))
        .agg(*volume_and_revenue())
    )


def monthly_running_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return completed revenue by booking month, with a running total across all months."""
    running_total = F.sum("revenue_gross_eur").over(Window.orderBy("month"))
    return (
        monthly_revenue(open_tables(spark, source))
        .withColumn("revenue_running_eur", running_total.cast(MONEY_TOTAL_TYPE))
        .orderBy("month")
    )


def month_revenue_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank booking months by completed revenue, using a dense rank so ties leave no gaps."""
    rank = F.dense_rank().over(Window.orderBy(F.desc("revenue_gross_eur")))
    return (
        monthly_revenue(open_tables(spark, source))
        .select("month", "revenue_gross_eur", rank.cast("bigint").alias("revenue_rank"))
        .orderBy("revenue_rank", "month")
    )


def gross_vs_net_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking's gross total and net revenue before tax (zero for lost bookings)."""
    return open_tables(spark, source)["fact_rental"].select(
        "rental_id",
        F.col("status").alias("rental_status"),
        F.col("total_amount").alias("revenue_gross_eur"),
        net_revenue().alias("revenue_net_before_tax_eur"),
    )
