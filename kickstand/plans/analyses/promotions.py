"""Promotion impact, measured against comparable bookings without a promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.dates import key_to_year_month
from kickstand.functions.measures import is_lost, net_before_tax
from kickstand.operators.dimensions import with_branch
from kickstand.sources.tables import Source, open_tables


def promo_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each promotion's lost booking rate, duration and net revenue with peer bookings.

    A booking's peers have no promotion and the same channel, pickup province and booking month.
    The means cover only bookings that have peers. Peer means are weighted by the promotion's
    bookings in each group, to control for season and region. Unused promotions are included.

    The fact table is aggregated once and the comparison uses the aggregates, avoiding a self-join.
    """
    tables = open_tables(spark, source)
    measures = {
        "lost_pct": F.when(is_lost(), 100).otherwise(0),
        "avg_days": F.col("rental_days"),
        "avg_net_eur": F.when(is_lost(), 0).otherwise(net_before_tax()),
    }
    month = key_to_year_month("booking_date_key").alias("month")
    per_branch = (
        tables["fact_rental"]
        .groupBy("promo_id", "channel_id", month, "branch_pickup_id")
        .agg(
            F.count("*").alias("n"),
            *[F.sum(expr).alias(name) for name, expr in measures.items()],
        )
    )
    peer_keys = ["channel_id", "month", "pickup_province_id"]
    groups = (
        with_branch(per_branch, tables, "pickup")
        .groupBy("promo_id", *peer_keys)
        .agg(*[F.sum(name).alias(name) for name in ("n", *measures)])
    )

    # Each window partition has only one row per promotion.
    peer_totals = F.when(F.isnull("promo_id"), F.struct("n", *measures))
    groups = groups.withColumn(
        "peers", F.max(peer_totals).over(Window.partitionBy(*peer_keys))
    )
    has_peers = F.isnotnull("peers")
    compared_count = F.sum(F.when(has_peers, F.col("n")))
    means = []
    for name in measures:
        peer_mean = F.col("peers")[name].cast("double") / F.col("peers.n")
        means += [
            (
                F.sum(F.when(has_peers, F.col(name))).cast("double") / compared_count
            ).alias(name),
            (F.sum(F.col("n") * peer_mean) / compared_count).alias(f"peer_{name}"),
        ]
    impact = groups.groupBy("promo_id").agg(
        F.sum("n").alias("bookings"), compared_count.alias("compared_bookings"), *means
    )
    promotions = tables["dim_promo"].select("promo_id", "code")
    return promotions.join(impact, "promo_id", "left").fillna(
        0, ["bookings", "compared_bookings"]
    )
