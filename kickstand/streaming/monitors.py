"""Tables maintained by streaming aggregations. Each micro-batch upserts only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import sum_money
from kickstand.functions.measures import has_incident
from kickstand.operators.changes import CHANGE_ORDER
from kickstand.operators.dimensions import with_channel
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, open_tables
from kickstand.streaming.live_table import LiveTable
from kickstand.streaming.repeats import deduplicate_stream
from kickstand.streaming.runner import read_changes, run_stream


def _run_streaming_upsert(
    aggregated_df: DataFrame,
    store: Store,
    name: str,
    key_cols: Sequence[str],
    trigger: str | None,
) -> DataFrame:
    table = LiveTable(store, name, dict(aggregated_df.dtypes), key_cols)
    run_stream(aggregated_df, table, trigger, output_mode="update")
    return table.read()


def stream_booking_state(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Maintain ``booking_state``: the latest status and total of each changed booking.

    Changes are ordered by event time, so a late-arriving older change neither overwrites a newer
    one nor restores a deleted booking. Deleted bookings remain in the stored table as tombstones,
    flagged ``is_deleted``, and are excluded from the result.
    """
    change_cols = [*CHANGE_ORDER, "op", "status", "total_amount"]
    latest_change = F.max(F.struct(*change_cols))
    state = (
        deduplicate_stream(
            read_changes(spark, source).select("rental_id", *change_cols), forget_after
        )
        .groupBy("rental_id")
        .agg(latest_change.alias("latest"), F.count("*").alias("changes"))
        .selectExpr(
            "rental_id",
            "latest.change_id AS last_change_id",
            "latest.changed_at",
            "latest.status",
            "latest.total_amount",
            "changes",
            "latest.op = 'delete' AS is_deleted",
        )
    )
    stored_df = _run_streaming_upsert(
        state, Store(spark, out_dir), "booking_state", ["rental_id"], trigger
    )
    return stored_df.where("NOT is_deleted").drop("is_deleted")


def stream_channel_revenue(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Maintain ``channel_revenue``: new bookings and their revenue per day and channel.

    A late-arriving insert updates the totals for its event date.
    """
    inserts = read_changes(spark, source).where("op = 'insert'")
    inserts = inserts.select("change_id", "changed_at", "channel_id", "total_amount")
    daily_revenue = (
        with_channel(
            deduplicate_stream(inserts, forget_after), open_tables(spark, source)
        )
        .groupBy(F.col("changed_at").cast("date").alias("change_date"), "channel_name")
        .agg(
            F.count("*").alias("inserts"),
            sum_money("total_amount").alias("revenue_gross_eur"),
        )
    )
    key_cols = ["change_date", "channel_name"]
    return _run_streaming_upsert(
        daily_revenue, Store(spark, out_dir), "channel_revenue", key_cols, trigger
    )


def stream_maintenance_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: str | None = None,
) -> DataFrame:
    """Maintain ``maintenance_alerts``: motorcycles for which a change reported damage or a fine.

    Each row holds the motorcycle's first report and its number of bookings with an incident. Later
    corrections and deletes do not retract an alert.
    """
    incidents = (
        read_changes(spark, source)
        .where(
            F.col("op").isin("insert", "update")
            & has_incident()
            & F.isnotnull("motorcycle_id")
        )
        .select(
            "motorcycle_id",
            "rental_id",
            F.struct(*CHANGE_ORDER, "rental_id").alias("report"),
        )
    )
    # Streaming doesn't support distinct counts, so deduplicate bookings before counting them.
    # The earliest report is unaffected by redeliveries and needs no deduplication state.
    booking_key = ["motorcycle_id", "rental_id"]
    distinct_bookings = deduplicate_stream(
        incidents.select(booking_key), ids=booking_key
    )
    plates = open_tables(spark, source)["dim_motorcycle"].select(
        "motorcycle_id", "plate"
    )
    alerts = (
        incidents.drop("rental_id")
        .unionByName(distinct_bookings, allowMissingColumns=True)
        .groupBy("motorcycle_id")
        .agg(
            F.min("report").alias("first"),
            F.count("rental_id").alias("incident_bookings"),
        )
        .join(plates, "motorcycle_id")
        .selectExpr(
            "motorcycle_id",
            "plate",
            "first.changed_at AS first_reported_at",
            "first.rental_id AS first_rental_id",
            "incident_bookings",
        )
    )
    store = Store(spark, out_dir)
    return _run_streaming_upsert(
        alerts, store, "maintenance_alerts", ["motorcycle_id"], trigger
    )
