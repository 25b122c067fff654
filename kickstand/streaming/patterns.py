"""Multi-event pattern detection: quick cancellations and booking sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.arithmetic import MONEY_TOTAL_TYPE, sum_money
from kickstand.sources.files import scratch_copy
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source
from kickstand.streaming.live_table import LiveTable
from kickstand.streaming.repeats import deduplicate_stream
from kickstand.streaming.runner import read_changes, run_stream

SESSION_GAP_MINUTES = 30
SESSION_KEY = ["customer_id", "session_start"]
SESSION_TYPES = {
    "customer_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "inserts": "bigint",
    "revenue_gross_eur": MONEY_TOTAL_TYPE,
}


def stream_quick_cancellations(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Join new bookings to cancellations within 24 hours and append to ``quick_cancellations``.

    The two events may arrive in either order.
    """
    changes = read_changes(spark, source)
    change_cols = ["change_id", "rental_id", "changed_at"]
    inserts = changes.where("op = 'insert'").select(
        *change_cols, "channel_id", "total_amount"
    )
    cancellations = changes.where("op = 'update' AND status = 'cancelled'").select(
        *change_cols
    )

    # Include the day in the join key so that only changes close in time are compared.
    booked = deduplicate_stream(inserts, forget_after).selectExpr(
        "change_id AS insert_change_id",
        "rental_id",
        "changed_at AS booked_at",
        "channel_id",
        "total_amount",
        "date(changed_at) AS booking_day",
    )
    cancelled = deduplicate_stream(cancellations, forget_after).selectExpr(
        "change_id AS cancel_change_id",
        "rental_id",
        "changed_at AS cancelled_at",
        "explode(array(date(changed_at) - 1, date(changed_at))) AS booking_day",
    )
    quick_cancellations = (
        booked.join(cancelled, ["rental_id", "booking_day"])
        .where("cancelled_at BETWEEN booked_at AND booked_at + INTERVAL 24 HOURS")
        .select(
            "insert_change_id",
            "cancel_change_id",
            "rental_id",
            "booked_at",
            "cancelled_at",
            "channel_id",
            "total_amount",
        )
    )
    table = LiveTable(
        Store(spark, out_dir), "quick_cancellations", dict(quick_cancellations.dtypes)
    )
    run_stream(quick_cancellations, table, trigger)
    return table.read()


def stream_booking_sessions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Sessionize each customer's new bookings into ``booking_sessions``, including open sessions.

    A gap of more than 30 minutes ends a session, and a late insert may merge two. Spark's session
    windows would either wait for a watermark or emit every session in every batch. Instead, each
    batch reads only the stored sessions close to it in time and upserts only those of its own
    customers. A session merged into an earlier one is replaced by a tombstone (``inserts = 0``).
    """
    store = Store(spark, out_dir)
    sessions = LiveTable(
        store, "booking_sessions", SESSION_TYPES, SESSION_KEY, ["session_start"]
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        with scratch_copy(spark, _preaggregate_inserts(batch_df)) as new_intervals:
            candidates = sessions.read(within_session_gap_sql(new_intervals)).where(
                "inserts > 0"
            )
            affected = candidates.join(
                new_intervals.select("customer_id").distinct(), "customer_id", "semi"
            )
            merged = _merge_sessions(new_intervals.unionByName(affected))
            tombstones = affected.join(merged, SESSION_KEY, "anti").withColumn(
                "inserts", F.lit(0)
            )
            return sessions.stage(merged.unionByName(tombstones))

    inserts = read_changes(spark, source).where(
        "op = 'insert' AND customer_id IS NOT NULL"
    )
    inserts = inserts.select("change_id", "customer_id", "changed_at", "total_amount")
    run_stream(
        deduplicate_stream(inserts, forget_after), sessions, trigger, stage_batch
    )
    return sessions.read().where("inserts > 0")


def within_session_gap_sql(intervals: DataFrame) -> str:
    """Build a SQL predicate that covers every session within the gap of any of the intervals.

    It uses one time range per month. Updating a session can only extend its end, so a session that
    matches a range still matches after an update.
    """
    gap = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"
    monthly_bounds = intervals.groupBy(F.trunc("session_start", "month")).agg(
        F.expr(f"string(min(session_start) - {gap})"),
        F.expr(f"string(max(session_end) + {gap})"),
    )
    predicates = [
        f"session_end >= timestamp_ntz'{lower}' AND session_start <= timestamp_ntz'{upper}'"
        for _, lower, upper in monthly_bounds.collect()
    ]
    return " OR ".join(predicates) or "false"


def _preaggregate_inserts(inserts: DataFrame) -> DataFrame:
    """Aggregate inserts per customer into 30-minute buckets, which never span two sessions.

    This leaves at most 48 rows per customer per day, even for high-volume customers like agencies.
    """
    time_bucket = (
        f"(hour(changed_at) * 60 + minute(changed_at)) div {SESSION_GAP_MINUTES}"
    )
    return (
        inserts.groupBy("customer_id", F.expr("date(changed_at)"), F.expr(time_bucket))
        .agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            F.count("*").alias("inserts"),
            sum_money("total_amount").alias("revenue_gross_eur"),
        )
        .select(*SESSION_TYPES)
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are within the session gap of each other."""
    window = Window.partitionBy("customer_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    return (
        intervals.withColumn("opens", F.col("session_start") > prev_max_end + gap)
        .withColumn("session_no", F.count_if("opens").over(window))
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("inserts").alias("inserts"),
            sum_money("revenue_gross_eur").alias("revenue_gross_eur"),
        )
        .drop("session_no")
    )
