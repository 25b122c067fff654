"""Continuous validation of incoming booking changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.changes import validate_changes
from kickstand.sources.files import scratch_copy
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source, open_tables
from kickstand.streaming.live_table import LiveTable
from kickstand.streaming.repeats import deduplicate_stream
from kickstand.streaming.runner import read_changes, run_stream

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def stream_change_ingest(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    trigger: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Deduplicate changes and route them to ``accepted_changes`` or ``quarantined_changes``.

    Quarantined rows list the rules they failed. Each micro-batch is validated against the
    dimension tables as of that batch. Returns the counts of accepted, quarantined and late (by
    more than 24 hours) changes per received date and ``op``.
    """
    store = Store(spark, out_dir)
    changes = deduplicate_stream(read_changes(spark, source), forget_after)
    types = dict(changes.dtypes)
    accepted = LiveTable(store, "accepted_changes", types)
    quarantined = LiveTable(
        store, "quarantined_changes", types | {"broken_rules": "array<string>"}
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        # Materialize the batch: streaming plans don't use AQE, which these joins need for customer skew.
        with scratch_copy(spark, batch_df) as materialized_df:
            validated_df = validate_changes(materialized_df, open_tables(spark, source))
            partitions = store.stage_parts(
                "changes", validated_df, F.expr("IF(is_sound, 'sound', 'unsound')")
            )
        return accepted.add(partitions["sound"]) | quarantined.add(
            partitions["unsound"]
        )

    run_stream(changes, accepted, trigger, stage_batch)
    return (
        accepted.read()
        .unionByName(quarantined.read(), allowMissingColumns=True)
        .groupBy(F.col("received_at").cast("date").alias("received_date"), "op")
        .agg(
            F.count_if(F.isnull("broken_rules")).alias("accepted"),
            F.count("broken_rules").alias("quarantined"),
            F.count_if(
                F.expr(f"received_at - changed_at > {LATE_ARRIVAL_THRESHOLD}")
            ).alias("late"),
        )
    )
