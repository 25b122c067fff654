"""Atomic full reload of the nine tables from a CSV delivery, using write-audit-publish."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.operators.audit import audit, raise_on_violations
from kickstand.operators.edits import with_defaults
from kickstand.plans.changes.revisions import publish_load
from kickstand.plans.loading.staging import (
    StagedTable,
    combine_rejected_lines,
    stage_lines,
)
from kickstand.schema import STAR_TABLES, RuleKind
from kickstand.session import run_concurrently
from kickstand.sources import deliveries
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored
from kickstand.sources.tables import Source, Tables, open_tables

# The ``kind`` of findings for lines that failed to parse, so no rule was checked on them.
UNREADABLE = "unreadable"

# A delivery and its fallback are audited in one pass; older ones are read only if both fail.
DELIVERIES_PER_PASS = 2


@dataclass(frozen=True)
class StagedDeliveries:
    """Deliveries that have been staged and audited, but not yet published.

    ``findings`` counts violations per delivery and rule, and unparsable lines per reason;
    ``rejects`` holds those lines. ``faultless`` lists the deliveries with neither, oldest first.
    """

    staged: dict[str, StagedTable]
    findings: Stored
    rejects: Stored
    faultless: list[int]

    def star(self, delivery_id: int) -> dict[str, Stored]:
        """Return the nine star schema tables for one delivery."""
        return {name: table.kept_of(delivery_id) for name, table in self.staged.items()}

    def reasons(self) -> dict[str, Stored]:
        """Return the audit tables that explain rejections, keyed by their published names."""
        return {"load_findings": self.findings, "load_rejects": self.rejects}


def stage_and_audit(
    store: Store, lines: DataFrame, delivery_ids: Sequence[int]
) -> StagedDeliveries:
    """Parse and stage the given deliveries once, then check all rules on the staged rows."""
    spark = store.spark

    def stage(name: str) -> StagedTable:
        parsed = deliveries.parse_lines(lines, STAR_TABLES[name])
        return stage_lines(store, STAR_TABLES[name], parsed, kept=F.isnull("reason"))

    # Start the fact table first because it takes longest.
    staged = run_concurrently(spark, stage, reversed(STAR_TABLES))
    rejects = combine_rejected_lines(staged.values(), deliveries.REJECT_COLUMNS)

    typed_tables = {name: table.kept().read(spark) for name, table in staged.items()}
    violations = audit(
        typed_tables, scopes=deliveries.build_delivery_scopes(spark, delivery_ids)
    )
    parse_errors = (
        rejects.read(spark)
        .groupBy("delivery_id", "table_name", F.col("reason").alias("rule"))
        .agg(F.count("*").alias("rows_checked"), F.count("*").alias("violations"))
        .withColumn("kind", F.lit(UNREADABLE))
    )
    findings = store.stage("load_findings", violations.unionByName(parse_errors))
    rejected_ids = deliveries.get_delivery_ids(
        findings.read(spark).where("violations > 0")
    )
    return StagedDeliveries(
        staged, findings, rejects, sorted(set(delivery_ids) - set(rejected_ids))
    )


def stage_latest_valid_delivery(store: Store, lines: DataFrame) -> dict[str, Stored]:
    """Return the latest valid delivery's tables, if any, and findings for all those audited."""
    ids_newest_first = deliveries.get_delivery_ids(lines)[::-1]
    audit_tables: dict[str, Stored] = {}
    for start in range(0, len(ids_newest_first), DELIVERIES_PER_PASS):
        batch_ids = ids_newest_first[start : start + DELIVERIES_PER_PASS]
        batch_lines = lines.where(F.col("delivery_id").isin(batch_ids))
        landed_lines = deliveries.write_to_landing_zone(
            batch_lines, store.new_folder("csv"), **deliveries.GZIP_WRITE_OPTIONS
        )
        batch = stage_and_audit(store, landed_lines, batch_ids)
        for name, table in batch.reasons().items():
            audit_tables[name] = (
                audit_tables[name].plus(table) if name in audit_tables else table
            )
        if batch.faultless:
            return audit_tables | batch.star(batch.faultless[-1])
    return audit_tables


def empty_star_schema() -> dict[str, Stored]:
    """Return the nine tables with their schemas and no rows."""
    return {name: Stored([], table.types) for name, table in STAR_TABLES.items()}


def full_reload(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load deliveries in order; each valid one atomically replaces all nine stored tables.

    Any unparsable line or rule violation rejects the whole delivery and keeps the existing data.
    The reasons are stored as ``load_findings`` and ``load_rejects``. Returns, per delivery and
    table, the input row count, whether it was accepted and the stored row count afterwards.
    """
    store = Store(spark, out_dir)
    lines = open_tables(spark, source)["csv_lines"]
    landed_lines = deliveries.write_to_landing_zone(lines, store.new_folder("csv"))
    batch = stage_and_audit(store, landed_lines, deliveries.get_delivery_ids(lines))

    initial_tables = store.publish(
        {**empty_star_schema(), **store.version().tables, **batch.reasons()}
    ).tables
    for delivery_id in batch.faultless:
        publish_load(store, batch.star(delivery_id), delivery_id=delivery_id)

    # Every data line is counted by either the primary key check or a parse error. The audit read
    # the same files that were published, so there is no need to recount them.
    window = Window.partitionBy("table_name").orderBy("delivery_id")
    last_loaded_count = F.last(
        F.expr("IF(accepted, rows_offered, NULL)"), ignorenulls=True
    ).over(window)
    initial_counts_sql = ", ".join(
        f"'{name}', {initial_tables[name].count(spark)}L" for name in STAR_TABLES
    )
    return (
        batch.findings.read(spark)
        .where(F.col("kind").isin(RuleKind.PRIMARY_KEY.value, UNREADABLE))
        .groupBy("delivery_id", "table_name")
        .agg(F.sum("rows_checked").alias("rows_offered"))
        .withColumn("accepted", F.col("delivery_id").isin(batch.faultless))
        .withColumn(
            "rows_stored",
            F.coalesce(
                last_loaded_count, F.expr(f"map({initial_counts_sql})[table_name]")
            ),
        )
    )


def load_export(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> Tables:
    """Replace the stored tables from a folder of nine ``<table>.csv`` files; raise if invalid."""
    store = Store(spark, out_dir)
    delivery_id = store.version().number + 1
    batch = stage_and_audit(
        store, deliveries.read_export(spark, csv_dir, delivery_id), [delivery_id]
    )
    if not batch.faultless:
        store.publish(batch.reasons())
        raise_on_violations(batch.findings.read(spark))
    return Tables(
        spark, publish_load(store, batch.star(delivery_id) | batch.reasons()).tables
    )


def load_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None, check: bool = True
) -> Tables:
    """Replace the stored tables from nine typed tables; with ``check``, raise on violations.

    Omitted columns take their defaults. The source may be the store itself with some tables
    changed, which is how trial changes are committed. Tables already in the store with their
    declared schema, including those from earlier versions, are published without being rewritten.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)

    def stage(name: str) -> Stored:
        stored = tables.stored(name)
        if (
            stored
            and store.owns(name, stored)
            and stored == Stored(stored.paths, STAR_TABLES[name].types)
        ):
            return stored.select(STAR_TABLES[name].columns)
        return store.stage(name, with_defaults(tables[name], STAR_TABLES[name]))

    staged = run_concurrently(spark, stage, reversed(STAR_TABLES))
    if check:
        raise_on_violations(audit(Tables(spark, staged)))
    return Tables(spark, publish_load(store, staged).tables)
