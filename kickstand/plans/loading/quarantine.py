"""Permissive load: keep each delivery's valid rows and quarantine the rest with reasons."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.csv import format_csv_line
from kickstand.operators.frames import union_all
from kickstand.operators.groups import row_digest, find_duplicates_by_key
from kickstand.operators.rules import violates_row_rule, with_rule_violations
from kickstand.plans.loading.staging import (
    StagedTable,
    combine_rejected_lines,
    stage_lines,
)
from kickstand.schema import STAR_TABLES, Table
from kickstand.session import checkpoint_rows, run_concurrently
from kickstand.sources import deliveries
from kickstand.sources.files import scratch_copy
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables

OUTCOMES = ("unreadable", "repeated", "invalid", "conflicting", "orphaned", "loaded")
QUARANTINE_COLUMNS = ["line_id", "outcome", "broken_rules", *deliveries.REJECT_COLUMNS]


def quarantine_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load each delivery's valid rows into a consistent star schema and count lines by outcome.

    Each data line gets the first outcome that applies: *unreadable* (cannot be parsed),
    *repeated* (an extra copy of an identical row), *invalid* (violates a row-level rule),
    *conflicting* (shares its primary or natural key with a different row), *orphaned*
    (references a row that was not loaded), otherwise *loaded*.

    Publishes nine tables per delivery, readable with ``read_loaded_tables``, and all rejected
    lines as ``quarantine``. These replace all tables previously in ``out_dir``.

    Each line is parsed once, and its raw text is dropped if it passes row-level validation. If a
    cross-row check rejects it later, the quarantine holds its ``line_id`` and text rebuilt from
    the parsed values.
    """
    store = Store(spark, out_dir)
    lines = open_tables(spark, source)["csv_lines"]
    with ExitStack() as stack:

        def parse(name: str) -> DataFrame:
            return stack.enter_context(
                scratch_copy(spark, _validate_lines(lines, STAR_TABLES[name]))
            )

        parsed = run_concurrently(spark, parse, reversed(STAR_TABLES))
        duplicates = stack.enter_context(
            scratch_copy(spark, _find_duplicates_and_conflicts(parsed), ["table_name"])
        )
        staged = _stage_in_dependency_order(store, parsed, duplicates)

    delivery_ids = deliveries.get_delivery_ids(lines)
    delivery_tables = {
        f"{delivery_id}/{name}": table.kept_of(delivery_id)
        for delivery_id in delivery_ids
        for name, table in staged.items()
    }
    quarantine = combine_rejected_lines(staged.values(), QUARANTINE_COLUMNS)
    store.publish(
        {**delivery_tables, "quarantine": quarantine}, drop=store.version().tables
    )

    loaded_tables = [table.kept() for table in staged.values()]
    outcomes = (
        quarantine.select(["delivery_id", "table_name", "outcome"])
        .plus(*loaded_tables)
        .read(spark)
    )
    return (
        outcomes.unionByName(
            deliveries.build_delivery_table_grid(spark, delivery_ids),
            allowMissingColumns=True,
        )
        .groupBy("delivery_id", "table_name")
        .agg(
            F.count("outcome").alias("data_lines"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ],
        )
    )


def read_loaded_tables(spark: SparkSession, out_dir: str, delivery_id: int) -> Tables:
    """Open the nine tables ``quarantine_load`` loaded for a delivery, as a source for analyses."""
    stored = Store(spark, out_dir).version().tables
    return Tables(
        spark, {name: stored[f"{delivery_id}/{name}"] for name in STAR_TABLES}
    )


def _validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a table's lines and flag unreadable or invalid ones in ``fault``.

    Only flagged lines keep their raw text.
    """
    error_type = F.when(F.isnotnull("reason"), "unreadable").when(
        violates_row_rule(table), "invalid"
    )
    validated = deliveries.parse_lines(lines, table).withColumn("fault", error_type)
    return validated.withColumn(
        "line_text", F.when(F.isnotnull("fault"), F.col("line_text"))
    )


def _stage_in_dependency_order(
    store: Store, parsed: Mapping[str, DataFrame], duplicates: DataFrame
) -> dict[str, StagedTable]:
    """Classify and stage lines, parent tables first, so rejections cascade along foreign keys."""
    staged: dict[str, StagedTable] = {}

    def stage(name: str) -> StagedTable:
        table = STAR_TABLES[name]
        parents = {
            parent: staged[parent].kept().read(store.spark) for parent in table.parents
        }
        table_duplicates = duplicates.where(F.col("table_name") == name).drop(
            "table_name"
        )
        rows = parsed[name].join(table_duplicates, "line_id", "left")
        outcome = F.expr(
            "coalesce(clash, fault, IF(size(broken_rules) > 0, 'orphaned', 'loaded'))"
        )
        classified = with_rule_violations(
            rows, table, parents, ["delivery_id"]
        ).withColumns(
            {
                "outcome": outcome,
                "broken_rules": F.when(F.isnull("reason"), F.col("broken_rules")),
                "line_text": F.coalesce(
                    "line_text", F.expr(format_csv_line(table.types))
                ),
            }
        )
        is_loaded = F.col("outcome") == "loaded"
        return stage_lines(
            store, table, classified.drop("clash", "fault"), kept=is_loaded
        )

    sorter = TopologicalSorter(
        {name: table.parents for name, table in STAR_TABLES.items()}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        staged.update(run_concurrently(store.spark, stage, ready))
        sorter.done(*ready)
    return staged


def _find_duplicates_and_conflicts(parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``line_id``, ``clash`` and ``table_name`` for exact duplicates and key conflicts.

    All tables are projected to one narrow schema so that they share the same shuffles.
    """
    rows = checkpoint_rows(
        union_all(
            parsed[table.name]
            .where("reason IS NULL")
            .select(
                "line_id",
                "delivery_id",
                "table_name",
                row_digest(table.columns).alias("content"),
                F.col(table.key).cast("string").alias("key"),
                F.col(table.natural_key).cast("string").alias("natural_key"),
                "fault",
            )
            for table in STAR_TABLES.values()
        )
    )
    file_keys = ["delivery_id", "table_name"]
    duplicates = find_duplicates_by_key(rows, [*file_keys, "content"], "line_id").where(
        "line_id <> first_id"
    )
    key_values = (
        rows.where("fault IS NULL")
        .join(duplicates, "line_id", "left_anti")
        .unpivot([*file_keys, "line_id"], ["key", "natural_key"], "claimed", "value")
    )
    conflicts = find_duplicates_by_key(
        key_values, [*file_keys, "claimed", "value"], "line_id"
    )
    return duplicates.selectExpr("line_id", "'repeated' AS clash", "table_name").union(
        conflicts.selectExpr("line_id", "'conflicting'", "table_name").distinct()
    )
