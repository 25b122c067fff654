"""Load delivered CSV files into typed tables, report rejected lines and diff deliveries."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.frames import create_small_dataframe
from kickstand.operators.groups import row_digest
from kickstand.plans.loading.staging import stage_lines
from kickstand.schema import CUSTOMER, RENTAL, STAR_TABLES, Table
from kickstand.sources import deliveries
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, open_tables


def load_table(lines: DataFrame, table: Table, store: Store) -> DataFrame:
    """Parse one table's CSV files from all deliveries using its declared schema.

    Stores the typed rows under the table's name and the malformed lines as ``<table>_rejects``.
    Integrity rules are not checked.
    """
    landed_files = deliveries.write_to_landing_zone(
        lines, store.new_folder("csv"), [table.name]
    )
    staged = stage_lines(
        store, table, deliveries.parse_lines(landed_files, table), F.isnull("reason")
    )
    rejects = staged.set_aside.select(deliveries.REJECT_COLUMNS)
    store.publish({table.name: staged.kept(), f"{table.name}_rejects": rejects})
    return store.read(table.name)


def csv_typed_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered booking files, accepting promotion ids exported as floats, such as 2.0."""
    return load_table(
        open_tables(spark, source)["csv_lines"], RENTAL, Store(spark, out_dir)
    )


def csv_customer_load(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the delivered customer files, preserving text and phone numbers exactly as written."""
    return load_table(
        open_tables(spark, source)["csv_lines"], CUSTOMER, Store(spark, out_dir)
    )


def csv_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return every delivered line that fails to parse, with the reason, for the sender to fix."""
    lines = open_tables(spark, source)["csv_lines"]
    rejected = deliveries.parse_lines(lines, *STAR_TABLES.values()).where(
        "reason IS NOT NULL"
    )
    return rejected.select("line_id", *deliveries.REJECT_COLUMNS)


def delivery_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Count the keys that each delivery adds, removes and changes relative to the previous one.

    A key is unchanged if its set of typed rows is the same in both. Every row is emitted twice,
    as new in its own delivery and as old in the next, so two aggregations replace a self-join of
    consecutive deliveries.
    """
    lines = open_tables(spark, source)["csv_lines"]
    tables = list(STAR_TABLES.values())
    parsed_rows = deliveries.delivered_rows(lines, *tables)
    group_keys = ["delivery_id", "table_name"]
    row_hashes = parsed_rows.select(
        *group_keys,
        F.expr(deliveries.primary_key_sql(tables)).alias("key"),
        row_digest(parsed_rows.drop(*group_keys).columns).alias("content"),
    ).where("key IS NOT NULL")

    delivery_ids = deliveries.get_delivery_ids(lines)
    delivery_pairs = create_small_dataframe(
        spark, list(pairwise([*delivery_ids, None])), "delivery_id long, next_id long"
    )
    key_changes = (
        row_hashes.join(delivery_pairs, "delivery_id")
        .selectExpr(
            "stack(2, delivery_id, true, next_id, false) AS (delivery_id, is_new)",
            "table_name",
            "key",
            "content",
        )
        .where("delivery_id IS NOT NULL")
        .groupBy(*group_keys, "key", "content")
        .agg(F.expr("any(is_new) AS in_new"), F.expr("any(NOT is_new) AS in_old"))
        .groupBy(*group_keys, "key")
        .agg(F.expr("""CASE
                    WHEN NOT any(in_old) THEN 'added'
                    WHEN NOT any(in_new) THEN 'removed'
                    WHEN every(in_old AND in_new) THEN 'unchanged'
                    ELSE 'changed'
                END AS fate"""))
    )
    return (
        key_changes.unionByName(
            deliveries.build_delivery_table_grid(spark, delivery_ids),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(
            *[
                F.count_if(F.col("fate") == change_type).alias(f"keys_{change_type}")
                for change_type in ("added", "removed", "changed", "unchanged")
            ]
        )
    )
