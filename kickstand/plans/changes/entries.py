"""Validate manual entries and insert or upsert them into the warehouse.

Entries are small relative to their target tables. They are validated once and written to a
scratch table, which gives Spark their size, so a target table is only scanned, not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.edits import upsert
from kickstand.operators.frames import union_all
from kickstand.operators.groups import get_latest_records, find_duplicates_by_key
from kickstand.operators.rules import with_rule_violations
from kickstand.plans.changes.revisions import publish_revision
from kickstand.schema import CUSTOMER, PROMO, RENTAL, Table
from kickstand.session import checkpoint_rows
from kickstand.sources.clustering import stage_bookings
from kickstand.sources.files import scratch_copy
from kickstand.sources.rows import parse_manual_entries
from kickstand.sources.store import Store
from kickstand.sources.tables import Source, Tables, open_tables


def append_promo(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate and insert manually entered promotions, returning each entry's outcome."""
    return append_entries(open_tables(spark, source), PROMO, Store(spark, out_dir))


def append_bookings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate and insert manually entered bookings, returning each entry's outcome."""
    return append_entries(
        open_tables(spark, source), RENTAL, Store(spark, out_dir), rewrite=False
    )


def append_entries(
    tables: Tables, table: Table, store: Store, rewrite: bool = True
) -> DataFrame:
    """Insert a table's manual entries and return each with its ``outcome``.

    The outcome is the first that applies: *unreadable* if the entry can't be parsed; *invalid* if
    it violates a row rule or foreign key; *exists* if its primary or natural key is already
    stored; *repeated* if it shares either key with an earlier entry that passed those three
    checks; otherwise *inserted*. Outcomes and their reasons are also stored as ``<table>_entries``.

    With ``rewrite=False``, intended for large tables, the new version reuses the existing files.
    """
    log_table_name = f"{table.name}_entries"
    with scratch_copy(store.spark, _validate_entries(tables, table)) as entries:
        classified = _classify_inserts(entries, tables[table.name], table)
        partition_expr = F.expr("IF(outcome = 'inserted', outcome, 'refused')")
        partitions = store.stage_parts(log_table_name, classified, partition_expr)

    inserted = partitions["inserted"].select(table.columns)
    existing_table = tables.stored(table.name)
    if rewrite or not existing_table:
        combined = tables[table.name].unionByName(
            inserted.read(store.spark), allowMissingColumns=True
        )
        updated_table = store.stage(table.name, combined)
    elif existing_table.order:
        updated_table = existing_table.plus(
            stage_bookings(store, inserted.read(store.spark), existing_table.order)
        )
    else:
        updated_table = existing_table.plus(inserted)
    outcomes = partitions["inserted"].plus(partitions["refused"])
    publish_revision(
        store, tables, {table.name: updated_table, log_table_name: outcomes}
    )
    return outcomes.select(["entry_id", *table.columns, "outcome"]).read(store.spark)


def customer_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert manually entered customers into the dimension, keeping emails unique.

    Each customer's latest valid entry replaces the whole row or inserts it. The entry is rejected
    if another customer has the same email, either in the dimension or in their latest valid
    entry. Unreadable, invalid and rejected entries are stored as ``customer_quarantine``. Returns
    the merged dimension with each row's ``outcome``: updated, inserted or kept.
    """
    tables = open_tables(spark, source)
    store = Store(spark, out_dir)
    customers = tables["dim_customer"]
    with scratch_copy(spark, _validate_entries(tables, CUSTOMER)) as entries:
        classified = _classify_upserts(entries, customers)
        partition_expr = F.expr(
            "IF(outcome IN ('accepted', 'superseded'), outcome, 'quarantine')"
        )
        partitions = store.stage_parts(
            "dim_customer_entries", classified, partition_expr
        )

    accepted = partitions["accepted"].select(CUSTOMER.columns).read(spark)
    matched_customers = customers.join(accepted, "customer_id", "left_semi")
    upserts = accepted.join(
        matched_customers.selectExpr("customer_id", "'updated' AS outcome"),
        "customer_id",
        "left",
    ).fillna("inserted", ["outcome"])
    existing_customers = customers.withColumn("outcome", F.lit("kept"))
    merged = store.stage(
        "dim_customer", upsert(existing_customers, upserts, "customer_id")
    )
    updated_tables = {
        "dim_customer": merged.select(CUSTOMER.columns),
        "customer_quarantine": partitions["quarantine"],
    }
    publish_revision(store, tables, updated_tables)
    return merged.read(spark)


def _validate_entries(tables: Tables, table: Table) -> DataFrame:
    """Parse and validate the table's entries, setting ``fault`` to unreadable, invalid or null.

    The typed columns and ``broken_rules`` of an unreadable entry are null.
    """
    is_readable = "unreadable_column IS NULL"
    return with_rule_violations(
        parse_manual_entries(tables["manual_rows"], table), table, tables
    ).selectExpr(
        "entry_id",
        "entered_at",
        "cells",
        "unreadable_column",
        *[
            f"IF({is_readable}, {name}, NULL) AS {name}"
            for name in (*table.columns, "broken_rules")
        ],
        f"""CASE
            WHEN NOT {is_readable} THEN 'unreadable'
            WHEN size(broken_rules) > 0 THEN 'invalid'
        END AS fault""",
    )


def _classify_inserts(entries: DataFrame, target: DataFrame, table: Table) -> DataFrame:
    """Add each entry's ``outcome``, checking valid entries for primary and natural key conflicts."""
    key_columns = [table.key, table.natural_key]
    entry_keys = entries.where("fault IS NULL").select("entry_id", *key_columns)

    def find_key_conflicts(column: str) -> DataFrame:
        matched = target.join(entry_keys.select(column).distinct(), column, "left_semi")
        return entry_keys.join(
            matched.select(column).distinct(), column, "left_semi"
        ).select("entry_id")

    conflicts = checkpoint_rows(union_all(map(find_key_conflicts, key_columns)))
    unpivot_columns = ["column_name", "value"]
    string_keys = [F.col(name).cast("string") for name in key_columns]
    new_keys = entry_keys.join(conflicts, "entry_id", "anti").unpivot(
        "entry_id", string_keys, *unpivot_columns
    )
    duplicates = find_duplicates_by_key(new_keys, unpivot_columns, "entry_id").where(
        "entry_id <> first_id"
    )
    rejections = conflicts.selectExpr("entry_id", "'exists' AS refusal").union(
        duplicates.selectExpr("entry_id", "'repeated'")
    )
    return (
        entries.join(rejections.distinct(), "entry_id", "left")
        .withColumn("outcome", F.expr("coalesce(fault, refusal, 'inserted')"))
        .drop("fault", "refusal")
    )


def _classify_upserts(entries: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each entry's ``outcome``: its ``fault``, or else superseded, email_taken or accepted."""
    owner_columns = ["customer_id", "email"]
    valid_entries = entries.where("fault IS NULL").select(
        *owner_columns, "entered_at", "entry_id"
    )
    latest_entries = get_latest_records(
        valid_entries, "customer_id", ["entered_at", "entry_id"]
    )
    emails = valid_entries.select("email").distinct()
    existing_owners = customers.join(emails, "email", "left_semi").select(owner_columns)
    email_owners = existing_owners.union(
        latest_entries.select(owner_columns)
    ).distinct()
    outcomes = latest_entries.join(
        find_duplicates_by_key(email_owners, ["email"], "customer_id"),
        owner_columns,
        "left",
    ).selectExpr(
        "entry_id", "IF(group_size IS NULL, 'accepted', 'email_taken') AS fate"
    )
    return (
        entries.join(outcomes, "entry_id", "left")
        .withColumn("outcome", F.expr("coalesce(fault, fate, 'superseded')"))
        .drop("fault", "fate")
    )
