"""Validation of the booking change log and filtering of changes that are already applied."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.rules import find_missing_foreign_keys, with_rule_violations
from kickstand.schema import RENTAL
from kickstand.sources.tables import Tables

# Changes are applied in event-time order, not arrival order.
CHANGE_ORDER = ["changed_at", "change_id"]


def validate_change_log(tables: Tables) -> DataFrame:
    """Run ``validate_changes`` on the full log, shuffling only keys to check large dimensions."""
    changes = tables["rental_changes"]
    return validate_changes(
        changes, tables, find_missing_foreign_keys(changes, RENTAL, tables)
    )


def validate_changes(
    changes: DataFrame,
    dimensions: Tables,
    missing_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add the ``broken_rules`` and ``is_sound`` validation columns to the changes.

    A delete is always valid. An insert or update is valid if its booking satisfies the fact
    table's row-level rules and foreign keys. Any other ``op`` is invalid.
    """
    is_upsert = "op IN ('insert', 'update')"
    return with_rule_violations(
        changes, RENTAL, dimensions, unknown=missing_keys
    ).selectExpr(
        *changes.columns,
        f"""CASE
            WHEN op = 'delete' THEN array()
            WHEN {is_upsert} THEN broken_rules
            ELSE concat(array('domain:op'), broken_rules)
        END AS broken_rules""",
        f"op = 'delete' OR {is_upsert} AND size(broken_rules) = 0 AS is_sound",
    )


def filter_unapplied_changes(
    changes: DataFrame, applied: DataFrame | None
) -> DataFrame:
    """Return the changes that are newer than their booking's last applied change, if any.

    ``applied`` holds the latest applied change per booking, including deletes. This prevents a
    late-arriving update from restoring a deleted booking and makes reruns idempotent.
    """
    if applied is None:
        return changes
    version = F.struct(*CHANGE_ORDER)
    return (
        changes.join(
            applied.select("rental_id", version.alias("applied")), "rental_id", "left"
        )
        .where(F.isnull("applied") | (version > F.col("applied")))
        .drop("applied")
    )
