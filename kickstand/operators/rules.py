"""Row-level validation against the declared integrity rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.joins import fits_broadcast
from kickstand.schema import STAR_TABLES, Rule, Table
from kickstand.session import run_concurrently, materialize_as_parquet


def rule_labels_sql(predicates: Mapping[Rule, str]) -> str:
    """Build a SQL argument list giving each rule's label if its predicate is true, else null."""
    return ", ".join(
        f"IF({predicate}, '{rule.label}', NULL)"
        for rule, predicate in predicates.items()
    )


def violates_row_rule(table: Table) -> Column:
    """Return true if the row is missing its key or a required value, or fails a check; never null."""
    violation_sql = " OR ".join(
        f"({rule.broken_when})" for rule in table.rules if rule.broken_when
    )
    return F.expr(f"coalesce({violation_sql}, false)")


def find_missing_foreign_keys(
    df: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """For each parent table too large to broadcast, find the referenced keys it is missing."""

    def find_missing_keys(parent: str) -> DataFrame:
        key = STAR_TABLES[parent].key
        fk_columns = [field.name for field in table.fields if field.parent == parent]
        referenced_keys = df.select(
            F.explode(F.array(*fk_columns)).alias(key)
        ).distinct()
        parent_keys = parents[parent].selectExpr(key, "true AS _found")
        # Catalyst would push an anti join below the distinct and shuffle every row of a hot key.
        return materialize_as_parquet(
            referenced_keys.join(parent_keys, key, "left")
            .where("_found IS NULL")
            .select(key)
        )

    large_parents = [
        p
        for p in table.parents
        if not fits_broadcast(parents[p].select(STAR_TABLES[p].key))
    ]
    return run_concurrently(df.sparkSession, find_missing_keys, large_parents)


def with_rule_violations(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    scope_cols: Sequence[str] = (),
    unknown: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add ``broken_rules``, the labels of the row-level rules and foreign keys each row violates.

    Foreign keys are looked up in ``parents``, with ``scope_cols`` as additional join keys. Parent
    keys must be unique within that scope. If ``unknown`` holds a parent's missing keys (see
    ``find_missing_foreign_keys``), they are joined instead of the parent: there are usually few
    of them, which avoids shuffling ``df``.
    """
    joined_df = df
    predicates = {}
    unknown = unknown or {}
    for rule in table.rules:
        if rule.parent:
            found_col = f"_{rule.name}_found"
            lookups, null_check = (
                (unknown, "NOT NULL") if rule.parent in unknown else (parents, "NULL")
            )
            keys_df = lookups[rule.parent].selectExpr(
                *scope_cols,
                f"{STAR_TABLES[rule.parent].key} AS {rule.name}",
                f"true AS {found_col}",
            )
            joined_df = joined_df.join(keys_df, [*scope_cols, rule.name], "left")
            predicates[rule] = (
                f"{rule.name} IS NOT NULL AND {found_col} IS {null_check}"
            )
        elif rule.broken_when:
            predicates[rule] = rule.broken_when
    labels = f"array_compact(array({rule_labels_sql(predicates)}))"
    return joined_df.selectExpr(*df.columns, f"{labels} AS broken_rules")
