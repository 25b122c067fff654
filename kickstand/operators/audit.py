"""Count violations of any set of declared rules, with one scan per table and one large shuffle.

Every rule reduces to counting equal values within a group called a *pool*:

- Each primary key or unique column has its own pool. A duplicate value in it is a violation.
- A foreign key adds its values to the pool of the referenced key, under a separate *counter*.
  A value that appears only under that counter is an orphan, so no join is needed.
- A table's row-level rules share one pool, where each value lists the rules that a row violates.

Values are pre-aggregated before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.operators.rules import rule_labels_sql
from kickstand.schema import ID_TYPE, RULES, STAR_TABLES, RuleKind, Rule

_IS_VIOLATION = f"""CASE kind
    WHEN '{RuleKind.PRIMARY_KEY}' THEN number IS NULL OR counts[0] > 1
    WHEN '{RuleKind.UNIQUE}' THEN text IS NOT NULL AND counts[0] > 1
    WHEN '{RuleKind.FOREIGN_KEY}' THEN number IS NOT NULL AND counts[0] = 0
    ELSE array_contains(split(text, ' '), label)
END"""

_VALUE_COLUMNS = ["pool", "counter", "number", "text"]


class RuleViolation(ValueError):
    """Raised when rows are rejected for violating declared rules."""


def raise_on_violations(audit_results: DataFrame) -> None:
    """Raise ``RuleViolation`` if the audit found violations, listing each rule and its count."""
    failed_rules = audit_results.where("violations > 0").collect()
    if details := sorted(
        f"{r.table_name} {r.kind}:{r.rule} ({r.violations})" for r in failed_rules
    ):
        raise RuleViolation(
            "\n  ".join(["Refused, because rows break these rules:", *details])
        )


def audit(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule] = RULES,
    scopes: DataFrame | None = None,
) -> DataFrame:
    """Count the rows that violate each rule.

    Returns ``table_name``, ``kind``, ``rule``, ``rows_checked`` and ``violations``, including rules
    with no violations. If ``scopes`` is given (for example, a list of delivery ids), the tables
    must contain its columns, and each scope is audited independently.
    """
    spark = tables[rules[0].table].sparkSession
    scopes = spark.range(1).drop("id") if scopes is None else scopes
    pools = _RulePools(rules)
    values = union_all(
        tables[name].selectExpr(*scopes.columns, pools.stacked(name))
        for name in pools.tables
    )
    return _aggregate_violations(values, pools, scopes)


def audit_combined(
    df: DataFrame, rules: Sequence[Rule], scopes: DataFrame
) -> DataFrame:
    """Run ``audit`` in a single scan over rows from several tables, tagged by ``table_name``."""
    pools = _RulePools(rules)
    cases = " ".join(
        f"WHEN '{name}' THEN {pools.listed(name)}" for name in pools.tables
    )
    values = df.selectExpr(*scopes.columns, f"inline(CASE table_name {cases} END)")
    return _aggregate_violations(values, pools, scopes)


def _aggregate_violations(
    values: DataFrame, pools: _RulePools, scopes: DataFrame
) -> DataFrame:
    scope_columns = scopes.columns
    # Add an uncounted placeholder to each pool so that every rule is reported, even on empty tables.
    placeholders = scopes.withColumn(
        "pool", F.explode(F.sequence(F.lit(0), F.lit(pools.count - 1)))
    )
    counts_sql = ", ".join(
        f"count_if(counter = {counter})" for counter in range(pools.most_counters)
    )
    # One row per declared rule, so this is always small enough to broadcast.
    rule_lookup = create_small_dataframe(
        values.sparkSession,
        [
            (*location, r.table, r.kind.value, r.name, r.label)
            for r, location in pools.places.items()
        ],
        "pool int, counter int, table_name string, kind string, rule string, label string",
    )
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*scope_columns, "pool", "number", "text")
        .agg(F.expr(f"array({counts_sql}) AS counts"))
        .join(F.broadcast(rule_lookup), "pool")
        .groupBy(*scope_columns, "table_name", "kind", "rule")
        .agg(
            F.expr("sum(counts[counter]) AS rows_checked"),
            F.expr(f"sum(IF({_IS_VIOLATION}, counts[counter], 0)) AS violations"),
        )
    )


class _RulePools:
    """Maps each rule to its pool and counter, and each table to the values it contributes."""

    def __init__(self, rules: Sequence[Rule]):
        # Each pool's (table, SQL expression) members, keyed by the pool's first member.
        self._members: dict[tuple[str, str], list[tuple[str, str]]] = {}
        self.places: dict[Rule, tuple[int, int]] = {}

        row_rules = defaultdict(dict)
        for rule in rules:
            if rule.kind in (RuleKind.PRIMARY_KEY, RuleKind.UNIQUE):
                self._place(rule, rule.name)
            elif rule.parent:
                self._place(
                    rule, rule.name, beside=(rule.parent, STAR_TABLES[rule.parent].key)
                )
            else:
                row_rules[rule.table][rule] = rule.broken_when
        for predicates in row_rules.values():
            for rule in predicates:
                self._place(rule, f"concat_ws(' ', {rule_labels_sql(predicates)})")

        self.count = len(self._members)
        self.most_counters = max(map(len, self._members.values()))
        self.tables = sorted(
            {table for pool in self._members.values() for table, _ in pool}
        )

    def _place(
        self, rule: Rule, value_expr: str, beside: tuple[str, str] | None = None
    ) -> None:
        member = (rule.table, value_expr)
        pool_key = beside or member
        pool = self._members.setdefault(pool_key, [pool_key])
        if member not in pool:
            pool.append(member)
        self.places[rule] = (list(self._members).index(pool_key), pool.index(member))

    def stacked(self, table_name: str) -> str:
        """Return SQL that unpivots each row of the table into one row per value."""
        values = [", ".join(value) for value in self._values(table_name)]
        return f"stack({len(values)}, {', '.join(values)}) AS ({', '.join(_VALUE_COLUMNS)})"

    def listed(self, table_name: str) -> str:
        """Return SQL for the same values as ``stacked``, as an array of structs."""
        values = [
            map(" AS ".join, zip(value, _VALUE_COLUMNS))
            for value in self._values(table_name)
        ]
        structs = [f"struct({', '.join(value)})" for value in values]
        return f"array({', '.join(structs)})"

    def _values(self, table_name: str) -> list[tuple[str, ...]]:
        """Return the SQL expressions for each value. Ids stay numeric; others are cast to string."""
        return [
            (
                (str(pool), str(counter), value_expr, "string(NULL)")
                if STAR_TABLES[table_name].types.get(value_expr) == ID_TYPE
                else (str(pool), str(counter), "bigint(NULL)", f"string({value_expr})")
            )
            for pool, members in enumerate(self._members.values())
            for counter, (table, value_expr) in enumerate(members)
            if table == table_name
        ]
