"""Integrity checks on the parseable rows of each delivery, with one job per rule kind.

Jobs that count violations return a row for every delivery and rule, including zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.operators.audit import audit_combined
from kickstand.schema import (
    CUSTOMER,
    RENTAL,
    STAR_TABLES,
    RuleKind,
    Table,
    get_rules_by_kind,
)
from kickstand.sources.deliveries import delivered_rows
from kickstand.sources.tables import Source, open_tables


def _count_violations(spark: SparkSession, source: Source, kind: RuleKind) -> DataFrame:
    lines = open_tables(spark, source)["csv_lines"]
    rules = get_rules_by_kind(kind)
    table_names = {rule.table for rule in rules} | {
        rule.parent for rule in rules if rule.parent
    }
    parsed_rows = delivered_rows(
        lines, *[STAR_TABLES[name] for name in sorted(table_names)]
    )
    return audit_combined(
        parsed_rows, rules, lines.select("delivery_id").distinct()
    ).drop("kind")


def _list_violations(
    spark: SparkSession, source: Source, table: Table, kind: RuleKind
) -> DataFrame:
    """Return the table's delivered rows, once for each ``rule`` of this kind that they violate."""
    violation_exprs = [
        F.when(F.expr(rule.broken_when), rule.name)
        for rule in table.rules
        if rule.kind == kind
    ]
    return (
        delivered_rows(open_tables(spark, source)["csv_lines"], table)
        .withColumn("rule", F.explode(F.array(*violation_exprs)))
        .where("rule IS NOT NULL")
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null values in each required column."""
    return _count_violations(spark, source, RuleKind.NOT_NULL)


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with a null or duplicate primary key; a duplicate pair counts as two."""
    return _count_violations(spark, source, RuleKind.PRIMARY_KEY)


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with a duplicate natural key, such as an email or a license plate."""
    return _count_violations(spark, source, RuleKind.UNIQUE)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows whose foreign keys have no parent row in the same delivery."""
    return _count_violations(spark, source, RuleKind.FOREIGN_KEY)


def check_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values outside their numeric bounds."""
    return _count_violations(spark, source, RuleKind.RANGE)


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values outside their allowed sets, such as misspelled statuses."""
    return _count_violations(spark, source, RuleKind.DOMAIN)


def check_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """List the customers whose nationality isn't two characters, ignoring trailing spaces."""
    return _list_violations(spark, source, CUSTOMER, RuleKind.LENGTH).select(
        "delivery_id",
        "customer_id",
        "nationality",
        F.char_length(F.rtrim("nationality")).alias("characters"),
    )


def check_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """List the bookings whose pickup precedes the booking date or whose return precedes pickup."""
    return _list_violations(spark, source, RENTAL, RuleKind.DATE_ORDER).select(
        "delivery_id",
        "rental_id",
        "rule",
        "booking_date_key",
        "pickup_date_key",
        "return_date_key",
    )
