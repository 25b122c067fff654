"""Parse manually entered rows and apply column defaults. Integrity rules are not checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.literals import format_literal
from kickstand.operators.frames import union_all
from kickstand.schema import MOTORCYCLE, STAR_TABLES, Table
from kickstand.sources.rows import is_omitted, parse_manual_entries
from kickstand.sources.tables import Source, open_tables


def _parsable_entries(entries: DataFrame, table: Table) -> DataFrame:
    return parse_manual_entries(entries, table).where("unreadable_column IS NULL")


def values_load(
    spark: SparkSession, source: Source, table: Table = MOTORCYCLE
) -> DataFrame:
    """Build typed rows from manual entries, dropping any entry with an unparsable literal."""
    entries = open_tables(spark, source)["manual_rows"]
    return _parsable_entries(entries, table).select("entry_id", *table.columns)


def apply_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return each entry's final value for every column with a default, flagging omitted ones."""
    entries = open_tables(spark, source)["manual_rows"]

    def unpivot_default_columns(table: Table) -> DataFrame:
        stack_args = [
            f"'{field.name}', {format_literal(field.name, field.type)}, {is_omitted(field)}"
            for field in table.fields
            if field.default
        ]
        return _parsable_entries(entries, table).selectExpr(
            "entry_id",
            "table_name",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, final_value, defaulted)",
        )

    tables_with_defaults = [
        t for t in STAR_TABLES.values() if any(field.default for field in t.fields)
    ]
    return union_all(map(unpivot_default_columns, tables_with_defaults))
