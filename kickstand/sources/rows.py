"""Build typed rows from column lists and literals, entered manually or supplied in code."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.literals import is_invalid_literal, parse_literal
from kickstand.operators.edits import with_defaults
from kickstand.operators.frames import (
    with_column_evaluated_once,
    create_small_dataframe,
)
from kickstand.schema import CURRENT_TIMESTAMP_SQL, Field, Table, to_ddl


def parse_manual_entries(manual_rows_df: DataFrame, table: Table) -> DataFrame:
    """Return the manual entries for a table, with its typed columns added.

    Each column is parsed from the first cell with its name. An omitted column gets its default; a
    null or empty literal stays null. ``unreadable_column`` is the first column whose literal is
    invalid for its type, and the typed columns are only meaningful when it is null.
    """
    first_cell_sql = (
        "get(cells, CAST(array_position(cells.column_name, name) AS int) - 1)"
    )
    literals_sql = (
        f"transform(array{tuple(table.columns)}, name -> {first_cell_sql}.literal)"
    )
    literals_sql = f"transform({literals_sql}, text -> IF(text = '', NULL, text))"

    column_exprs, error_cases = [], []
    for position, field in enumerate(table.fields):
        raw_value = f"get(literals, {position})"
        value = parse_literal(raw_value, field.type)
        if field.default:
            default = (
                "entered_at"
                if field.default == CURRENT_TIMESTAMP_SQL
                else field.default
            )
            value = f"IF({is_omitted(field)}, CAST({default} AS {field.type}), {value})"
        column_exprs.append(f"{value} AS {field.name}")
        error_cases.append(
            f"WHEN {is_invalid_literal(raw_value, field.type)} THEN '{field.name}'"
        )

    entries_df = manual_rows_df.where(F.col("table_name") == table.name)
    return with_column_evaluated_once(entries_df, "literals", literals_sql).selectExpr(
        "* EXCEPT (literals)",
        *column_exprs,
        f"CASE {' '.join(error_cases)} END AS unreadable_column",
    )


def is_omitted(field: Field) -> str:
    """Return a SQL predicate that is true if the entry has no cell for the column."""
    return f"array_position(cells.column_name, '{field.name}') = 0"


def from_rows(
    spark: SparkSession,
    table: Table,
    columns: Sequence[str],
    values: Iterable[Sequence],
    now: datetime | None = None,
) -> DataFrame:
    """Create a small DataFrame with defaults filled, like ``INSERT INTO table (columns) VALUES ...``."""
    input_df = create_small_dataframe(
        spark, list(values), to_ddl({name: table.types[name] for name in columns})
    )
    return with_defaults(input_df, table, now)
