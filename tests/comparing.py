"""Helpers for comparing a job's output with its reference SQL, run in DuckDB on the same files."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from kickstand.schema import DECLARED_TYPES
from kickstand.sql_text import get_job_sql


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and selecting only ``columns`` if given."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def run_sql(source_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in DECLARED_TYPES:
            path = Path(source_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def assert_matches_sql(result: pa.Table, job_name: str, source_dir: str) -> None:
    """Assert that schema and rows match the reference SQL, in order if it ends with ORDER BY."""
    query = get_job_sql(job_name)
    expected = run_sql(source_dir, query)
    assert _column_types(result) == _column_types(expected)

    actual_rows = _to_tuples(result)
    expected_rows = _to_tuples(expected)
    if re.search(r"\nORDER BY .*\n\s*\Z", query):
        assert actual_rows == expected_rows
    elif pa.float64() in result.schema.types:
        assert sorted(actual_rows) == [
            pytest.approx(row, abs=1e-12) for row in sorted(expected_rows)
        ]
    else:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"{list(extra)[:3]} instead of {list(missing)[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
