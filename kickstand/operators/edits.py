"""UPDATE, DELETE, INSERT and MERGE as transformations that return the modified table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.audit import audit, raise_on_violations
from kickstand.schema import CURRENT_TIMESTAMP_SQL, Table
from kickstand.sources.tables import Tables


def update_matching(df: DataFrame, keys_df: DataFrame, **values: Column) -> DataFrame:
    """Set ``values`` on the rows that match ``keys_df``, using its columns as the join key."""
    matches = keys_df.distinct().withColumn("_matched", F.lit(True))
    assignments = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in values.items()
    }
    return (
        df.join(matches, keys_df.columns, "left")
        .withColumns(assignments)
        .select(df.columns)
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove the rows where ``condition`` is true. As in SQL, rows where it is null are kept."""
    return df.where(~condition | condition.isNull())


def upsert(df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Replace entire rows that match on ``key`` and insert rows with a new key."""
    return df.join(updates_df.select(key), key, "left_anti").unionByName(updates_df)


def insert_missing(df: DataFrame, new_df: DataFrame, table: Table) -> DataFrame:
    """Insert new rows, skipping those whose primary key or natural key already exists."""
    for column in (table.key, table.natural_key):
        new_df = new_df.join(df.select(column), column, "left_anti")
    return df.unionByName(new_df)


def with_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Conform ``df`` to the table's schema. Defaults apply to missing columns, never to nulls.

    ``now`` overrides current-timestamp defaults, which otherwise use the query execution time.
    """
    input_columns = set(df.columns)

    def get_column_sql(name: str, default: str | None) -> str:
        if name in input_columns:
            return name
        if default == CURRENT_TIMESTAMP_SQL and now:
            return f"'{now.isoformat()}'"
        return default or "NULL"

    return df.selectExpr(
        *[
            f"CAST({get_column_sql(f.name, f.default)} AS {f.type}) AS {f.name}"
            for f in table.fields
        ]
    )


def insert(tables: Tables, table: Table, new_df: DataFrame) -> Tables:
    """Return the tables with ``new_df`` appended to ``table``, or raise on any rule violation."""
    combined_df = tables[table.name].unionByName(with_defaults(new_df, table))
    updated_tables = tables.replace(**{table.name: combined_df})
    raise_on_violations(audit(updated_tables, table.rules))
    return updated_tables
