"""Spark catalog views over the current data files of a warehouse directory.

User-facing SQL objects are defined once on top of these views, and each publish repoints the views.
Using views rather than tables prevents SQL statements on them from overwriting or deleting data.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import SparkSession

from kickstand.schema import STAR_TABLES, Table
from kickstand.session import run_concurrently
from kickstand.sources.stored import Stored


class TableViews:
    """One view per warehouse table, in a database named after a hash of the ``root`` path."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.warehouse = f"kickstand_{sha256(root.encode()).hexdigest()[:16]}"
        self.database = f"{self.warehouse}_files"

    def exist(self) -> bool:
        return self._spark.catalog.databaseExists(self.database)

    def point_at(self, tables: Mapping[str, Stored]) -> None:
        """Create the views, or alter them in place so that readers never see a missing view."""

        def create_or_alter_view(name: str) -> None:
            view_name = f"{self.database}.{name}"
            command = (
                "ALTER" if self._spark.catalog.tableExists(view_name) else "CREATE"
            )
            self._spark.sql(
                f"{command} VIEW {view_name} AS {_build_view_query(STAR_TABLES[name], tables[name])}"
            )

        self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        run_concurrently(self._spark, create_or_alter_view, STAR_TABLES)


def _build_view_query(table: Table, stored_table: Stored) -> str:
    columns = ", ".join(
        f"{field.name}::{field.type} AS {field.name}" for field in table.fields
    )
    null_columns = ", ".join(
        f"NULL::{field.type} AS {field.name}" for field in table.fields
    )
    scans = [
        f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
        for path in stored_table.paths
    ]
    return " UNION ALL ".join(scans) or f"SELECT {null_columns} WHERE false"
