"""Look up a job's input tables by name."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources.store import Store
from kickstand.sources.stored import Stored

# The input type of every job: a directory path, or DataFrames keyed by table name.
Source = str | Mapping[str, DataFrame]


class Tables(Mapping[str, DataFrame]):
    """An immutable mapping of table names to DataFrames. Stored tables are loaded lazily."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, Stored | DataFrame]):
        self._spark = spark
        self._tables = dict(tables)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            stored = self.stored(name)
            self._opened[name] = (
                stored.read(self._spark) if stored else self._tables[name]
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def stored(self, name: str) -> Stored | None:
        """Return the table's storage metadata, or None if it was passed as a DataFrame."""
        table = self._tables[name]
        return table if isinstance(table, Stored) else None

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes when any file of these tables is added, removed or rewritten.

        A DataFrame has no file metadata to hash, so it yields a new random value on every call.
        """
        tables = [self.stored(name) for name in names]
        if not all(tables):
            return uuid.uuid4().hex
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([path for table in tables for path in table.paths])
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def replace(self, **overrides: Stored | DataFrame) -> Tables:
        """Return a copy with some tables overridden, to try a change without persisting it."""
        return Tables(self._spark, {**self._tables, **overrides})


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's input to a ``Tables`` mapping.

    A source directory holds one ``<table>.parquet`` file or directory per table, which is read
    with the declared schema. Tables that jobs have published to the directory take precedence.
    """
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(spark, source)
    return Tables(spark, Store(spark, source).tables())
