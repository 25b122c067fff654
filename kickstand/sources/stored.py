"""Metadata for file-backed tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators.frames import create_small_dataframe, union_all
from kickstand.schema import to_ddl


@dataclass(frozen=True)
class Stored:
    """The file paths and read schema of a table.

    ``batches`` is the number of micro-batches a stream has committed to the table. ``made_from``
    is the fingerprint of the source tables it aggregates. ``layout`` holds the types of its
    partition columns, which allow partition pruning but are not part of the table's schema.
    Within each partition, rows are sorted by ``order``.
    """

    paths: Sequence[str]
    types: dict[str, str]
    format: str = "parquet"
    batches: int = 0
    made_from: str | None = None
    layout: dict[str, str] = field(default_factory=dict)
    order: list[str] = field(default_factory=list)

    def read(
        self, spark: SparkSession, partition_filter: str | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning partitions with a filter on the ``layout`` columns."""
        schema = to_ddl(self.types | self.layout)
        if not self.paths:
            return create_small_dataframe(spark, [], to_ddl(self.types))
        if not self.layout:
            return spark.read.load(list(self.paths), self.format, schema)
        # Partition discovery supports only one base path per read.
        df = union_all(
            spark.read.load(path, self.format, schema) for path in self.paths
        )
        return (df.where(partition_filter) if partition_filter else df).drop(
            *self.layout
        )

    def count(self, spark: SparkSession) -> int:
        return self.read(spark).count() if self.paths else 0

    def select(self, columns: Iterable[str]) -> Stored:
        return replace(self, types={name: self.types[name] for name in columns})

    def plus(self, *others: Stored) -> Stored:
        """Return the union with ``others``, which must have this table's columns and layout."""
        return replace(
            self, paths=[path for table in (self, *others) for path in table.paths]
        )
