"""A streaming sink table that supports appends, upserts and compaction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.frames import union_all
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored

# This many folders of similar size are compacted into one.
FOLDERS_PER_COMPACTION = 8


@dataclass(frozen=True)
class LiveTable:
    """A table to which each micro-batch writes only its own rows, in a new folder.

    Without a ``key``, rows are appended. With one, they are upserted using merge-on-read: a batch's
    rows replace all earlier rows with the same key. Compaction is tiered: every 8th batch compacts
    the last 8, every 64th the last 64, and so on, keeping folder count and write amplification low.

    Rows are sorted by ``order`` on write, so range filters on those columns can skip data.
    """

    store: Store
    name: str
    types: dict[str, str]
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    def published(self) -> Stored:
        return self.store.version().tables.get(self.name, Stored([], self.types))

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return the current rows that match ``condition``, which is pushed down to the scan.

        If the condition matches a row, it must also match every later version of that row.
        """
        return self._current_rows(self.published(), condition)

    def stage(self, rows: DataFrame) -> dict[str, Stored]:
        """Write a batch's rows and ``add`` them to the table."""
        return self.add(self._write(rows))

    def add(self, staged: Stored) -> dict[str, Stored]:
        """Add a staged batch, compact if due, and return the updated table ready to publish."""
        if not staged.paths:
            return self.stage(staged.read(self.store.spark))
        previous = self.published()
        table = replace(previous.plus(staged), batches=previous.batches + 1)
        if (num_folders := _count_folders_to_compact(table.batches)) > 1:
            compacted_df = self._current_rows(
                replace(table, paths=table.paths[-num_folders:])
            )
            table = replace(table, paths=table.paths[:-num_folders]).plus(
                self._write(compacted_df)
            )
        return {self.name: table}

    def _write(self, rows: DataFrame) -> Stored:
        return self.store.stage(
            self.name, rows.orderBy(*self.order) if self.order else rows
        )

    def _current_rows(
        self, table: Stored, condition: Column | str = "true"
    ) -> DataFrame:
        spark = self.store.spark
        if not self.key or len(table.paths) <= 1:
            return table.read(spark).where(condition)
        row_versions = union_all(
            replace(table, paths=[path]).read(spark).withColumn("_layer", F.lit(index))
            for index, path in enumerate(table.paths)
        ).where(condition)
        recency_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_layer"))
        )
        return (
            row_versions.withColumn("_recency", recency_rank)
            .where("_recency = 1")
            .select(*self.types)
        )


def _count_folders_to_compact(batches: int) -> int:
    """Return how many of the newest folders to merge. A full tier cascades into the next."""
    num_folders = 1
    while batches % FOLDERS_PER_COMPACTION == 0:
        batches //= FOLDERS_PER_COMPACTION
        num_folders += FOLDERS_PER_COMPACTION - 1
    return num_folders
