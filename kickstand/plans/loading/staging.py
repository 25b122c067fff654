"""Stage delivered lines as Parquet in one pass, partitioned into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.schema import ID_TYPE, Table
from kickstand.sources.store import Store
from kickstand.sources.stored import Stored

_REJECTED_PARTITION = "set_aside"


@dataclass(frozen=True)
class StagedTable:
    """One table's staged data: the accepted rows per delivery, and all rejected lines."""

    table: Table
    deliveries: dict[int, Stored]
    set_aside: Stored

    def kept(self) -> Stored:
        """Return the accepted, typed rows of all deliveries, with their ``delivery_id``."""
        return Stored([], {"delivery_id": ID_TYPE, **self.table.types}).plus(
            *self.deliveries.values()
        )

    def kept_of(self, delivery_id: int) -> Stored:
        """Return the accepted rows of one delivery."""
        paths = (
            self.deliveries[delivery_id].paths if delivery_id in self.deliveries else []
        )
        return Stored(paths, self.table.types)


def stage_lines(
    store: Store, table: Table, parsed: DataFrame, kept: Column
) -> StagedTable:
    """Write parsed lines with one partition per delivery, plus one for rows that fail ``kept``.

    A delivery's partition can be published in place, so loading never rewrites its rows.
    """
    rows = parsed.withColumn("line_text", F.when(~kept, F.col("line_text")))
    partition_key = F.when(kept, F.col("delivery_id").cast("string")).otherwise(
        _REJECTED_PARTITION
    )
    partitions = store.stage_parts(table.name, rows, partition_key)
    deliveries = {
        int(name): part
        for name, part in partitions.items()
        if name != _REJECTED_PARTITION
    }
    return StagedTable(table, deliveries, partitions[_REJECTED_PARTITION])


def combine_rejected_lines(
    staged: Iterable[StagedTable], columns: Sequence[str]
) -> Stored:
    """Union the rejected lines of several tables, selecting ``columns``, which all must have."""
    first, *others = (table.set_aside for table in staged)
    return first.select(columns).plus(*others)
