"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    df: DataFrame, forget_after: str | None = None, ids: Sequence[str] = ("change_id",)
) -> DataFrame:
    """Deduplicate a stream on the non-null key columns ``ids``.

    Filter and project first, since every key is kept in state. ``forget_after``, such as "45 days",
    sets a TTL on that state and is safe if no duplicate arrives later than that. It is measured in
    processing time from when a row was first read, so late changes are never dropped for their age.
    """
    df = deduplicate_locally(df, ids)
    if not forget_after:
        return df.dropDuplicates(list(ids))
    return (
        df.withColumn("read_at", F.current_timestamp())
        .withWatermark("read_at", forget_after)
        .dropDuplicatesWithinWatermark(list(ids))
        .drop("read_at")
    )


def deduplicate_locally(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch (a few thousand rows), before any shuffle.

    On a stream, ``dropDuplicates`` shuffles every row with no map-side aggregation. A producer that
    keeps resending one change would create a hot key, with all copies going to a single task.
    """

    # Nested so that it is pickled by value and executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in ids])
            yield batch.take(np.unique(keys, axis=0, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)
