"""Helpers for materializing bounded training samples and summing over them on the executors."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kickstand.llm.batches import broadcast_function
from kickstand.session import checkpoint_rows

TRAINING_TASKS = 8


def materialize_training_set(sample: DataFrame) -> DataFrame:
    """Evenly repartition and checkpoint a bounded sample for reuse across training passes."""
    return checkpoint_rows(sample.repartition(TRAINING_TASKS))


def sum_over_partitions(
    sample: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn`` over a materialized training set, collecting one array per partition."""
    batch_fn = broadcast_function(sample.sparkSession, batch_fn)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": [pickle.dumps(sum(map(batch_fn, batches)))]})

    partial_sums = sample.mapInArrow(sum_partition, "total binary").collect()
    return sum(pickle.loads(row.total) for row in partial_sums)
