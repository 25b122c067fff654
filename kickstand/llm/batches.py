"""Helpers for running NumPy and Arrow code on executors in size-bounded blocks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_BLOCK_BYTES = 1 << 20
VECTORS_PER_BLOCK = 64

# The (indices, values) of a vector's non-zero entries.
SparseVector = tuple[np.ndarray, np.ndarray]


def map_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column | str,
    result_type: str,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, in blocks of at most ``block_bytes``.

    A single value that exceeds the limit gets its own block.
    """

    @F.arrow_udf(result_type)
    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_by_size(batch, block_bytes))

    return apply_to_blocks(column)


def map_texts(
    func: Callable[[list[str]], pa.Array],
    texts: Column,
    result_type: str,
    block_bytes: int = MAX_BLOCK_BYTES,
) -> Column:
    """Run ``map_blocks`` on non-null texts as Python strings. Invalid UTF-8 becomes U+FFFD."""
    valid_utf8 = F.make_valid_utf8(texts)
    return map_blocks(
        lambda block: func(block.to_pylist()), valid_utf8, result_type, block_bytes
    )


def _split_by_size(values: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > block_bytes:
        middle = len(values) // 2
        yield from _split_by_size(values[:middle], block_bytes)
        yield from _split_by_size(values[middle:], block_bytes)
    elif len(values):
        yield values


def broadcast_function(spark: SparkSession, func: Callable) -> Callable:
    """Broadcast ``func`` so that it and any model it captures are sent once per executor."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(func))
    return lambda *args: broadcast.value(*args)


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as that value.

    Needed because broadcasts use standard pickle, which serializes classes by reference.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def iter_dense_blocks(
    vectors: Iterable[SparseVector], num_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stack sparse vectors into small dense matrices that contain only the active columns.

    For each yielded ``(block, columns)``, ``block @ matrix[columns]`` equals the product of those
    vectors and ``matrix``.
    """
    vectors = iter(vectors)
    while batch := list(islice(vectors, VECTORS_PER_BLOCK)):
        active_mask = np.zeros(num_features, bool)
        for indices, _ in batch:
            active_mask[indices] = True
        columns = np.flatnonzero(active_mask)
        column_map = np.empty(num_features, np.intp)
        column_map[columns] = np.arange(len(columns))
        block = np.zeros((len(batch), len(columns)), np.float32)
        for row, (indices, values) in zip(block, batch):
            row[column_map[indices]] = values
        yield block, columns
