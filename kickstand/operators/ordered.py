"""Running aggregates, lag and lead for keys that are too large for one task.

A regular window sends all rows of a key to one task. Here the rows are first range-partitioned
evenly on the sort order, so a large key spans many partitions. Window functions run per key
within each partition. A second, small window over each partition's first and last key computes
the values to carry across partition boundaries.

    history = range_partition(bookings, ["customer_id"], ["booking_date", "rental_id"])
    history.scan(spent=running_sum("total"), previous_total=lag_value("total")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickstand.session import checkpoint_rows

PARTITION_COL = "_slice"
POSITION_COL = "_position"
IS_BOUNDARY_COL = "_at_edge"


@dataclass(frozen=True)
class DistributedWindowFunction:
    """A window function split into four steps so that it can span range partitions (slices)."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column | str) -> DistributedWindowFunction:
    """Return the sum of a non-null value over the current row and all preceding rows."""
    return DistributedWindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_before(window)),
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def row_number() -> DistributedWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(F.lit(1))


def preceding_max(value: Column | str) -> DistributedWindowFunction:
    """Return the maximum over all preceding rows, or null for the first row."""
    return DistributedWindowFunction(
        lambda window: F.max(value).over(_before(window)),
        F.max(value),
        lambda summary, window: F.max(summary).over(_before(window)),
        F.greatest,
    )


def running_min(value: Column | str) -> DistributedWindowFunction:
    """Return the minimum non-null value over the current row and all preceding rows."""
    return DistributedWindowFunction(
        lambda window: F.min(value).over(_cumulative_frame(window)),
        F.min(value),
        lambda summary, window: F.min(summary).over(_before(window)),
        F.least,
    )


def lag_value(value: Column | str) -> DistributedWindowFunction:
    """Return the previous row's value, or null for the first row. ``value`` must be non-null."""
    return DistributedWindowFunction(
        lambda window: F.lag(value).over(window),
        F.max_by(value, POSITION_COL),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def lead_value(value: Column | str) -> DistributedWindowFunction:
    """Return the next row's value, or null for the last row. ``value`` must be non-null."""
    return DistributedWindowFunction(
        lambda window: F.lead(value).over(window),
        F.min_by(value, POSITION_COL),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


@dataclass(frozen=True)
class RangePartitionedFrame:
    """Rows tagged with their range partition id and position. Created by ``range_partition``.

    ``is_dealt`` is true when Spark knows the rows are partitioned by that id, as after ``scan``.
    """

    marked: DataFrame
    keys: Sequence[str]
    slices: int
    is_dealt: bool = False

    @property
    def rows(self) -> DataFrame:
        """The rows sorted within their range partitions, without another shuffle."""
        return self.marked.sortWithinPartitions(*self._piece, POSITION_COL).drop(
            PARTITION_COL, IS_BOUNDARY_COL, POSITION_COL
        )

    @property
    def _piece(self) -> list[str]:
        """The columns that identify one key's rows within a range partition.

        Including the boundary flag lets Catalyst push filters on it below the windows.
        """
        return [PARTITION_COL, *self.keys, IS_BOUNDARY_COL]

    def where(self, condition: Column | str) -> RangePartitionedFrame:
        return replace(self, marked=self.marked.where(condition))

    def scan(self, **window_funcs: DistributedWindowFunction) -> RangePartitionedFrame:
        """Add a column for each window function, computed separately per key."""
        local_window = Window.partitionBy(*self._piece).orderBy(POSITION_COL)
        partitioned_df = (
            self.marked
            if self.is_dealt
            else self.marked.repartitionById(self.slices, PARTITION_COL)
        )
        result_df = partitioned_df.withColumns(
            {
                name: func.within_slice(local_window)
                for name, func in window_funcs.items()
            }
        )
        if self.slices > 1:
            combined_cols = {
                name: func.combine(F.col(name), F.col(f"_carried.{name}"))
                for name, func in window_funcs.items()
            }
            carry_df = F.broadcast(self._carried(window_funcs))
            joined_df = result_df.join(carry_df, [PARTITION_COL, *self.keys], "left")
            result_df = joined_df.withColumns(combined_cols).select(result_df.columns)
        return replace(self, marked=result_df, is_dealt=True)

    def _carried(
        self, window_funcs: Mapping[str, DistributedWindowFunction]
    ) -> DataFrame:
        """Compute, per partition and key, the values carried over from the key's other partitions.

        Only the first and last key of a partition can span other partitions, so the result has
        at most two rows per partition.
        """
        key_window = Window.partitionBy(*self.keys).orderBy(PARTITION_COL)
        carry_values = F.struct(
            *[
                func.across_slices(name, key_window).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        return (
            self.marked.where(IS_BOUNDARY_COL)
            .groupBy(PARTITION_COL, *self.keys)
            .agg(
                *[func.slice_summary.alias(name) for name, func in window_funcs.items()]
            )
            .select(PARTITION_COL, *self.keys, carry_values.alias("_carried"))
        )


def range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> RangePartitionedFrame:
    """Range-partition ``df``. Keys must be non-null, and ``order_by`` must be unique within a key.

    Spark picks the range boundaries by sampling, so the result is checkpointed: every later read
    must see the same boundaries, even after an executor is lost.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    tag_cols = {
        PARTITION_COL: F.spark_partition_id(),
        POSITION_COL: F.monotonically_increasing_id(),
    }
    tagged_df = checkpoint_rows(sorted_df.withColumns(tag_cols))
    num_partitions = max(tagged_df.rdd.getNumPartitions(), 1)
    tagged_df = (
        _mark_boundary_rows(tagged_df, keys)
        if num_partitions > 1
        else tagged_df.withColumn(IS_BOUNDARY_COL, F.lit(False))
    )
    return RangePartitionedFrame(tagged_df, keys, num_partitions)


def _mark_boundary_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag the rows of each partition's first and last key. Broadcasts one row per partition."""
    key_hash = F.xxhash64(PARTITION_COL, *keys)
    boundaries_df = df.groupBy(PARTITION_COL).agg(
        F.array(
            F.min_by(key_hash, POSITION_COL), F.max_by(key_hash, POSITION_COL)
        ).alias("_edges")
    )
    return df.join(F.broadcast(boundaries_df), PARTITION_COL).select(
        *df.columns, F.array_contains("_edges", key_hash).alias(IS_BOUNDARY_COL)
    )


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows, with their 1-based rank in ``rank_col``.

    Limiting before ranking lets each task keep only ``n`` rows; ranking first would sort all rows
    in a single task.
    """
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, rank).orderBy(rank_col)
