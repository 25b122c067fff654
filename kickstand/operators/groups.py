"""Per-group operations built on aggregation, so that no task has to hold an entire group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators import joins

# Each salt takes one bit of a bigint bitmask.
_NUM_SALTS = 64


def get_latest_records(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per key by ``order_by``. Each task shuffles one row per key."""
    value_cols = [name for name in rows.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return rows.groupBy(key).agg(latest.alias("last")).select(key, "last.*")


def aggregate_groups(
    rows: DataFrame, keys: Sequence[str], id_col: str, **aggregates: Column
) -> DataFrame:
    """Return one row of ``aggregates`` per group, for use with ``join_group_aggregates``."""
    salt_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt(id_col))
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.groupBy(*keys).agg(*agg_exprs, salt_bitmask.alias("_salts_used"))


def join_group_aggregates(
    rows: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their ``aggregate_groups`` result, which may have been filtered or extended.

    The join is salted, spreading a skewed group over 64 tasks that adaptive query execution can
    split further. Aggregates are replicated only to the salts that their group uses.
    """
    replicated_df = agg_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {_NUM_SALTS - 1}))")
    )
    replicated_df = replicated_df.where("getbit(_salts_used, _salt) = 1").drop(
        "_salts_used"
    )
    return (
        rows.withColumn("_salt", _salt(id_col))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _salt(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(_NUM_SALTS)).cast("int")


def find_duplicates_by_key(
    rows: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return the rows whose non-null ``keys`` occur more than once.

    Adds ``group_size`` and ``first_id``, the lowest ``id_col`` value in the group.
    """
    agg_df = aggregate_groups(
        rows, keys, id_col, group_size=F.count("*"), first_id=F.min(id_col)
    )
    return join_group_aggregates(rows, agg_df.where("group_size > 1"), keys, id_col)


def split_hot_keys(
    rows: DataFrame, key: str, source_df: DataFrame, growth: int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed rows, repartitioned by key, and hot-key rows (``None`` if none).

    Rows with a null key are dropped. Key frequencies are estimated from a sample of
    ``source_df``, the table the rows derive from, and affect only row placement. Partitions are
    sized to allow each row to expand into ``growth`` rows.
    """
    fraction = min(joins.SAMPLE_ROWS_PER_SALT / joins.ROWS_PER_SALT, 1.0)
    counts = source_df.select(key).dropna().sample(fraction, seed=0).rollup(key).count()
    hot_keys = dict(
        counts.where(F.col("count") > fraction * joins.ROWS_PER_SALT).collect()
    )
    estimated_rows = int(hot_keys.pop(None, 0) / fraction)

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        estimated_rows * growth // joins.ROWS_PER_TASK + 1, parallelism
    )
    is_hot = F.col(key).isin(list(hot_keys))
    non_skewed_df = rows.where(F.col(key).isNotNull() & ~is_hot).repartition(
        num_partitions, key
    )
    return non_skewed_df, rows.where(is_hot) if hot_keys else None


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of a row's typed values, to shuffle instead of the full row.

    Nulls compare equal.
    """
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))")
