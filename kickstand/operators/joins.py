"""Joins from a large, wide DataFrame to a table that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.operators.frames import create_small_dataframe

# Approximate number of rows that a shuffle join task sorts, and that one salted key adds to it.
ROWS_PER_TASK = 250_000
ROWS_PER_SALT = 50_000

# Expected number of sampled rows per ``ROWS_PER_SALT`` input rows when detecting hot keys.
SAMPLE_ROWS_PER_SALT = 100

# Bloom filter of 64-bit words with a false positive rate of about 2%. Its size is capped at about
# 12 million ids so that it can always be broadcast; beyond that, the false positive rate rises.
BLOOM_IDS_PER_WORD = 6
BLOOM_BITS_PER_ID = 4
MOST_WORDS = 2**21


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the plan's estimated size is within the broadcast threshold. Reads no data."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_col: str,
    source_df: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join with bounded task size, regardless of row count or key skew.

    ``source_df`` is the table the rows derive from, and is used to count them without recomputing
    upstream joins. A hot key's rows are spread over several salts, and its ``lookup_df`` rows are
    replicated to each. The counts affect only partitioning, never the join result.
    """
    if fits_broadcast(lookup_df) or (row_count := source_df.count()) <= ROWS_PER_TASK:
        return rows.join(lookup_df, key, how)

    join_keys = [key]
    if hot_keys := _find_hot_keys(source_df, key):
        # At most a few hot keys per task, so this is always small enough to broadcast.
        salt_counts_df = F.broadcast(
            create_small_dataframe(
                rows.sparkSession, hot_keys, f"{key} bigint, _salts bigint"
            )
        )
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(id_col), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        rows = (
            rows.join(salt_counts_df, key, "left")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        lookup_df = (
            lookup_df.join(salt_counts_df, key, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        join_keys.append("_salt")
    # By default Spark sizes partitions by compressed bytes, which understates the data to sort.
    num_partitions = max(
        row_count // ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    rows = rows.repartition(num_partitions, *join_keys)
    lookup_df = lookup_df.repartition(num_partitions, *join_keys)
    return rows.join(lookup_df, join_keys, how).drop("_salt")


def _find_hot_keys(rows: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return ``(key, num_salts)`` for each key that needs more than one salt."""
    fraction = min(SAMPLE_ROWS_PER_SALT / ROWS_PER_SALT, 1.0)
    counts = rows.select(key).sample(fraction, seed=0).groupBy(key).count()
    num_salts = F.ceil(F.col("count") / (fraction * ROWS_PER_SALT))
    return counts.where(num_salts > 1).select(key, num_salts).collect()


def bloom_anti_join(rows: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Left anti join on an integer ``key``, shuffling only the rows that may have a match.

    Rows that a Bloom filter rules out as matches bypass the shuffle. Both inputs are read more
    than once, so they should be materialised tables.
    """
    ids = exclude_df.select(key)
    if fits_broadcast(ids):
        return rows.join(ids, key, "left_anti")

    num_words = min(ids.count() // BLOOM_IDS_PER_WORD + 1, MOST_WORDS)
    word_index = F.expr(f"pmod(xxhash64(bigint({key})), {num_words})")
    bits = [
        f"shiftleft(1L, pmod(hash(bigint({key}), {n}), 64))"
        for n in range(BLOOM_BITS_PER_ID)
    ]
    mask = F.expr(" | ".join(bits))
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )

    probed_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    candidates_df = probed_df.where(may_match).drop("_word", "_bits")
    unmatched_df = probed_df.where(~may_match).drop("_word", "_bits")
    return candidates_df.join(ids, key, "left_anti").unionByName(unmatched_df)
