"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

The 64 bits are split into blocks. Fingerprints that differ in at most *d* bits differ in at most
*d* blocks, so they match on some combination of all but *d* blocks. Fingerprints are joined on each
such combination, and the candidate pairs are verified by Hamming distance (Manku, Jain and Das
Sarma, "Detecting near-duplicates for web crawling", 2007). There are no false negatives, and four
optimisations keep large groups cheap:

- Fingerprints are deduplicated before the search.
- An oversized bucket is split in the same way, on the bits where its members still differ.
- Buckets that remain large are sharded, and each shard pair is an independent unit of work.
- Each shard pair emits a spanning forest of its matching fingerprints instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kickstand.llm.batches import map_blocks
from kickstand.llm.documents import document_key, fetch_documents, text_or_empty
from kickstand.operators.components import find_component_roots
from kickstand.operators.frames import union_all
from kickstand.operators.groups import aggregate_groups, join_group_aggregates
from kickstand.session import checkpoint_rows

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SHARD_SIZE = 1024

# Up to this many shards, comparing all pairs in a bucket is cheaper than splitting it again.
MAX_SHARDS_PER_BUCKET = 8

# Comparing a fingerprint with this many others is cheaper than shuffling it again, so the block
# count only increases when random collisions alone would make a bucket larger than this.
RANDOM_BUCKET_SIZE = 1024


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row, including duplicates: ``doc_id``, ``fingerprint`` (16 hex
    digits), ``component_id`` (the component's smallest id), ``kept`` (whether the document has that
    id) and ``doc_key``. Texts that are null or have no words get fingerprint zero and are matched
    as usual. A document with a null id is also matched, but is kept only if every id in its
    component is null.
    """
    fingerprints = checkpoint_rows(
        docs.select(
            document_key(), fingerprint(text_or_empty(), shingle_words).alias("node")
        )
    )
    doc_id = F.col("doc_key.doc_id")
    nodes = checkpoint_rows(
        aggregate_groups(fingerprints, ["node"], "doc_key", first_id=F.min(doc_id))
    )
    roots = find_component_roots(
        find_similarity_edges(nodes.select("node"), max_distance, shard_size)
    )

    linked_nodes = roots.join(nodes.select("node", "first_id"), "node")
    min_ids = aggregate_groups(
        linked_nodes, ["root"], "node", smallest_id=F.min("first_id")
    )
    components = join_group_aggregates(linked_nodes, min_ids, ["root"], "node").select(
        "node", "smallest_id"
    )

    component_id = F.coalesce("smallest_id", "first_id")
    return join_group_aggregates(
        fingerprints, nodes.join(components, "node", "left"), ["node"], "doc_key"
    ).select(
        doc_id,
        F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to the row with the smallest id per component, columns unchanged."""
    representatives = find_near_duplicates(docs, shingle_words, max_distance).where(
        "kept"
    )
    return fetch_documents(docs, representatives.select("doc_key").distinct())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in more than half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """

    def hash_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_blocks(hash_block, text.cast("binary"), "bigint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "big", signed=True
    )


def find_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` over a single column of distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    shard = F.pmod(F.hash("node"), F.ceil(F.col("size") / shard_size))
    shards = (
        assign_lsh_buckets(
            fingerprints, max_distance, MAX_SHARDS_PER_BUCKET * shard_size
        )
        .groupBy("bucket", shard.alias("shard"), "size")
        .agg(F.collect_list("node").alias("nodes"))
    )
    # The join key includes both shard numbers, which spreads a bucket's shard pairs across tasks.
    last_shard = F.ceil(F.col("size") / shard_size) - 1
    left_shards = shards.select(
        "bucket", "shard", F.explode(F.sequence("shard", last_shard)), "nodes"
    )
    right_shards = shards.select(
        "bucket", F.explode(F.sequence(F.lit(0), "shard")), "shard", "nodes"
    )
    join_keys = ["bucket", "low", "high"]
    return (
        left_shards.toDF(*join_keys, "left")
        .join(right_shards.toDF(*join_keys, "right").hint("merge"), join_keys)
        .select("left", "right")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
        )
        .distinct()
    )


def assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, split_threshold: int
) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket ``size``, such that near duplicates share a bucket.

    Each split replicates a bucket's members once per block, so a sub-bucket is split again only if
    it has shrunk by at least that factor. This also keeps the number of iterations logarithmic in
    the bucket size.
    """
    node = F.col("node")
    size = F.col("size")
    num_blocks = max_distance + 1
    masks = [
        F.lit(mask).cast("bigint")
        for mask in block_masks(fingerprints.count(), max_distance)
    ]
    initial_state = {
        "bucket": F.lit(0),
        "masks": F.array(*masks),
        "size": F.lit(None).cast("bigint"),
    }
    bucket_keys = F.transform(
        "masks", lambda mask: F.xxhash64("bucket", mask, node.bitwiseAND(mask))
    )
    aggregates = {
        "size": F.count("*"),
        "size_before": F.min(size),
        "varying": F.bit_or("node").bitwiseXOR(F.bit_and("node")),
    }
    has_shrunk = F.coalesce(num_blocks * size <= F.col("size_before"), F.lit(True))
    should_split = (size > split_threshold) & has_shrunk

    pending = fingerprints.toDF("node").withColumns(initial_state)
    finalized = []
    while True:
        members = pending.select("node", F.explode(bucket_keys).alias("bucket"), "size")
        stats = checkpoint_rows(
            aggregate_groups(members, ["bucket"], "node", **aggregates).where(size > 1)
        )
        members = members.drop("size")
        finalized.append(
            join_group_aggregates(
                members, stats.where(~should_split), ["bucket"], "node"
            )
        )
        oversized = stats.where(should_split).withColumn(
            "masks", _round_robin_masks(F.col("varying"), num_blocks)
        )
        if oversized.isEmpty():
            return union_all(finalized).select("node", "bucket", "size")
        pending = join_group_aggregates(members, oversized, ["bucket"], "node")
        pending = checkpoint_rows(pending.select("node", *initial_state))


def _round_robin_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across disjoint masks."""
    bit_values = F.array(
        *[F.shiftleft(F.lit(1).cast("bigint"), bit) for bit in range(FINGERPRINT_BITS)]
    )
    set_bits = F.filter(bit_values, lambda value: value.bitwiseAND(bits) != 0)

    def build_mask(block: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array_distinct(F.array(*map(build_mask, range(num_blocks))))


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any near-duplicate pair matches on at least one.

    Larger inputs get more and wider masks. This affects performance, not which pairs are linked.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    for num_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        mask_width = FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        if num_fingerprints <= RANDOM_BUCKET_SIZE * 2**mask_width:
            break
    bit_values = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    blocks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """For each shard pair, emit a spanning forest of the fingerprints within ``max_distance``."""
    for batch in batches:
        forests = []
        for left, right in zip(*map(_to_uint64_arrays, batch.columns)):
            distances = np.bitwise_count(left[:, None] ^ right)
            rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
            if len(rows):
                forests.append(
                    _spanning_forest(np.append(left, right), rows, len(left) + columns)
                )
        if forests:
            a, b = np.concatenate(forests, axis=1).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})


def _to_uint64_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    end_offsets = np.cumsum(lists.value_lengths())
    return np.split(lists.flatten().to_numpy().view(np.uint64), end_offsets[:-1])


def _spanning_forest(
    values: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Link each value to its component's minimum, given edges ``values[src]``-``values[dst]``."""
    nodes, node_indices = np.unique(values, return_inverse=True)
    root = np.arange(len(nodes))
    src, dst = node_indices[src], node_indices[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_non_root = nodes != nodes[root]
    return np.stack([nodes[is_non_root], nodes[root[is_non_root]]])
