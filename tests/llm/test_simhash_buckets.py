"""Tests for splitting oversized SimHash buckets, checked against a brute-force comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from kickstand.llm.simhash import block_masks, assign_lsh_buckets
from kickstand.operators.frames import create_small_dataframe
from tests.comparing import rows

MAX_BUCKET_SIZE = 16


def verify_and_get_bucket_sizes(spark, fingerprints: set[int]) -> list[int]:
    """Assert that every near-duplicate pair shares a bucket and return the bucket sizes."""
    nodes_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "node bigint"
    )
    assignments = rows(assign_lsh_buckets(nodes_df, 4, MAX_BUCKET_SIZE))
    sizes = Counter(bucket for _, bucket, _ in assignments)
    buckets_by_node = defaultdict(set)
    for node, bucket, size in assignments:
        assert size == sizes[bucket]
        buckets_by_node[node].add(bucket)
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert near_pairs and all(
        buckets_by_node[a] & buckets_by_node[b] for a, b in near_pairs
    )
    return list(sizes.values())


def test_splits_fingerprints_sharing_one_block_into_small_buckets(scattered):
    rng, shared_mask = Random(0), block_masks(0, 4)[0]
    colliding = [rng.randrange(-(2**63), 2**63) & ~shared_mask for _ in range(600)]
    # Flip one bit in each remaining block so these pairs collide only in the oversized bucket.
    near_duplicates = [
        value ^ sum(1 << 5 * rng.randrange(12) + block for block in range(1, 5))
        for value in colliding[:200]
    ]
    assert (
        max(verify_and_get_bucket_sizes(scattered, {*colliding, *near_duplicates}))
        <= MAX_BUCKET_SIZE
    )


def test_splitting_dense_cluster_terminates_and_preserves_all_pairs(scattered):
    bits = [-(2**63), *(1 << bit for bit in range(3, 63, 5))]
    cluster = {
        sum(subset) for count in range(5) for subset in combinations(bits, count)
    }
    assert (
        MAX_BUCKET_SIZE
        < max(verify_and_get_bucket_sizes(scattered, cluster))
        < len(cluster)
    )
