from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from kickstand.llm import jobs
from kickstand.llm.simhash import (
    block_masks,
    find_similarity_edges,
    drop_near_duplicates,
)
from kickstand.operators.frames import create_small_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    to_dataframe,
    edge_case_documents,
    generate_prose,
    write_corpus,
)

MASK_64_BITS = 2**64 - 1


@cache
def slow_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[start : start + 4] for start in range(len(words) - 3)] or [words]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in bit_columns),
        2,
    )


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 4
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_components_match_brute_force_comparison(
    scattered, tmp_path, sample_documents, table
):
    sample = [(row["doc_id"], row["text"]) for row in sample_documents]
    documents = {"sample": sample, "odd": edge_case_documents(), "empty": []}[table]
    doc_fingerprints = [
        (doc_id, slow_fingerprint(text)) for doc_id, text, *_ in documents
    ]
    fingerprints = [value for _, value in doc_fingerprints]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                n
                for n, v in doc_fingerprints
                if v in components[value] and n is not None
            ),
        )
        for doc_id, value in doc_fingerprints
    ]
    result = jobs.near_copies(scattered, write_corpus(tmp_path, documents))
    assert Counter(rows(result, "doc_id", "fingerprint", "component_id")) == Counter(
        expected
    )


@pytest.mark.parametrize("distance", [1, 4])
def test_preserves_connectivity_with_skewed_buckets_and_long_chains(
    scattered, distance
):
    rng = Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre, chain = rng.getrandbits(64), [0]
    for step in range(200):
        chain.append(flip_random_bits(chain[-1], distance + (step % 40 == 39)))
    cluster = [
        flip_random_bits(centre, rng.randint(0, distance + 1)) for _ in range(500)
    ]
    nodes = {
        value - 2**64 * (value >> 63) for value in [*chain, *cluster, MASK_64_BITS]
    }

    fingerprints_df = create_small_dataframe(
        scattered, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = rows(find_similarity_edges(fingerprints_df, distance, shard_size=32))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes, distance)
    )


@pytest.mark.parametrize(("corpus", "tables"), [(0, 5), (10**9, 15), (10**11, 35)])
def test_near_duplicates_share_a_block_at_every_corpus_size(corpus, tables):
    masks, rng = block_masks(corpus, 4), Random(0)
    assert len(masks) == tables
    for _ in range(5000):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(diff_bits & mask == 0 for mask in masks)


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_prose(1, 5000)
    near_duplicates = [
        (7, text),
        (5, text.upper() + " Postscript."),
        (5, text.upper() + " Postscript."),
    ]
    docs_df = to_dataframe(
        spark,
        [
            *near_duplicates,
            (None, text),
            (6, generate_prose(2, 5000)),
            (8, " "),
            (9, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(rows(deduplicated_df, "doc_id", "node")) == [
        (5, "extra"),
        (6, "extra"),
        (8, "extra"),
    ]
