from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kickstand.llm import jobs
from kickstand.llm.mixing import (
    round_robin_weights,
    named_weights,
    plan_mix,
    apply_mix_plan,
)
from tests.comparing import rows
from tests.llm.corpus import (
    to_dataframe,
    edge_case_documents,
    generate_prose,
    write_corpus,
)


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, Fraction]:
    """Allocate all words by round-robin weights 1, 2, 3, redistributing any excess over 3 epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    capped = {}
    while weights:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(weights.values())
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }
    return capped


def skewed_documents() -> list[tuple]:
    """Generate documents with skewed source sizes to force several rounds of redistribution."""
    sizes = {"Z": 600, "a": 1, "é": 9, "\uffff": 40, "😀": 60, None: 90, "": 3}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    documents = [
        (n, generate_prose(n, 5 + n % 20), None, source)
        for n, source in enumerate(sources)
    ]
    return [*documents, (-1, " ", None, "wordless")]


@pytest.mark.parametrize("table", ["sample", "lopsided", "odd", "empty"])
def test_each_source_is_within_half_a_document_of_target(
    scattered, tmp_path, sample_documents, table
):
    sample_rows = [
        (row["doc_id"], row["text"], None, row["source"]) for row in sample_documents
    ]
    tables = {
        "sample": sample_rows,
        "lopsided": skewed_documents(),
        "odd": edge_case_documents(),
    }
    documents = tables.get(table, [])
    actual = jobs.source_mix(scattered, write_corpus(tmp_path, documents)).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, _, source in documents
    )

    by_source = defaultdict(list)
    for row in actual:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert all(
            row.taken in (epochs * row.size, min(epochs + 1, 3) * row.size)
            for row in source_rows
        )


def test_mix_depends_on_seed_but_not_on_partitioning(spark, scattered):
    def get_copy_counts(session, documents: list[tuple], seed: int) -> dict:
        plan = plan_mix(
            to_dataframe(session, documents), round_robin_weights([1]), seed=seed
        )
        return dict(rows(plan, "doc_id", "copies"))

    documents = skewed_documents()
    baseline = get_copy_counts(spark, documents, 0)
    assert (
        get_copy_counts(scattered, documents[::-1], 0)
        == baseline
        != get_copy_counts(spark, documents, 1)
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'one' AS source"
    )
    quality = F.lit([0, 1, 4])[F.col("doc_id") % 3]
    plan = plan_mix(docs, round_robin_weights([1]), budget_share=0.05, quality=quality)
    sampled_counts = Counter(
        doc_id % 3 for (doc_id,) in rows(plan.where("copies = 1"), "doc_id")
    )
    assert sampled_counts.total() == 1500 and sampled_counts[0] == 0
    assert sampled_counts[2] / sampled_counts[1] == pytest.approx(4, rel=0.2)


def test_apply_mix_plan_replicates_rows_and_preserves_schema(spark):
    documents = [
        *[(1, "a", None, None)] * 2,
        (2, "b c", None, "x"),
        (3, "d e f g", None, "y"),
    ]
    docs = to_dataframe(spark, documents)
    mixed_df = apply_mix_plan(docs, plan_mix(docs, named_weights({None: 3, "x": 1})))
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(rows(mixed_df, "doc_id", "copies")) == {
        (1, "extra"): 6,
        (2, "extra"): 1,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"a": -1})
