from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from kickstand.llm import jobs
from kickstand.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    embed_texts,
    score_quality,
)
from kickstand.operators.frames import create_small_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    to_dataframe,
    generate_low_quality_text,
    edge_case_documents,
    generate_prose,
    write_corpus,
)

# Every fourth document is low quality.
DOCUMENTS = [
    (n, generate_prose(n) if n % 4 else generate_low_quality_text(n))
    for n in range(100, 300)
]
LABELS = [(n, int(n % 4 > 0)) for n, _ in DOCUMENTS]


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_small_dataframe(spark, LABELS, "doc_id bigint, quality int")
    return fit_quality_model(
        to_dataframe(spark, DOCUMENTS), labels_df, max_examples=150
    )


def test_classifies_held_out_sample_documents(spark, samples):
    sample_dir = samples / "sf0.1"
    labels = pq.read_table(sample_dir / "labels.parquet").to_pandas()
    scores = jobs.quality_scores(spark, str(sample_dir)).toArrow().to_pandas()
    assert (scores.held_out == scores.doc_id.map(is_held_out)).all()
    assert (scores.predicted == (scores.score >= 0.3)).all() and scores.score.between(
        0, 1
    ).all()
    pass_rate = (
        scores[scores.held_out].merge(labels).groupby("quality").predicted.mean()
    )
    assert pass_rate[1] >= 0.98 and pass_rate[0] <= 0.1


def test_scores_match_exact_weighted_knn(spark, model):
    texts = [
        f"{generate_prose(n, 10 * n)} {generate_low_quality_text(n)}"
        for n in range(1, 30)
    ]
    expected = []
    for vector in embed_texts(texts, model.basis):
        votes = [
            (vector @ example, label)
            for example, label in zip(model.examples, model.labels)
        ]
        weights, labels = zip(*sorted(votes)[-model.neighbours :])
        expected.append(np.average(labels, weights=weights))
    scored_df = score_quality(to_dataframe(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert [score for (score,) in rows(scored_df, "score")] == pytest.approx(
        expected, abs=1e-3
    )
    assert len(model.examples) == 150


def test_filter_scores_full_text_and_leaves_retained_rows_unchanged(spark, model):
    text_with_good_prefix = generate_prose(1, 2000) + generate_low_quality_text(
        2, 60_000
    )
    docs_df = to_dataframe(
        spark,
        [
            (1, generate_prose(1)),
            (2, generate_low_quality_text(2)),
            (3, text_with_good_prefix),
            (None, generate_prose(2)),
        ],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(rows(filtered_df, "doc_id", "score")) == {(1, "extra"), (None, "extra")}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [(n, label ^ is_held_out(n)) for n, label in LABELS]
    original_scores, flipped_scores = (
        sorted(
            rows(jobs.quality_scores(spark, write_corpus(tmp_path, DOCUMENTS, labels)))
        )
        for labels in (LABELS, flipped_labels)
    )
    assert flipped_scores == [pytest.approx(row, abs=1e-4) for row in original_scores]
    assert [(n, predicted) for n, _, _, predicted in original_scores] == LABELS


def test_handles_edge_case_rows_and_labels_and_scores_empty_text_at_base_rate(
    scattered, tmp_path
):
    documents = [*edge_case_documents(), *DOCUMENTS]
    edge_case_labels = [(None, 1), (20, None), (21, 7), (404, 0), (-1, 0), *LABELS[:5]]
    corpus_dir = write_corpus(tmp_path, documents, [*LABELS, *edge_case_labels])
    actual = rows(jobs.quality_scores(scattered, corpus_dir), "doc_id", "score")
    assert Counter(n for n, _ in actual) == Counter(row[0] for row in documents)
    assert all(0 <= score <= 1 for _, score in actual)
    base_rate = np.mean([label for n, label in LABELS if not is_held_out(n)])
    assert [dict(actual)[n] for n in (-2, -1, 0)] == pytest.approx([base_rate] * 3)


@pytest.mark.parametrize("documents", [[], DOCUMENTS[:3]], ids=["empty", "unlabelled"])
def test_accepts_all_documents_without_labels(spark, tmp_path, documents):
    scores_df = jobs.quality_scores(spark, write_corpus(tmp_path, documents))
    assert rows(scores_df, "score", "predicted") == [(0.5, 1)] * len(documents)
