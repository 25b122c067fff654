from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from kickstand.llm import jobs
from kickstand.session import materialize_as_parquet
from tests.comparing import rows
from tests.llm.corpus import (
    LONG_TEXT,
    to_dataframe,
    generate_low_quality_text,
    edge_case_documents,
    generate_prose,
    write_corpus,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: generate_prose(n, 3000 if n == 1 else 100) for n in range(1, 90)}
    spam = {n: generate_low_quality_text(n) for n in range(100, 160)}
    texts = clean | spam | {0: clean[2], 200: clean[1] + " The end."}
    documents = [
        (n, text, "aa", "large" if n % 10 else "small") for n, text in texts.items()
    ]
    labels = [(n, int(n in clean)) for n in [*clean, *spam] if n % 4]
    corpus_dir = write_corpus(tmp_path, documents, labels)

    docs = input_df = jobs.read_table(spark, corpus_dir, "documents")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize_as_parquet(stage(spark, docs, corpus_dir))
        ids_by_stage.append(Counter(doc_id for (doc_id,) in rows(docs, "doc_id")))

    assert ids_by_stage[:3] == [
        Counter([*clean, 0, 200]),
        Counter([*clean, 200]),
        Counter([*clean]),
    ]
    assert {
        n: copies for n, copies in ids_by_stage[3].items() if copies > 1
    } == dict.fromkeys(range(10, 90, 10), 3)
    assert ids_by_stage[3].keys() < clean.keys() and ids_by_stage[4] == ids_by_stage[3]
    assert sorted(rows(corpus_pipeline.run(spark, corpus_dir))) == sorted(rows(docs))


# Covers null, empty and long texts, a null id, duplicate texts and rows, and two equal-sized sources.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", None, None),
    (None, "a b", "aa", "first"),
    (3, "A B", "aa", None),
    *[(4, LONG_TEXT, "aa", "first")] * 2,
    *[(5, LONG_TEXT, "aa", None)] * 2,
]
ALL_IDS = [row[0] for row in EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", ALL_IDS),
        ("exact_dedup", [2, None, 3, 5]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("bpe_encoding", ALL_IDS),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, expected):
    corpus_dir = write_corpus(tmp_path, EDGE_CASE_DOCUMENTS, [(n, 1) for n in ALL_IDS])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, to_dataframe(spark, EDGE_CASE_DOCUMENTS), corpus_dir
    )
    assert Counter(doc_id for (doc_id,) in rows(result_df, "doc_id")) == Counter(
        expected
    )


def test_mixing_drops_empty_texts_and_assigns_null_source_weight_last(spark):
    copy_counts = Counter(
        rows(
            corpus_pipeline.mix_sources(
                spark, to_dataframe(spark, EDGE_CASE_DOCUMENTS), ""
            ),
            "doc_id",
        )
    )
    assert [copy_counts[(doc_id,)] for doc_id in (1, 2, 4, 5)] == [0, 0, 1, 3]


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, documents):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents, [(20, 1), (None, 0)])
    )
    actual = rows(result_df, "doc_id", "n_tokens", "decoded_sha256")
    assert bool(actual) == bool(documents) and all(
        n_tokens > 0 for _, n_tokens, _ in actual
    )
    assert len(set(actual)) == len({digest for *_, digest in actual})
    assert max(Counter(actual).values(), default=0) <= 3
