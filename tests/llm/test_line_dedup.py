from __future__ import annotations

from random import Random

import pytest

from kickstand.llm import jobs
from kickstand.llm.line_dedup import remove_repeated_lines
from tests.comparing import rows
from tests.llm.corpus import (
    assert_matches_sql,
    to_dataframe,
    edge_case_documents,
    write_corpus,
)


def documents_with_overlapping_duplicates() -> list[tuple]:
    """Generate texts from a small set of lines so that duplicate windows overlap in many ways."""
    rng = Random(0)
    lines = [*"abcdefg", " a", "b\r", "", " "]
    return [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(60)]


def test_matches_sql_on_sample_data(spark, sample):
    assert_matches_sql(spark, jobs.texts_without_repeats, sample)


@pytest.mark.parametrize(
    "documents",
    [documents_with_overlapping_duplicates(), edge_case_documents(), []],
    ids=["tangled", "odd", "empty"],
)
def test_matches_sql_on_edge_cases_and_empty_input(scattered, tmp_path, documents):
    assert_matches_sql(
        scattered, jobs.texts_without_repeats, write_corpus(tmp_path, documents)
    )


def test_keeps_first_occurrence_and_merges_duplicates_into_spans(spark):
    expected = {
        "a b c d": ("a b c d", []),
        "x a b c d y a b": ("x y a b", [(1, 4)]),
        "b  c d z a b c": ("z", [(0, 3), (5, 7)]),
        "p q r s p q r": ("p q r s", [(4, 6)]),
        "a b": ("a b", []),
    }
    docs = to_dataframe(spark, enumerate(text.replace(" ", "\n") for text in expected))
    actual = rows(
        remove_repeated_lines(docs).orderBy("doc_id"), "text", "removed_spans"
    )
    assert [(text.replace("\n", " "), spans) for text, spans in actual] == list(
        expected.values()
    )


def test_passage_shared_by_all_documents_is_kept_once(scattered):
    docs = scattered.range(5000).selectExpr(
        "id AS doc_id", r"id || '\na\nb\nc' AS text"
    )
    deduped_texts = dict(rows(remove_repeated_lines(docs), "doc_id", "text"))
    assert deduped_texts == {n: str(n) for n in range(5000)} | {0: "0\na\nb\nc"}
