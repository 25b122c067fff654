from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from kickstand.llm import jobs
from kickstand.llm.language_id import (
    fit_language_model,
    identify_languages,
    hash_ngrams,
)
from tests.comparing import rows
from tests.llm.corpus import (
    SYLLABLES,
    to_dataframe,
    edge_case_documents,
    generate_prose,
    write_corpus,
)

# Syllables for each synthetic language.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ach ich ung sch ber".split(),
    "cc": "да не ко ми ру".split(),
}


def generate_corpus(seeds: range, words: int = 40) -> list[tuple]:
    langs = list(LANGUAGES)
    return [
        (n, generate_prose(n, words, LANGUAGES[langs[n % 3]]), langs[n % 3])
        for n in seeds
    ]


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 3 == 1


def test_accuracy_on_held_out_sample_documents(spark, sample, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    predictions = rows(jobs.document_languages(spark, sample))
    assert sorted(row[:2] for row in predictions) == [
        (n, is_held_out(n)) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang_pred == labels[n]
                for n, held_out, lang_pred, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def compute_kernel_matrix(texts: list[str]) -> np.ndarray:
        train_ngrams = [set(hash_ngrams(text, 4)) for _, text, _ in train_docs]
        query_ngrams = [set(hash_ngrams(text, 4)) for text in texts]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in query_ngrams
            ]
        )

    train_docs = generate_corpus(range(18))
    test_texts = [text for _, text, _ in generate_corpus(range(50, 60))]
    targets = [[lang == name for name in LANGUAGES] for _, _, lang in train_docs]
    gram = compute_kernel_matrix([text for _, text, _ in train_docs])
    expected = compute_kernel_matrix(test_texts) @ np.linalg.solve(
        gram + 0.3 * np.eye(18), targets
    )
    model = fit_language_model(to_dataframe(spark, train_docs), ridge=0.3)
    np.testing.assert_allclose(model.margins(test_texts), expected, atol=1e-4)


def test_hashes_distinct_ngrams_of_each_length():
    padded = " abab "
    ngrams = {
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    }
    assert len(hash_ngrams("ABab", 3)) == len(ngrams)
    assert set(hash_ngrams("ab" * 99, 3)) == set(hash_ngrams("abab", 3))


def test_learns_rare_language_and_classifies_on_full_text(spark):
    train_docs = [
        row for row in generate_corpus(range(900)) if row[2] != "cc" or row[0] < 9
    ]
    model = fit_language_model(
        to_dataframe(spark, train_docs), max_training_rows=90, landmarks=12
    )
    text_with_foreign_prefix = "ach " * 50_000 + generate_prose(1, 300, LANGUAGES["cc"])
    test_docs = [
        *generate_corpus(range(1000, 1030), words=8),
        (0, text_with_foreign_prefix, "cc"),
    ]
    predictions = rows(
        identify_languages(to_dataframe(spark, test_docs), model), "lang", "lang_pred"
    )
    assert all(lang == lang_pred for lang, lang_pred in predictions)


def test_no_leakage_from_held_out_labels_or_source_column(spark, tmp_path):
    original_docs = generate_corpus(range(60))
    mislabelled_docs = [
        (n, text, "zz" if is_held_out(n) else lang, lang)
        for n, text, lang in original_docs
    ]
    expected, actual = (
        sorted(rows(jobs.document_languages(spark, write_corpus(tmp_path, documents))))
        for documents in (original_docs, mislabelled_docs)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    scattered, tmp_path
):
    documents = [*edge_case_documents(), (90, "12 + 3 = 😀", "aa")]
    predictions = rows(
        jobs.document_languages(scattered, write_corpus(tmp_path, documents))
    )
    assert Counter(row[0] for row in predictions) == Counter(
        row[0] for row in documents
    )
    ids_without_letters = {
        row[0] for row in documents if not any(map(str.isalpha, row[1] or ""))
    }
    assert {
        n for n, _, lang_pred, score in predictions if (lang_pred, score) == ("und", 0)
    } == ids_without_letters
    assert {row[2] for row in predictions} == {"aa", "bb", "und"}


@pytest.mark.parametrize("documents", [[], [(0, "unlabelled")]])
def test_predicts_undetermined_without_training_data(spark, tmp_path, documents):
    result_df = jobs.document_languages(spark, write_corpus(tmp_path, documents))
    assert rows(result_df, "lang_pred", "score") == [("und", 0)] * len(documents)


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(to_dataframe(spark, generate_corpus(range(3))), landmarks=2)
