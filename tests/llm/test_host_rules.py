from __future__ import annotations

import numpy as np
import pytest

from kickstand.llm import jobs
from kickstand.llm.host_rules import (
    fit_beta_prior,
    extract_host,
    evaluate_documents,
    compute_document_metrics,
)
from kickstand.operators.frames import create_small_dataframe
from tests.comparing import rows
from tests.llm.corpus import (
    assert_matches_sql,
    to_dataframe,
    edge_case_documents,
    generate_prose,
    write_corpus,
)

HOST_COUNTS_SCHEMA = "documents bigint, failures bigint"


def test_matches_sql_on_sample_data(spark, sample):
    assert_matches_sql(spark, jobs.host_verdicts, sample)


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_matches_sql_on_edge_cases_and_empty_input(scattered, tmp_path, documents):
    assert_matches_sql(scattered, jobs.host_verdicts, write_corpus(tmp_path, documents))


def test_document_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c X a b\nc A b c": (10, 10, 0, 0, 6),
        "😀\xa0é <#>!": (2, 7, 3, 0, 0),
        "p\n \n \np\np\r\nq": (4, 4, 0, 1, 0),
    }
    metrics_df = compute_document_metrics(
        to_dataframe(spark, enumerate(expected))
    ).orderBy("doc_key")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert rows(metrics_df, *metric_columns) == list(expected.values())


def test_thresholds_are_inclusive(spark):
    def make_text(num_unique: int, num_repeated: int = 0) -> str:
        return " ".join([*map(str, range(num_unique)), *["z"] * num_repeated])

    texts = [make_text(49), make_text(50), make_text(25, 25), make_text(25, 26)]
    result_df = evaluate_documents(to_dataframe(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [kept for (kept,) in rows(result_df, "kept")] == [False, True, True, False]


def test_high_failure_rate_drops_large_host_but_not_small_host(spark):
    host_counts = {f"good{n}": (40, 2 + n % 5) for n in range(40)}
    host_counts |= {"spam": (40, 32), "unlucky": (3, 2), None: (10, 9)}
    documents = [
        (n, "too short" if n < failures else generate_prose(n), None, host)
        for host, (size, failures) in host_counts.items()
        for n in range(size)
    ]
    passing_df = evaluate_documents(to_dataframe(spark, documents)).where(
        "NOT base_failed"
    )
    assert set(rows(passing_df, "host", "kept")) == {
        (host, host != "spam") for host in host_counts
    }


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 6, len(sizes)))
    prior = fit_beta_prior(
        create_small_dataframe(spark, list(zip(sizes, failures)), HOST_COUNTS_SCHEMA)
    )
    assert (prior.mean, prior.spread) == pytest.approx((2 / 8, 1 / 9), rel=0.05)


@pytest.mark.parametrize(
    "hosts", [[], [(9, 3)], [(1, 1), (1, 0)], [(5, 0), (7, 0)], [(2, 2)] * 2]
)
def test_beta_prior_has_zero_dispersion_for_degenerate_input(spark, hosts):
    assert (
        fit_beta_prior(create_small_dataframe(spark, hosts, HOST_COUNTS_SCHEMA)).spread
        == 0
    )


def test_extracts_host_from_url(spark):
    hosts_by_url = {
        "https://WWW.Site.example:80/a?b": "site.example",
        "not a url": None,
        None: None,
    }
    pages_df = create_small_dataframe(
        spark, [(url,) for url in hosts_by_url], "url string"
    )
    assert dict(rows(pages_df.select("url", extract_host("url")))) == hosts_by_url
