"""Document quality rules and host-level quality filtering.

If most of a host's documents fail the rules, even those that pass are likely to be spam. Raw
failure rates are too noisy to act on for the many small hosts, so each rate is shrunk towards the
corpus rate using a beta prior fitted to all hosts (Kleinman, "Proportions with extraneous
variance", 1973).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    document_key,
    text_or_empty,
)
from kickstand.operators.groups import aggregate_groups, join_group_aggregates
from kickstand.session import materialize_as_parquet

REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the quality rules. A value equal to its threshold passes."""

    min_words: int = 50
    repeat_percent: int = 50
    symbol_percent: int = 10
    duplicate_line_percent: int = 30
    host_failure_percent: int = 50


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over host failure rates.

    ``mean`` is α / (α + β) and ``spread`` is 1 / (α + β + 1). This parameterization stays finite
    when all hosts have the same rate (spread 0) and when every rate is either 0 or 1 (spread 1).
    """

    mean: float
    spread: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean (failures + α) / (documents + α + β)."""
        weight = documents * self.spread / (1 + (documents - 1) * self.spread)
        return self.mean + weight * (failures / documents - self.mean)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercased host without a leading ``www.``, or null if it has none."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Apply the document-level and host-level quality rules.

    Returns one row per input row, including duplicates, with ``doc_id``, the metrics from
    ``compute_document_metrics`` and:

    - ``base_failed``: too few words (including null or empty text) or too many repeated words;
    - ``kept``: true if neither ``base_failed`` nor ``host_failed`` is set;
    - ``rule_failed``: ``base_failed``, or too many symbols or duplicate lines. The last two are
      common in code and tables, so they only count towards the host's failure rate and don't
      reject the document directly;
    - ``host``, its smoothed ``host_failure_rate``, and ``host_failed`` if that rate exceeds the
      threshold. Only the document-level rules apply to a document with a null host.
    """
    metrics = materialize_as_parquet(
        _apply_rules(compute_document_metrics(docs, host), thresholds)
    )

    aggregates = {"documents": F.count("*"), "failures": F.count_if("rule_failed")}
    host_stats = materialize_as_parquet(
        aggregate_groups(
            metrics.dropna(subset="host"), ["host"], "doc_key", **aggregates
        )
    )
    failure_rate = fit_beta_prior(host_stats).shrink(
        F.col("failures"), F.col("documents")
    )
    host_rates = host_stats.withColumn("host_failure_rate", failure_rate)

    exceeds_threshold = (
        100 * F.col("host_failure_rate") > thresholds.host_failure_percent
    )
    host_failed = F.coalesce(exceeds_threshold, F.lit(False))
    return join_group_aggregates(
        metrics, host_rates, ["host"], "doc_key", "left"
    ).select(
        "doc_key.doc_id",
        *metrics.drop("doc_key", "host", "n_lines", "rule_failed").columns,
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        "n_lines",
        "rule_failed",
        "host",
        "host_failure_rate",
        host_failed.alias("host_failed"),
    )


def _apply_rules(metrics: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    too_short = F.col("n_words") < thresholds.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", thresholds.repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", thresholds.symbol_percent, "n_words")
        | exceeds_percent("n_dup_lines", thresholds.duplicate_line_percent, "n_lines")
    )
    return metrics.withColumns({"base_failed": base_failed, "rule_failed": rule_failed})


def fit_beta_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` and ``documents`` by the method of moments.

    The spread measures overdispersion: between-host variance beyond sampling noise. It is 0 when
    it cannot be estimated: with one host, one document per host, no failures or no successes.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    n_hosts, n_docs, n_failures, squared_sizes, squared_failures = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_docs or mean in (0, 1):
        return BetaPrior(mean, 0.0)
    chi_square = (squared_failures - n_failures * mean) / (mean * (1 - mean))
    spread = (chi_square - (n_hosts - 1)) / (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    return BetaPrior(mean, min(max(spread, 0.0), 1.0))


def compute_document_metrics(
    docs: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return ``doc_key``, ``host`` and six counts, computed independently for each row.

    - ``n_words`` and ``word_chars``: the number of words and of code points in those words;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_lines`` and ``n_dup_lines``: lines with a word, and how many duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(F.col("windows")),
    }
    host = F.col(host) if isinstance(host, str) else host
    return (
        docs.select(document_key(), host.alias("host"), text_or_empty().alias("text"))
        .withColumns(
            {
                "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                "lines": lines,
            }
        )
        .withColumn("windows", _sorted_ngrams(F.col("words")))
        .select(
            "doc_key",
            "host",
            *[n.cast("bigint").alias(name) for name, n in counts.items()],
        )
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return each word trigram with its start index, sorted so that duplicates are adjacent."""

    def build_ngram(_: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    return F.sort_array(
        F.transform(F.slice(words, REPEAT_NGRAM_SIZE, F.size(words)), build_ngram)
    )


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(ngrams, index - 1)
        next_ngram = F.get(ngrams, index + 1)
        return (ngram.phrase == prev_ngram.phrase) | (ngram.phrase == next_ngram.phrase)

    def word_positions(ngram: Column) -> Column:
        return F.array(*[ngram.start + offset for offset in range(REPEAT_NGRAM_SIZE)])

    repeated_positions = F.flatten(
        F.transform(F.filter(ngrams, is_repeated), word_positions)
    )
    return F.size(F.array_distinct(repeated_positions))
