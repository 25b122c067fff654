"""Mix data sources according to target weights, within a word budget.

A source whose target exceeds its size is first repeated for as many full epochs as fit. The
remainder is a weighted sample without replacement (Efraimidis and Spirakis, "Weighted random
sampling with a reservoir", 2006): each document gets an exponentially distributed key, divided by
its quality, and documents are selected in key order until their sizes add up to the remainder.

Sampling keys are derived from hashes, so reruns and task retries select the same documents. Running
sums are computed over balanced range partitions, so neither a huge source nor the list of sources
has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    document_key,
    fetch_documents,
    deterministic_uniform,
    text_or_empty,
)
from kickstand.operators.groups import aggregate_groups, join_group_aggregates
from kickstand.operators.ordered import range_partition, row_number, running_sum
from kickstand.session import checkpoint_rows, materialize_as_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches the null source."""
    _require_non_negative([*weights.values(), default_weight])

    def add_weights(sources: DataFrame) -> DataFrame:
        source = F.col("source")
        cases = [
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    _require_non_negative(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = (
            range_partition(sources, [], [F.asc_nulls_last("source")])
            .scan(rank=row_number())
            .rows
        )
        weight = F.lit([float(w) for w in weights])[(F.col("rank") - 1) % len(weights)]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def _require_non_negative(weights: Sequence[float]) -> None:
    if not all(weight >= 0 for weight in weights):
        raise ValueError("weights must not be negative")


def symbol_quality_weight(text: Column) -> Column:
    """Return a cheap quality weight: 1 with no symbols, 0.5 when 2% of characters are symbols."""
    return 1 / (
        1 + 50 * (F.regexp_count(text, F.lit(SYMBOL_PATTERN)) / (F.length(text) + 1))
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_share`` times the corpus word count, allocated to sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight. Documents are never split, so a source misses its target by at most
    half a document. ``quality`` defaults to ``symbol_quality_weight``; a document with null or
    non-positive quality is sampled last within its source.

    Returns one row per input row, including duplicates: ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` (``size`` times ``copies``), ``copies``, ``source`` and ``doc_key``. Null
    is treated as a regular source. A text that is null or has no words has size 0 and is never
    selected.
    """
    quality = symbol_quality_weight(text_or_empty()) if quality is None else quality
    doc_key = document_key("source")
    sampling_key = -F.log(deterministic_uniform(F.lit(seed), doc_key)) / F.when(
        quality > 0, quality
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = checkpoint_rows(
        docs.select(
            doc_key,
            F.struct("source").alias("pool"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            F.coalesce(sampling_key, F.lit(float("inf"))).alias("draw"),
        )
    )
    sources = aggregate_groups(
        doc_sizes, ["pool"], "doc_key", source_size=F.sum("size")
    )
    weighted = weighting(sources.withColumn("source", F.col("pool.source")))
    targets = materialize_as_parquet(_with_targets(weighted, budget_share, max_epochs))

    cumulative = (
        range_partition(doc_sizes, ["pool"], ["draw", "doc_key"])
        .scan(so_far=running_sum("size"))
        .rows
    )
    size, target = F.col("size"), F.col("target")
    epochs = F.floor(F.try_divide(target, "source_size"))
    is_sampled = F.col("so_far") - size / 2 <= target - epochs * F.col("source_size")
    copies = F.when(size > 0, epochs + is_sampled.cast("int")).otherwise(0)
    return join_group_aggregates(cumulative, targets, ["pool"], "doc_key").select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        (size * copies).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
        "doc_key",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` as specified by ``plan_mix``, with columns unchanged."""
    replicated_keys = plan.select(
        F.explode(F.array_repeat("doc_key", F.col("copies"))).alias("doc_key")
    )
    return fetch_documents(docs, replicated_keys, "source")


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: the source's weight times a shared scale factor, limited to its epoch cap.

    This is water-filling: as the scale grows, sources hit their caps in order of cap / weight. For
    each source, assuming that all earlier sources are capped gives a lower bound on the scale. The
    largest of these bounds is the scale that uses up the budget.
    """
    weight = F.col("weight")
    cap = (max_epochs * F.col("source_size")).cast("double")
    sources = checkpoint_rows(sources)
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative = range_partition(
        sources.where(weight > 0), [], [cap / weight, "pool"]
    ).scan(ceilings=running_sum(cap), weights=running_sum(weight))
    remaining_words = budget_share * (total_words or 0) - (F.col("ceilings") - cap)
    remaining_weight = (total_weight or 0) - (F.col("weights") - weight)
    (scale,) = cumulative.rows.agg(
        F.max(F.try_divide(remaining_words, remaining_weight))
    ).first()
    return sources.withColumn("target", F.least(cap, weight * (scale or 0.0)))
