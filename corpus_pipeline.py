"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the output of the previous stage, and the input table directory.
All stages but the last return complete input rows, so extra columns pass through regardless of
name, and empty input produces empty output. Null text is treated as an empty string.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from kickstand.llm import jobs
from kickstand.llm.exact_dedup import drop_exact_duplicates
from kickstand.llm.mixing import plan_mix, apply_mix_plan
from kickstand.llm.quality_classifier import drop_low_quality
from kickstand.llm.simhash import drop_near_duplicates
from kickstand.session import materialize_as_parquet
from kickstand.sources.files import scratch_copy


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Duplicate rows are kept or dropped together. Empty text is scored as the fraction of positive
    labels. If there are no labels, nothing is dropped.
    """
    return drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including empty text, keeping the largest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target word share.

    A row appears up to three times and keeps its original id. Texts with no words are dropped.
    """
    return apply_mix_plan(docs, plan_mix(docs, jobs.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, with digests of the token ids and decoded text."""
    return jobs.tokenize(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    losing an executor never recomputes an earlier stage. Only the final output is retained.
    """
    *intermediate_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in intermediate_stages:
            docs = stack.enter_context(scratch_copy(spark, stage(spark, docs, sf_dir)))
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))
