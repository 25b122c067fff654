"""Jobs that run the operators with production settings on a folder of Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``
- ``labels``, for a subset of documents: ``doc_id``, ``quality`` (0 or 1)
- ``pages``: ``page_id``, ``url``, ``html``
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.llm import bpe
from kickstand.llm.exact_dedup import find_exact_duplicates
from kickstand.llm.host_rules import evaluate_documents
from kickstand.llm.html_extraction import extract_main_text, fit_block_tree
from kickstand.llm.labelled_pages import generate_labelled_pages
from kickstand.llm.language_id import fit_language_model, identify_languages
from kickstand.llm.line_dedup import remove_repeated_lines
from kickstand.llm.mixing import round_robin_weights, plan_mix
from kickstand.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from kickstand.llm.simhash import find_near_duplicates

SOURCE_WEIGHTS = round_robin_weights([1, 2, 3])
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact duplicate count and the canonical copy to retain."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("doc_key")


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return evaluate_documents(read_table(spark, folder, "documents"), host="source")


def token_digests(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokens = tokenize(read_table(spark, folder, "documents"), tokenizer_path)
    return tokens.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, folder, "documents")).drop("doc_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its character count."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    texts = extract_main_text(read_table(spark, folder, "pages"), tree)
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line spans that already occurred earlier in the corpus from each document."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    spans = F.transform(
        "removed_spans", lambda span: F.concat_ws("-", span.first, span.last)
    )
    return deduplicated.withColumn("removed_spans", F.concat_ws(",", spans))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding a fifth out of training to measure accuracy."""
    scored = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words to take from each document for a mix the same size as the corpus."""
    return plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).drop(
        "doc_key"
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table, excluding the held-out fifth."""
    labels = read_table(spark, folder, "labels").where(~_is_in_fold(0, of=5))
    return fit_quality_model(read_table(spark, folder, "documents"), labels)


def tokenize(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize each document with byte-level BPE.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``. Token
    ids are hashed as little-endian 32-bit integers. ``tokenizer_path`` points to a vocabulary file
    and defaults to ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory.
    """
    vocabulary = bpe.Vocabulary.load(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.encode_and_decode(docs, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by hashing ``doc_id``. A null id is in every fold, so always held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % of == fold, F.lit(True))
