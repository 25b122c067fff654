"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk is replaced by a collision-checked
hash. The ordered chunk identifiers form the text's *recipe*, and two texts are equal if and only
if their recipes are. Full documents are not shuffled for the comparison. Each task shuffles its
distinct chunks once to detect hash collisions; after that only recipes are shuffled, at eight
bytes per chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import document_key, fetch_documents, text_or_empty
from kickstand.operators.groups import aggregate_groups, join_group_aggregates
from kickstand.session import checkpoint_rows, materialize_as_parquet

MIN_CHUNK_LENGTH = 256
MAX_CHUNK_LENGTH = 4096


def split_into_chunks(
    text: Column, min_length: int = MIN_CHUNK_LENGTH, max_length: int = MAX_CHUNK_LENGTH
) -> Column:
    """Split a text into content-defined chunks that concatenate back to the original.

    A chunk ends at the first newline after ``min_length`` characters. If there is none within
    ``max_length``, it ends at the next sentence terminator, or failing that at ``max_length``.
    Because boundaries depend on content, they resynchronize after an edit and later chunks still
    match.
    """
    max_scan = max_length - min_length - 1
    boundaries = [
        f"[^{delimiters}]{{0,{max_scan}}}+[{delimiters}]"
        for delimiters in (r"\n", ".!?。")
    ]
    end_pattern = "|".join([*boundaries, f".{{0,{max_scan + 1}}}+"])
    return F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{min_length}}}+(?:{end_pattern})"), 0
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Return ``doc_key``, ``text_sha256`` and ``recipe`` for every row.

    Chunks are identified by hash, after comparing their contents to detect collisions across the
    corpus. The rare chunks that collide are stored verbatim in the recipe, so equal recipes imply
    equal texts for any ``chunk_hash``.
    """
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    chunked_docs = docs.select(
        document_key(), digest, split_into_chunks(text_or_empty()).alias("chunks")
    )
    chunks = chunked_docs.select(
        "doc_key", F.posexplode_outer("chunks").alias("position", "chunk")
    )
    chunks = chunks.withColumn("hash", chunk_hash(F.col("chunk")))
    chunks_per_hash = chunks.select("hash", "chunk").distinct().groupBy("hash").count()
    colliding_hashes = materialize_as_parquet(
        chunks_per_hash.where("count > 1").select("hash")
    )
    colliding_chunks = materialize_as_parquet(
        chunks.join(colliding_hashes, "hash")
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "chunk"))).alias(
                "spelled_out"
            )
        )
    )

    return (
        chunked_docs.withColumn(
            "hashes", F.transform("chunks", lambda chunk: chunk_hash(chunk))
        )
        .join(colliding_chunks, "doc_key", "left")
        .select(
            "doc_key", "text_sha256", F.struct("hashes", "spelled_out").alias("recipe")
        )
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``doc_key``. Null and empty texts are treated as equal. Rows with the same
    id and text all count toward ``group_size`` and get the same ``kept`` flag. A document with a
    null id is kept only if every id in its group is null.
    """
    recipes = checkpoint_rows(build_chunk_recipes(docs, chunk_hash))
    doc_id = F.col("doc_key.doc_id")
    groups = aggregate_groups(
        recipes, ["recipe"], "doc_key", keep_id=F.max(doc_id), group_size=F.count("*")
    )
    return join_group_aggregates(recipes, groups, ["recipe"], "doc_key").select(
        doc_id,
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "doc_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per distinct text, with all columns unchanged."""
    return fetch_documents(
        docs, find_exact_duplicates(docs).where("kept").select("doc_key").distinct()
    )
