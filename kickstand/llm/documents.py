"""Shared definitions of document text, word boundaries and document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key(*extra_columns: str) -> Column:
    """Build ``doc_key``, a non-null key that distinguishes rows with a null or duplicate id.

    The key sorts by ``doc_id`` first. Rows share a key if their id, text and ``extra_columns``
    are equal.
    """
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_columns).alias("content")
    ).alias("doc_key")


def fetch_documents(
    docs: DataFrame, selected_keys: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``selected_keys``.

    ``selected_keys`` must contain ``document_key(*extra_columns)``. Operators select documents by
    key alone, so the text is shuffled only once, here.
    """
    keyed_docs = docs.select(document_key(*extra_columns), F.struct("*").alias("row"))
    unique_docs = keyed_docs.dropDuplicates(["doc_key"])
    return unique_docs.join(selected_keys.select("doc_key"), "doc_key").select("row.*")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52
