"""Deduplicate passages across the corpus using sliding windows of lines.

Only hashes and line numbers are shuffled to find duplicates. The texts are shuffled once, to join
them with the line numbers to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import WHITE_SPACE, document_key, text_or_empty
from kickstand.operators.groups import aggregate_groups, join_group_aggregates
from kickstand.session import materialize_as_parquet

DIGEST_BYTES = 16


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each window of ``window_lines`` consecutive lines.

    Occurrences are ordered by ``doc_id`` (nulls first) and then by position, so duplicates within
    a document are removed too. Lines are trimmed before comparison. Blank lines don't count
    towards a window, but are removed if they fall inside a duplicate window.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` before removal,
    ``n_removed``, and ``removed_spans``, the merged ranges of removed line numbers (zero-based,
    inclusive). Null text becomes empty, and text shorter than one window is unchanged. Rows with
    the same id and text count as one occurrence and get the same result.
    """
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    removals = _find_duplicate_lines(
        materialize_as_parquet(_hash_line_windows(_with_lines(texts), window_lines))
    )

    removed = F.coalesce("removed", F.array().cast("array<int>"))
    remaining = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removed)
    text = F.concat_ws(
        "\n", F.transform(remaining, lambda line_number: F.col("lines")[line_number])
    )
    # Removals grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting
    # the texts.
    return _with_lines(
        texts.join(removals.hint("shuffle_hash"), "doc_key", "left")
    ).select(
        "doc_key.doc_id",
        text.alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(removed).cast("bigint").alias("n_removed"),
        _merge_into_ranges(removed).alias("removed_spans"),
    )


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", F.split("text", "\n"))


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the hash (``digest``) and location (``place``) of every window of non-blank lines."""
    lines = F.col("filled")

    def with_line_number(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(WHITE_SPACE)).alias("content"),
        )

    def hash_window(last_line: Column, start: Column) -> Column:
        content = F.concat_ws(
            "\n", *[lines[start + offset].content for offset in range(window_lines)]
        )
        digest = F.substring(F.unhex(F.sha2(content, 256)), 1, DIGEST_BYTES)
        location = F.struct(
            "doc_key",
            lines[start].number.alias("first"),
            last_line.number.alias("last"),
        )
        return F.struct(digest.alias("digest"), location.alias("place"))

    non_blank_lines = F.filter(
        F.transform("lines", with_line_number), lambda line: line.content != ""
    )
    windows = F.transform(F.slice(lines, window_lines, F.size(lines)), hash_window)
    return docs.withColumn("filled", non_blank_lines).select(F.inline(windows))


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Return the sorted line numbers to drop (``removed``) for each document with duplicates."""
    digest_stats = aggregate_groups(
        windows, ["digest"], "place", earliest=F.min("place"), n=F.count("*")
    )
    duplicate_windows = join_group_aggregates(
        windows, digest_stats.where("n > 1"), ["digest"], "place"
    )
    return (
        duplicate_windows.where("place <> earliest")
        .select(
            "place.doc_key",
            F.explode(F.sequence("place.first", "place.last")).alias("line"),
        )
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )


def _merge_into_ranges(numbers: Column) -> Column:
    """Merge sorted integers into inclusive ranges. A range starts at n if n - 1 is absent."""
    starts = F.array_except(numbers, F.transform(numbers, lambda number: number + 1))
    ends = F.array_except(numbers, F.transform(numbers, lambda number: number - 1))
    return F.arrays_zip(starts.alias("first"), ends.alias("last"))
