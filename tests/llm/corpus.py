"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.sql_text import get_job_sql

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    blocks bucket chunk chunks content copies count decoded digest doc_key draw filled hash hashes
    host kept label level lines message node parts pool position rank recipe removed root row score
    shard size so_far target taken token_ids weight windows words _salt _slice
""".split()

SYLLABLES = "ba ke li mo nu ra se ti vo wu".split()


def generate_prose(
    seed: int, num_words: int = 120, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = Random(seed)
    separators = rng.choices(
        [" ", ", ", ". ", ".\n"], [24, 2, 2, 1], k=num_words - 1
    ) + ["."]
    parts, is_sentence_start = [], True
    for separator in separators:
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts)


def generate_low_quality_text(seed: int, num_words: int = 120) -> str:
    """Generate text that is all caps, symbol-heavy or one repeated word, depending on the seed."""
    words = generate_prose(seed, num_words).split()
    variants = [
        [f"{w.upper()}?!" for w in words],
        [f"~~{w}~~" for w in words],
        words[:1] * num_words,
    ]
    return " ".join(variants[seed % 3])


LONG_TEXT = generate_prose(0, 60_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE two Three",
    "no\xa0break\u2003or\x85split\x1c É İ ß",
    "😀 李 e\u0301 é \x00 <|endoftext|> <b>#*$%&|",
    "again\n" * 9,
    "a b\r\n\r\na b\n\n a b\na b",
    "x" * 20_000,
    LONG_TEXT,
    LONG_TEXT + "!",
]


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and long texts, ties and duplicate texts and rows."""
    edge_cases = [
        (n, text, "aa", f"s{n % 3}") for n, text in enumerate(EDGE_CASE_TEXTS, -2)
    ]
    regular = [
        (n, generate_prose(n % 7), ["bb", None][n % 2], ["", None][n % 3 > 0])
        for n in range(20, 34)
    ]
    return [
        *edge_cases,
        *regular,
        *regular[:2],
        edge_cases[0],
        (None, generate_prose(1), "aa", "s0"),
    ]


def to_arrow_table(documents: Iterable[tuple]) -> pa.Table:
    """Convert ``(doc_id, text[, lang[, source]])`` tuples to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in documents], DOCUMENT_SCHEMA
    )


def to_dataframe(spark: SparkSession, documents: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with the conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(to_arrow_table(documents)).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(
    corpus_dir: Path, documents: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    table = to_arrow_table(documents)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    pq.write_table(table, corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def assert_matches_sql(spark: SparkSession, job, corpus_dir: str) -> None:
    """Assert that the job's schema and rows match the reference SQL query of the same name."""
    result = job(spark, corpus_dir).toArrow()
    with duckdb.connect() as conn:
        columns = ", ".join(DOCUMENT_SCHEMA.names)
        conn.sql(
            f"CREATE VIEW documents AS SELECT {columns} FROM '{corpus_dir}/documents.parquet'"
        )
        expected = pa.table(conn.sql(get_job_sql(job.__name__)))
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    actual_rows = _count_rows(result)
    expected_rows = _count_rows(expected)
    assert (
        actual_rows == expected_rows
    ), f"{list(actual_rows - expected_rows)[:2]} for {list(expected_rows - actual_rows)[:2]}"[
        :2000
    ]


def _count_rows(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
