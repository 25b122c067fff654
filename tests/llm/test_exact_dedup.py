from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from kickstand.llm import jobs
from kickstand.llm.exact_dedup import (
    MAX_CHUNK_LENGTH,
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    to_dataframe,
    edge_case_documents,
    generate_prose,
    write_corpus,
)


def test_matches_sql_on_sample_data(spark, sample):
    assert_matches_sql(spark, jobs.exact_copies, sample)


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_matches_sql_on_edge_cases_and_empty_input(scattered, tmp_path, documents):
    assert_matches_sql(scattered, jobs.exact_copies, write_corpus(tmp_path, documents))


def test_keeps_max_doc_id_and_does_not_normalise_text(spark):
    texts = {
        1: "a",
        9: "a",
        None: "a",
        2: "A",
        3: "a ",
        4: None,
        5: "",
        6: "é",
        7: "e\u0301",
    }
    rows_by_id = {
        row.doc_id: row
        for row in find_exact_duplicates(to_dataframe(spark, texts.items())).collect()
    }
    keep_ids = {doc_id: row.keep_id for doc_id, row in rows_by_id.items()}
    assert keep_ids == {1: 9, 9: 9, None: 9, 2: 2, 3: 3, 4: 5, 5: 5, 6: 6, 7: 7}
    assert rows_by_id[4][2:5] == (2, False, sha256(b"").hexdigest())


def test_chunking_is_bounded_lossless_and_resynchronises_after_edit(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "An added opening. " + LONG_TEXT]
    chunks_by_text = dict(
        rows(
            to_dataframe(spark, enumerate(texts)).select(
                "text", split_into_chunks(F.col("text"))
            )
        )
    )
    assert all("".join(chunks) == text for text, chunks in chunks_by_text.items())
    assert (
        max(len(chunk) for chunks in chunks_by_text.values() for chunk in chunks)
        == MAX_CHUNK_LENGTH
    )
    assert (
        len(set(chunks_by_text[texts[-1]]) - set(chunks_by_text[LONG_TEXT]))
        < len(chunks_by_text[LONG_TEXT]) / 100
    )


def test_hash_collisions_do_not_cause_false_duplicates(scattered):
    first, second = "a" * 300 + "\n", "b" * 300 + "\n"
    texts = [
        first + second,
        second + first,
        first + first,
        first + second,
        "c",
        "d",
        generate_prose(1),
    ]
    result_df = find_exact_duplicates(
        to_dataframe(scattered, enumerate(texts)), chunk_hash=F.length
    )
    assert dict(rows(result_df, "doc_id", "keep_id")) == {
        0: 3,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
    }


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    documents = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (3, None),
        (0, ""),
    ]
    docs = to_dataframe(spark, documents)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(rows(deduped_df, "doc_id", "text", "row"), key=repr) == [
        (2, "a", "extra"),
        (2, "b", "extra"),
        (3, None, "extra"),
        (None, "c", "extra"),
    ]


def test_skewed_group_is_spread_across_all_partitions(scattered):
    docs = scattered.range(9000).selectExpr(
        "id AS doc_id", "string(id * sign(id % 3)) AS text"
    )
    hot_key_df = (
        find_exact_duplicates(docs)
        .withColumn("task", F.spark_partition_id())
        .where("keep_id = 8997")
    )
    partition_counts = rows(
        hot_key_df.groupBy("task", "group_size").count(), "group_size", "count"
    )
    assert len(partition_counts) == 4 and all(
        size == 3000 and count < 1500 for size, count in partition_counts
    )
