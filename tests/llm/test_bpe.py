from __future__ import annotations

import os
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kickstand.llm import bpe, jobs
from tests.comparing import rows
from tests.llm.corpus import to_dataframe, edge_case_documents, write_corpus


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def vocabulary(path) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(path)


def encode_with_reference(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("table", ["sample", "odd", "empty"])
def test_digests_match_reference_tokenizer(
    spark, tmp_path, sample_documents, library, table
):
    sample_rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    documents = {"sample": sample_rows, "odd": edge_case_documents(), "empty": []}[
        table
    ]
    expected = [
        (
            row[0],
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(),
        )
        for row, ids in zip(
            documents,
            encode_with_reference(library, [row[1] or "" for row in documents]),
        )
    ]
    result_df = jobs.token_digests(spark, write_corpus(tmp_path, documents))
    assert Counter(rows(result_df)) == Counter(expected)


TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "-",
    ".",
    "é",
    "李",
    "<|endoftext|>",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(texts)
    assert encoded.to_pylist() == encode_with_reference(library, texts)
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_pretokenize_matches_reference_for_first_two_unicode_planes(library):
    for code_point in [*range(0xD800), *range(0xE000, 0x20000)]:
        text = "a{0}1{0}!{0} {0}".format(chr(code_point))
        pretokens = library.pre_tokenizer.pre_tokenize_str(text)
        assert bpe.pretokenize(text) == [
            text[start:end] for _, (start, end) in pretokens
        ], hex(code_point)


def test_index_size_does_not_affect_tokens(spark, vocabulary):
    docs = to_dataframe(spark, edge_case_documents())
    large_index_df, small_index_df = (
        bpe.encode(docs, vocabulary, size) for size in (1 << 30, 1000)
    )
    decoded = rows(
        bpe.decode(small_index_df, vocabulary), "text", "token_ids", "decoded"
    )
    assert {text: ids for text, ids, _ in decoded} == dict(
        rows(large_index_df, "text", "token_ids")
    )
    assert all(decoded_text == (text or "") for text, _, decoded_text in decoded)


def test_decode_tolerates_invalid_token_sequences(vocabulary, library):
    (emoji_ids,) = encode_with_reference(library, ["😀"])
    sequences = pa.array(
        [None, [], [64, None, -1, 10**6, 65], emoji_ids[:1]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(sequences).to_pylist() == [
        "",
        "",
        "ab",
        library.decode(emoji_ids[:1]),
    ]


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(path.with_name("word_bpe_49k.json"))
