"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Instead of merging word by word, each task concatenates the distinct words from a large block of
its partition into one array and indexes every adjacent symbol pair by merge rank. Merges are then
applied in ascending rank order, vectorized over all occurrences, and only the pairs adjacent to a
merge are reindexed. The vocabulary is broadcast, and no shuffle is needed.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections import defaultdict
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from kickstand.llm.batches import broadcast_function, map_blocks, map_texts
from kickstand.llm.documents import text_or_empty
from kickstand.schema import to_ddl

INDEX_BYTES = 4 << 20

# Standard byte-level pre-tokenization regex. Merges never cross the resulting word boundaries.
PRETOKENIZER_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# This byte never occurs in valid UTF-8, so it is safe to use as a word separator.
_SEPARATOR = b"\xff"
_GAP_ID = -1
_MERGED_ID = -2

_ROUND_TRIP_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens and merge rules loaded from a tokenizer file."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    special_ids: dict[str, int]
    merges: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a byte-level BPE file in ``tokenizers`` format; raise ValueError for other types."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )
        keys = _pair_key(merges[:, 0], merges[:, 1])
        return cls(
            token_bytes=pa.array(
                [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)]
            ),
            byte_ids=np.array([vocab[char] for char in char_to_byte], np.int32),
            special_ids=special_ids,
            merges=merges,
            pair_keys=np.sort(keys),
            pair_ranks=np.argsort(keys).astype(np.min_scalar_type(len(keys))),
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        specials = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, specials)) or '(?!)'})"
        )
        word_to_id = defaultdict(count(len(specials)).__next__, zip(specials, count()))
        word_ids, text_offsets = array("i"), [0]
        for text in texts:
            for part in special_pattern.split(text):
                words = [part] if part in self.special_ids else pretokenize(part)
                word_ids.extend(map(word_to_id.__getitem__, words))
            text_offsets.append(len(word_ids))

        word_tokens = _PairIndex(self, list(word_to_id)[len(specials) :]).merge_all()
        special_tokens = pa.array(
            [[self.special_ids[token]] for token in specials], word_tokens.type
        )
        tokens = pa.concat_arrays([special_tokens, word_tokens]).take(
            np.asarray(word_ids)
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.token_bytes)))
        _, offsets, data = self.token_bytes.take(valid_ids).fill_null(b"").buffers()
        token_offsets = np.append(0, np.cumsum(sequences.value_lengths().fill_null(0)))
        byte_offsets = np.frombuffer(offsets, np.int32, len(ids) + 1)[
            token_offsets
        ].tolist()
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in pairwise(byte_offsets)]
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Add ``token_ids`` to every row, including duplicates. Null or empty text has no tokens.

    Special tokens that appear in the text map to their own ids; none are inserted. Each pair index
    covers up to ``index_bytes`` of a partition's text, which bounds memory usage without affecting
    the result.
    """
    encoder = broadcast_function(docs.sparkSession, vocabulary.encode)
    return docs.withColumn(
        "token_ids", map_texts(encoder, text_or_empty(), "array<int>", index_bytes)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, preserving special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    decoder = broadcast_function(df.sparkSession, vocabulary.decode)
    return df.withColumn("decoded", map_blocks(decoder, "token_ids", "string"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian uint32, the format used in token files.
    """

    def round_trip(texts: list[str]) -> pa.StructArray:
        sequences = vocabulary.encode(texts)
        ids = sequences.values.to_numpy().astype("<u4")
        packed = [
            ids[a:b].tobytes() for a, b in pairwise(sequences.offsets.to_pylist())
        ]
        columns = [
            sequences,
            pa.array(packed, pa.binary()),
            vocabulary.decode(sequences),
        ]
        return pa.StructArray.from_arrays(columns, list(_ROUND_TRIP_TYPES))

    round_trip_fn = broadcast_function(docs.sparkSession, round_trip)
    result = map_texts(
        round_trip_fn, text_or_empty(), to_ddl(_ROUND_TRIP_TYPES), index_bytes
    )
    return docs.withColumns({name: result[name] for name in _ROUND_TRIP_TYPES})


def pretokenize(text: str) -> list[str]:
    """Split a text into words. BPE merges apply only within a word.

    Regex engines disagree on whether recently added Unicode characters are letters. The rare texts
    that contain one fall back to the slower reference pre-tokenizer from ``tokenizers``.
    """
    is_printable = text.replace("\n", "").isprintable()
    if is_printable or "Cn" not in map(unicodedata.category, set(text)):
        return PRETOKENIZER_PATTERN.findall(text)
    pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:end] for _, (start, end) in pieces]


class _PairIndex:
    """Doubly linked list of all words' symbols, with an index from merge rank to pair positions."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        joined = np.frombuffer(
            _SEPARATOR.join([b"", *map(str.encode, words), b""]), np.uint8
        )
        self._vocabulary = vocabulary
        self._symbols = np.where(
            joined == ord(_SEPARATOR), _GAP_ID, vocabulary.byte_ids[joined]
        )
        positions = np.arange(len(joined), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, list[np.ndarray]] = defaultdict(list)
        self._active_ranks: list[int] = []
        self._index(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply merges in ascending rank order and return each word's token ids."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        symbols = self._symbols[self._symbols != _MERGED_ID]
        gaps = np.flatnonzero(symbols == _GAP_ID)
        return pa.ListArray.from_arrays(
            gaps - np.arange(len(gaps)), symbols[symbols != _GAP_ID]
        )

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left, right, merged = self._vocabulary.merges[rank].tolist()
        positions = np.concatenate(self._occurrences.pop(rank))
        # Drop stale entries, where a lower-ranked merge has already consumed one of the symbols.
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _MERGED_ID
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        self._index(np.concatenate([prev_pos[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _index(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at ``positions`` by merge rank."""
        merge_keys = self._vocabulary.pair_keys
        keys = _pair_key(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        key_indices = merge_keys[:-1].searchsorted(keys)
        can_merge = merge_keys[key_indices] == keys
        ranks = self._vocabulary.pair_ranks[key_indices[can_merge]]
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        positions = positions[can_merge][order]
        ranks = ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences[rank].append(positions[start:end])


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each id pair into an int64 key. A gap makes the key negative, so it matches no merge."""
    return left.astype(np.int64) << 32 | right


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of the byte-level alphabet, in byte order.

    Visible bytes keep their own code point; the rest are assigned code points from U+0100 upward.
    """
    extra_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return {
        chr(byte if is_visible[byte] else next(extra_code_points)): byte
        for byte in range(256)
    }


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
