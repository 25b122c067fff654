"""Score document quality with a k-nearest-neighbours classifier.

The features are words, word shapes (``Xxxx,`` or ``XX!!``) and repetition counts, hashed into a
fixed-size vector. Latent semantic analysis of the labelled documents reduces them to a few
dimensions. The labelled vectors are broadcast, and each block of documents is compared with all of
them by exact cosine similarity. The score is a similarity-weighted vote of the nearest neighbours.
Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.batches import (
    SparseVector,
    broadcast_function,
    iter_dense_blocks,
    map_texts,
)
from kickstand.llm.documents import WORD_PATTERN, text_or_empty
from kickstand.llm.training import sum_over_partitions, materialize_training_set

QUALITY_THRESHOLD = 0.3
POWER_ITERATIONS = 3
COSINES_PER_BLOCK = 1 << 20

NUM_WORD_FEATURES = 12288
NUM_SHAPE_FEATURES = 4096
# The two extra features count consecutive duplicate words and repeated bigrams.
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES + 2

# A non-ASCII character counts as one lowercase letter: its UTF-8 lead byte is mapped to "x" and its
# continuation bytes are dropped.
_FIRST_BYTES = bytes(range(0xC0, 0x100))
_LATER_BYTES = bytes(range(0x80, 0xC0))
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + _FIRST_BYTES,
    b"X" * 26 + b"0" * 10 + b"x" * (26 + len(_FIRST_BYTES)),
)

# Smoothing weight of the base rate in the vote. It only matters when no neighbour is similar.
_BASE_RATE_WEIGHT = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """``basis`` projects features to latent dimensions; ``examples`` are labelled unit vectors."""

    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: list[str]) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        block_size = max(COSINES_PER_BLOCK // len(self.labels), 1)
        blocks = np.split(
            embed_texts(texts, self.basis), range(block_size, len(texts), block_size)
        )
        return pa.array(np.concatenate([self._vote(block) for block in blocks]))

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        min_similarity = np.partition(similarities, kth, axis=1)[:, kth, None]
        rows, neighbour_indices = np.nonzero(
            (similarities >= min_similarity) & (similarities > 0)
        )
        weights = similarities[rows, neighbour_indices]
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(vectors)
        )
        total_weight = np.bincount(rows, weights, len(vectors))
        return (positive_weight + _BASE_RATE_WEIGHT * self.labels.mean()) / (
            total_weight + _BASE_RATE_WEIGHT
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by id hash, so the model holds at most
    ``(max_examples + NUM_FEATURES) * dimensions`` floats. Labels with a null or unknown id or any
    other quality value are ignored, as are texts with no words. For duplicate ids, the labels are
    averaged and the lexicographically greatest text is used.
    """
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample = materialize_training_set(
        docs.select("doc_id", "text")
        .where(F.col("text").rlike(WORD_PATTERN))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    if sample.isEmpty():
        empty_matrix = np.zeros((0, dimensions), np.float32)
        return QualityModel(empty_matrix, empty_matrix, np.zeros(0), neighbours)

    basis = _fit_latent_basis(sample, dimensions)
    embed = broadcast_function(
        docs.sparkSession, lambda texts: pa.array(list(embed_texts(texts, basis)))
    )
    vector = map_texts(embed, F.col("text"), "array<float>").alias("vector")
    table = sample.select("doc_id", "label", vector).toArrow().sort_by("doc_id")
    examples = np.stack(table["vector"].to_numpy())
    return QualityModel(basis, examples, table["label"].to_numpy(), neighbours)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) to every row.

    The score depends only on ``text``, so duplicate rows get the same score. Examples tied with the
    k-th nearest neighbour are included in the vote. A text that is null or has no words has no
    neighbours and gets the base rate (the mean label). If the training set was empty, every score
    is 0.5.
    """
    scored = docs.withColumn("score", _score_column(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts to be high quality, with columns unchanged."""
    return docs.where(_score_column(docs, model) >= threshold)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return map_texts(
        broadcast_function(docs.sparkSession, model.scores), text_or_empty(), "double"
    )


def term_vector(text: str) -> SparseVector:
    """Return the square roots of a text's term frequencies as a sparse unit vector."""
    encoded = text.encode()
    words = np.fromiter(map(crc32, encoded.lower().split()), np.int64)
    shapes = np.fromiter(
        map(crc32, encoded.translate(_CHAR_SHAPE_TABLE, _LATER_BYTES).split()), np.int64
    )
    bigrams = np.sort(words[:-1] << 32 | words[1:])
    counts = np.bincount(
        np.concatenate(
            [words % NUM_WORD_FEATURES, NUM_WORD_FEATURES + shapes % NUM_SHAPE_FEATURES]
        ),
        minlength=NUM_FEATURES,
    )
    counts[-2:] = [
        np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in (words, bigrams)
    ]
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts[indices].sum())


def embed_texts(texts: list[str], basis: np.ndarray) -> np.ndarray:
    """Project each text onto ``basis`` and L2-normalise it. Texts with no terms map to zero."""
    blocks = iter_dense_blocks(map(term_vector, texts), NUM_FEATURES)
    vectors = np.vstack([block @ basis[indices] for block, indices in blocks])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-12)


def _fit_latent_basis(sample: DataFrame, dimensions: int) -> np.ndarray:
    """Fit a basis for the top right singular vectors of the term matrix by subspace iteration.

    See Halko, Martinsson and Tropp, "Finding structure with randomness", 2011.
    """
    basis = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, dimensions), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(
            sum_over_partitions(sample, partial(_gram_product, basis))
        ).Q
    return basis


def _gram_product(basis: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    product = np.zeros_like(basis)
    for block, indices in iter_dense_blocks(
        map(term_vector, batch["text"].to_pylist()), NUM_FEATURES
    ):
        product[indices] += block.T @ (block @ basis[indices])
    return product
