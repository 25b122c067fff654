"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share,
normalized so that a text's similarity with itself is 1 (Ionescu, Popescu and Cahill, "Can
characters reveal your native language?", 2014). With the Nyström approximation, each language's
one-vs-rest decision function is a weighted sum of kernel values against a few landmark texts.

The kernel is a dot product of binary presence vectors, so ``(texts @ landmarks.T) @ coefficients``
equals ``texts @ (landmarks.T @ coefficients)``. The right-hand product is precomputed, so scoring a
block of texts takes one matrix multiplication and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.batches import (
    SparseVector,
    broadcast_function,
    iter_dense_blocks,
    map_texts,
)
from kickstand.llm.documents import document_key, deterministic_uniform, text_or_empty
from kickstand.llm.training import sum_over_partitions, materialize_training_set

UNDETERMINED_LANGUAGE = "und"

# N-grams are hashed into NUM_FEATURES buckets, so the model has one float per bucket and language.
HASH_BITS = 17
NUM_FEATURES = 1 << HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier. ``weights`` has a row per hashed feature and a column per language."""

    languages: list[str]
    weights: np.ndarray
    longest_ngram: int

    def margins(self, texts: list[str]) -> np.ndarray:
        """Return per-language regression outputs: near 1 for a text's language, otherwise near 0."""
        blocks = _iter_feature_blocks(texts, self.longest_ngram)
        return np.vstack([block @ self.weights[indices] for block, indices in blocks])

    def predict(self, texts: list[str]) -> pa.StructArray:
        margins = self.margins(texts).astype(np.float64)
        clipped_margins = margins.clip(min=1e-9)
        lang_pred = pa.array(self.languages).take(margins.argmax(axis=1))
        score = pa.array(clipped_margins.max(axis=1) / clipped_margins.sum(axis=1))
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])


def fit_language_model(
    labelled_docs: DataFrame,
    max_training_rows: int = 4000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.05,
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    ``max_training_rows`` and ``landmarks`` are split evenly across languages so that rare ones are
    represented. The number of languages therefore cannot exceed either value. Rows are sampled by
    hash, and texts are not truncated.
    """
    valid_docs = labelled_docs.where(F.col("lang").isNotNull() & _has_letter())
    max_languages = min(landmarks, max_training_rows)
    lang_counts = dict(valid_docs.groupBy("lang").count().take(max_languages + 1))
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages need more landmarks and training rows."
        )
    languages = sorted(lang_counts)
    if not languages:
        return LanguageModel([], np.zeros((NUM_FEATURES, 0), np.float32), longest_ngram)

    sample = materialize_training_set(
        _stratified_sample(
            valid_docs, lang_counts, max_training_rows // len(lang_counts)
        )
    )
    landmark_docs = sample.where(F.col("rank") <= landmarks // len(lang_counts))
    kernel = _LandmarkKernel(_collect_landmark_features(landmark_docs, longest_ngram))

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        kernel_matrix = kernel.of(
            _iter_feature_blocks(batch["text"].to_pylist(), longest_ngram)
        )
        targets = np.array(batch["lang"].to_pylist())[:, None] == np.array(languages)
        return kernel_matrix.T @ np.hstack([kernel_matrix, targets])

    gram, moments = np.hsplit(
        sum_over_partitions(sample, compute_normal_equations), [-len(languages)]
    )
    penalty = ridge * kernel.of(iter_dense_blocks(kernel.landmarks, NUM_FEATURES))
    # Use least squares, because duplicate landmarks make the system singular.
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-10)[0]

    weights = np.zeros((NUM_FEATURES, len(languages)), np.float32)
    for (indices, scale), row in zip(kernel.landmarks, coefficients):
        weights[indices] += scale * row
    return LanguageModel(languages, weights, longest_ngram)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, including duplicates, using only ``text``.

    The score is the predicted language's share of the sum of positive regression outputs. Ties are
    broken alphabetically. Texts that are null or have no letters get ``und`` with score 0, as do
    all texts if the model had no training data.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if model.languages:
        predict = broadcast_function(docs.sparkSession, model.predict)
        model_output = map_texts(
            predict, text_or_empty(), "lang_pred string, score double"
        )
        prediction = F.when(_has_letter(), model_output).otherwise(prediction)
    return docs.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def hash_ngrams(text: str, longest_ngram: int) -> np.ndarray:
    """Return the feature indices of the character n-grams in the lowercased, space-padded text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    present = np.zeros(NUM_FEATURES, bool)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(min(longest_ngram, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        present[hashes >> (32 - HASH_BITS)] = True
        hashes ^= hashes >> 15
    return np.flatnonzero(present)


class _LandmarkKernel:
    """Evaluates the kernel against the landmarks, stored as one bit per feature and landmark."""

    def __init__(self, landmark_features: list[np.ndarray]):
        self.landmarks = [
            _normalized_binary_vector(indices) for indices in landmark_features
        ]
        self._scales = np.array([scale for _, scale in self.landmarks], np.float64)
        self._bits = np.zeros(
            (NUM_FEATURES, (len(landmark_features) + 7) // 8), np.uint8
        )
        for i, indices in enumerate(landmark_features):
            self._bits[indices, i // 8] |= 0x80 >> i % 8

    def of(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the text-by-landmark kernel matrix for blocks from ``iter_dense_blocks``."""
        dot_products = [
            block @ np.unpackbits(self._bits[indices], axis=1, count=len(self._scales))
            for block, indices in blocks
        ]
        return np.vstack(dot_products) * self._scales


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _stratified_sample(
    docs: DataFrame, lang_counts: dict[str, int], rows_per_lang: int
) -> DataFrame:
    """Return ``lang``, ``text`` and ``rank`` for at most ``rows_per_lang`` rows of each language.

    Rows are downsampled to slightly more than that limit before any text is shuffled.
    """
    fractions = [
        F.lit(x)
        for lang, n in lang_counts.items()
        for x in (lang, (1.2 * rows_per_lang + 30) / n)
    ]
    lang_window = Window.partitionBy("lang").orderBy("draw")
    return (
        docs.select("lang", "text", deterministic_uniform(document_key()).alias("draw"))
        .where(F.col("draw") < F.create_map(*fractions)[F.col("lang")])
        .select("lang", "text", F.row_number().over(lang_window).alias("rank"))
        .where(F.col("rank") <= rows_per_lang)
    )


def _collect_landmark_features(
    landmark_docs: DataFrame, longest_ngram: int
) -> list[np.ndarray]:
    def hash_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [hash_ngrams(text, longest_ngram) for text in texts], pa.list_(pa.int32())
        )

    indices = map_texts(hash_batch, F.col("text"), "array<int>").alias("slots")
    table = landmark_docs.select("lang", "rank", indices).toArrow()
    sorted_table = table.sort_by([("lang", "ascending"), ("rank", "ascending")])
    return [row.values.to_numpy() for row in sorted_table["slots"]]


def _normalized_binary_vector(indices: np.ndarray) -> SparseVector:
    return indices, np.float32(len(indices) ** -0.5)


def _iter_feature_blocks(
    texts: list[str], longest_ngram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return iter_dense_blocks(
        (_normalized_binary_vector(hash_ngrams(text, longest_ngram)) for text in texts),
        NUM_FEATURES,
    )
