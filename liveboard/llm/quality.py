"""Classify document quality by weighted k-nearest neighbours in a latent semantic space.

Each text is a bag of hashed terms from four feature groups: words, word shapes, the distance to the
previous occurrence of each bigram, and text length. The space comes from a truncated singular value
decomposition (SVD) of the labelled texts' TF-IDF matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.llm.documents import map_texts, apply_text_kernel, deduplicate_by_doc_id
from liveboard.llm.words import Words, counts_to_offsets, mix64, rolling_hashes

# Number of hash buckets for words, shapes, repeat distances and lengths.
_FEATURE_BUCKETS = (512, 256, 32, 32)
# Number of documents compared with all training examples at a time.
_BLOCK_ROWS = 256
# Votes are weighted by cosine similarity to this power, so a few close examples outweigh many
# distant ones.
_VOTE_SHARPNESS = 32


def _character_class(byte: int) -> int:
    """Map ASCII alphanumerics to A, a or 0, and non-ASCII bytes to 128. Other bytes are unchanged."""
    character = chr(byte)
    if byte > 127 or not character.isalnum():
        return min(byte, 128)
    return ord("A" if character.isupper() else "a" if character.islower() else "0")


_CHARACTER_CLASSES = np.array(
    [_character_class(byte) for byte in range(256)], np.uint64
)


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _compute_repeat_distances(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return the distance from each word's bigram to its previous occurrence in the text, or 0."""
    prev_hashes = np.where(np.diff(text_idx, prepend=-1) == 0, np.roll(hashes, 1), 0)
    bigrams = rolling_hashes(np.column_stack((prev_hashes, hashes)).ravel(), 2)[::2]
    # One sort on a packed (text, bigram, position) key puts each repeat after its last occurrence.
    position_bits = len(hashes).bit_length()
    keys = mix64(bigrams + text_idx.astype(np.uint64)) << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    keys.sort()
    positions = (keys & (1 << position_bits) - 1).astype(np.intp)
    repeat_idx = np.flatnonzero(keys[1:] >> position_bits == keys[:-1] >> position_bits)
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[repeat_idx + 1]] = (
        positions[repeat_idx + 1] - positions[repeat_idx]
    )
    return distances


def count_terms(texts: Sequence[bytes]) -> np.ndarray:
    """Return a term count matrix, with one row per text and one column per hash bucket."""
    words = Words(texts)
    hashes = words.hashes()
    data = np.frombuffer(words.data, np.uint8)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    length_buckets = _log2_bucket(words.stops - words.starts).astype(np.uint64)
    first_class = _CHARACTER_CLASSES[data[words.starts]]
    last_class = _CHARACTER_CLASSES[data[words.stops - 1]]
    shapes = mix64(first_class | last_class << 8 | length_buckets << 16)
    feature_groups = (
        hashes.view(np.int64),
        shapes.view(np.int64),
        _log2_bucket(_compute_repeat_distances(hashes, text_idx)),
        _log2_bucket(words.counts)[text_idx],
    )
    counts = [
        np.bincount(
            text_idx * num_buckets + (terms & num_buckets - 1),
            minlength=len(texts) * num_buckets,
        )
        for terms, num_buckets in zip(feature_groups, _FEATURE_BUCKETS, strict=True)
    ]
    return np.hstack(
        [group_counts.reshape(len(texts), -1) for group_counts in counts],
        dtype=np.float32,
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return np.divide(vectors, norms, out=vectors, where=norms > 0)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply sublinear TF-IDF in place, normalizing each feature group so all have equal weight."""
    weights = np.sqrt(counts, out=counts)
    weights *= idf
    for start, stop in pairwise(counts_to_offsets(_FEATURE_BUCKETS)):
        _normalize_rows(weights[:, start:stop])
    return weights


@dataclass(frozen=True)
class QualityModel:
    """The projection (``idf``, ``axes``) and the training examples' unit ``vectors`` and ``labels``."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: Sequence[bytes]) -> np.ndarray:
        return _normalize_rows(_apply_tf_idf(count_terms(texts), self.idf) @ self.axes)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
        scores = np.full(len(vectors), 0.5)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _BLOCK_ROWS):
            block_scores = scores[start : start + _BLOCK_ROWS]
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            row_idx, example_idx = np.nonzero(
                (similarities >= kth_similarity) & (similarities > 0)
            )
            weights = (
                similarities[row_idx, example_idx].astype(float) ** _VOTE_SHARPNESS
            )
            total_weight = np.bincount(row_idx, weights, len(block_scores))
            positive_weight = np.bincount(
                row_idx, weights * self.labels[example_idx], len(block_scores)
            )
            np.divide(
                positive_weight, total_weight, out=block_scores, where=total_weight > 0
            )
        return scores


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit the classifier on ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. This bounds
    the data collected to the driver (3 KB per example) and broadcast (0.2 KB per example). Null
    labels and labels of unknown documents are ignored. Multiple labels for a document are averaged.
    """
    docs = deduplicate_by_doc_id(docs).select("doc_id", "text")
    sample = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def extract_features(
        texts: list[bytes], doc_ids: np.ndarray, label_values: np.ndarray
    ) -> Sequence:
        return doc_ids, label_values, [row.tobytes() for row in count_terms(texts)]

    labelled_docs = docs.join(F.broadcast(sample), "doc_id")
    schema = "doc_id long, label double, counts binary"
    examples = sorted(
        map_texts(labelled_docs, extract_features, schema, ["label"]).collect()
    )
    counts = np.frombuffer(bytearray().join(row.counts for row in examples), np.float32)
    counts = counts.reshape(len(examples), sum(_FEATURE_BUCKETS))
    idf = (
        np.log(
            (1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)), dtype=np.float32
        )
        + 1
    )
    tf_idf = _apply_tf_idf(counts, idf)
    # The right singular vectors are the eigenvectors of the much smaller Gram matrix.
    axes = np.linalg.eigh(tf_idf.T @ tf_idf).eigenvectors[:, -dimensions:].copy()
    label_values = np.array([row.label for row in examples], np.float32)
    return QualityModel(
        idf, axes, _normalize_rows(tf_idf @ axes), label_values, neighbours
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return a column that scores each row's full text from 0 to 1, without a shuffle.

    All examples tied with the k-th neighbour are included. A null or blank text scores 0. A text
    with no similar examples, for instance when the training set is empty, scores 0.5.
    """
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    def score_batch(texts: list[bytes]) -> pa.Array:
        local_model = QualityModel(**model_broadcast.value)
        has_words = [bool(text.strip()) for text in texts]
        return pa.array(local_model.vote(local_model.embed(texts)) * has_words)

    return apply_text_kernel(text, score_batch, "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Rows are scored independently."""
    return docs.filter(quality_score(docs.sparkSession, model) >= min_score)
