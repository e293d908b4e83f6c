"""Exact Jaccard self-join of documents on word n-grams, using rare-first prefix filtering.

When all sets are sorted in the same global order, two similar sets must share an element in their
prefixes. Sorting rare n-grams first keeps the number of candidate pairs low. Documents are joined
on prefix n-grams, pruned by length, positional and suffix filters, and verified once per pair (Xiao,
Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the
n-gram size forms a single n-gram. A null or blank text has no n-grams and never matches. Rows are
deduplicated with ``deduplicate_by_doc_id``, and columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveboard.llm.documents import (
    to_list_array,
    map_batches,
    map_texts,
    small_batches,
    iter_text_chunks,
    deduplicate_by_doc_id,
    to_utf8_bytes,
)
from liveboard.llm.linking import MEMBER_SCHEMA, BucketJoin, Similarity, compute_bitmaps
from liveboard.llm.lookups import broadcast_if_small, join_by_id, exclude_documents
from liveboard.llm.words import (
    Shingles,
    counts_to_offsets,
    concat_ranges,
    sorted_unique_by_group,
)
from liveboard.operators.joins import lookup_join
from liveboard.sources.scratch import Materializer, keeping, materialize

# Number of hash-indexed cells in each of the corpus-wide n-gram and word frequency sketches.
_SKETCH_SIZE = 1 << 20
_NUM_SLICES = 256
# Sort key layout, from high to low bits: n-gram frequency level, word frequency level, n-gram hash.
_LEVEL_SHIFT, _WORDS_SHIFT = 58, 51
# N-grams at or above this frequency level may occur in hundreds of documents or more.
_FREQUENT_LEVEL = 9


class SimilarPairs(NamedTuple):
    """Join result. Documents with identical n-gram sets form a class, keyed by its minimum ID."""

    # ``doc_id``, ``n_shingles`` and ``class_id`` of every document.
    classes: DataFrame
    # Similar class pairs (``a`` < ``b``), with their ``shared`` and ``total`` n-gram counts.
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Use ``find_similar_groups`` if groups are enough."""
    with small_batches(docs.sparkSession), keeping(docs.sparkSession) as persist:
        classes, prefix_join = _build_prefix_join(
            deduplicate_by_doc_id(docs), similarity, persist
        )
        return SimilarPairs(materialize(classes), materialize(prefix_join.links()))


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

    ``component_id`` is the minimum ID in the document's connected component of the similarity
    graph. ``class_id`` is the minimum ID among documents with an identical n-gram set.
    """
    return _compute_groups(deduplicate_by_doc_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum ID in each group, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, _compute_groups(docs, similarity).filter("doc_id != component_id")
    )


def _compute_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    with small_batches(docs.sparkSession), keeping(docs.sparkSession) as persist:
        classes, prefix_join = _build_prefix_join(docs, similarity, persist)
        grouped = lookup_join(
            classes, prefix_join.components().toDF("class_id", "found"), ["class_id"]
        )
        component_id = F.coalesce("found", "class_id").alias("component_id")
        return materialize(
            grouped.select("doc_id", "n_shingles", component_id, "class_id")
        )


def _build_prefix_join(
    docs: DataFrame, similarity: Similarity, persist: Materializer
) -> tuple[DataFrame, BucketJoin]:
    """Return each document's class and a prefix join over one representative per class."""
    levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(docs, similarity.shingle_words)
    )
    profiles = persist(_build_profiles(docs, similarity, levels))
    duplicates = broadcast_if_small(persist(_find_duplicate_sets(profiles)))
    postings = persist(
        _build_shared_postings(profiles.join(duplicates, "doc_id", "left_anti"))
    )
    min_positions = persist(
        postings.groupBy("node").agg(F.min("position")).toDF("doc_id", "first_shared")
    )
    candidates = join_by_id(docs.select("doc_id", "text"), min_positions, "inner")
    members = persist(_build_members(candidates, similarity, levels))
    classes = profiles.join(duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    ranked_postings = postings.withColumn("rank", F.col("position"))
    return classes, BucketJoin(ranked_postings, members, similarity, persist)


def _estimate_frequency_levels(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Estimate log-scale corpus frequencies of n-grams (row 0) and words (row 1).

    Counts are accumulated in a fixed-size hash sketch, which avoids shuffling the n-grams. A level
    measures how far a cell's count exceeds the background noise from rare items. Hash collisions
    can slow down the join but cannot change its result.
    """

    def build_partial_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts = np.zeros((2, _SKETCH_SIZE), np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                shingles = Shingles(texts, shingle_words)
                np.add.at(
                    counts[0],
                    _cell(sorted_unique_by_group(shingles.hashes, shingles.bounds)[0]),
                    1,
                )
                np.add.at(counts[1], _cell(shingles.word_hashes), 1)
        if counts.any():
            slices = (
                np.minimum(counts, 2**32 - 1).astype(np.uint32).reshape(_NUM_SLICES, -1)
            )
            yield np.arange(_NUM_SLICES), [cells.tobytes() for cells in slices]

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, cells in zip(
                batch["slice"].to_pylist(), batch["cells"], strict=True
            ):
                counts = np.frombuffer(cells.as_buffer(), np.uint32).astype(np.int64)
                totals[slice_id] = totals.get(slice_id, 0) + counts
        for slice_id, counts in totals.items():
            excess = np.maximum(counts - np.quantile(counts, 0.75, method="higher"), 0)
            yield [slice_id], [np.frexp(excess)[1].astype(np.uint8).tobytes()]

    schema = "slice long, cells binary"
    sketches = map_batches(
        docs.select(to_utf8_bytes("text").alias("text")), build_partial_sketch, schema
    )
    levels = np.zeros((_NUM_SLICES, 2 * _SKETCH_SIZE // _NUM_SLICES), np.uint8)
    for slice_id, cells in map_batches(
        sketches.repartition("slice"), merge_sketches, schema
    ).collect():
        levels[slice_id] = np.frombuffer(cells, np.uint8)
    return levels.reshape(2, _SKETCH_SIZE)


def _cell(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_SKETCH_SIZE - 1)


def _sort_shingles_by_rarity(
    texts: list[bytes], shingle_words: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's distinct n-grams rarest first, breaking ties by word rarity."""
    shingles = Shingles(texts, shingle_words)
    shingle_levels = levels[0][_cell(shingles.hashes)].astype(np.uint64)
    prefix_sums = counts_to_offsets(levels[1][_cell(shingles.word_hashes)])
    level_sums = (
        prefix_sums[shingles.first_words + shingle_words]
        - prefix_sums[shingles.first_words]
    )
    word_levels = (2 * level_sums // shingle_words).astype(np.uint64)
    keys = (
        shingle_levels << _LEVEL_SHIFT
        | word_levels << _WORDS_SHIFT
        | shingles.hashes >> 64 - _WORDS_SHIFT
    )
    return sorted_unique_by_group(keys, shingles.bounds)


def _build_profiles(
    docs: DataFrame, similarity: Similarity, levels: Broadcast
) -> DataFrame:
    shingle_words, (numerator, denominator) = similarity.shingle_words, similarity.ratio

    def profile_chunk(texts: list[bytes], doc_ids: np.ndarray) -> Sequence:
        keys, offsets = _sort_shingles_by_rarity(texts, shingle_words, levels.value)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(
            sizes * (denominator - numerator) // denominator + 1, sizes
        )
        prefixes = to_list_array(
            keys[concat_ranges(offsets[:-1], prefix_lengths)],
            counts_to_offsets(prefix_lengths),
        )
        digests = [
            sha256(keys[start:stop]).digest()[:16] for start, stop in pairwise(offsets)
        ]
        return doc_ids, sizes, digests, prefixes

    schema = "doc_id long, n_shingles long, digest binary, prefix array<long>"
    return map_texts(docs, profile_chunk, schema)


def _find_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Find documents with the same n-gram set as a lower-ID document, given as ``class_id``."""
    digests = profiles.filter("n_shingles > 0").select("doc_id", "digest")
    classes = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    class_members = lookup_join(digests, classes, ["digest"], "inner")
    return class_members.filter("NOT doc_id <=> class_id").select("doc_id", "class_id")


def _build_shared_postings(profiles: DataFrame) -> DataFrame:
    """Build postings for prefix n-grams, dropping the vast majority that occur in only one prefix.

    To avoid skew, frequent n-grams are salted by document and kept regardless of their count.
    """
    postings = profiles.selectExpr(
        "doc_id AS node", "posexplode(prefix) AS (position, bucket)"
    )
    is_frequent = F.shiftrightunsigned("bucket", _LEVEL_SHIFT) >= _FREQUENT_LEVEL
    doc_count = F.count("*").over(
        Window.partitionBy("bucket", F.when(is_frequent, F.col("node")))
    )
    return (
        postings.withColumn("n", doc_count)
        .filter(is_frequent | (F.col("n") > 1))
        .drop("n")
    )


def _build_members(
    candidates: DataFrame, similarity: Similarity, levels: Broadcast
) -> DataFrame:
    """Build ``MEMBER_SCHEMA`` rows. A document's suffix starts at its first shared prefix n-gram."""
    shingle_words = similarity.shingle_words

    def compute_features(
        texts: list[bytes], doc_ids: np.ndarray, first_shared: np.ndarray
    ) -> Sequence:
        keys, offsets = _sort_shingles_by_rarity(texts, shingle_words, levels.value)
        sizes = np.diff(offsets)
        suffix_lengths = sizes - first_shared
        suffixes = keys[concat_ranges(offsets[:-1] + first_shared, suffix_lengths)]
        return (
            doc_ids,
            texts,
            sizes,
            suffix_lengths,
            *compute_bitmaps(suffixes, suffix_lengths),
        )

    return map_texts(candidates, compute_features, MEMBER_SCHEMA, ["first_shared"])
