"""Find near-duplicate paragraphs with MinHash LSH. Each line of a text is one paragraph."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.llm.documents import to_list_array, map_texts
from liveboard.llm.linking import MEMBER_SCHEMA, BucketJoin, Similarity, compute_bitmaps
from liveboard.llm.spans import SPAN_COLUMNS, CandidateSpans
from liveboard.llm.words import (
    Shingles,
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
    rolling_hashes,
    sorted_unique_by_group,
)
from liveboard.operators.joins import semi_join, lookup_join, splittable_join
from liveboard.sources.scratch import Materializer


class Banding(NamedTuple):
    """LSH parameters: two paragraphs collide if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, jaccard: float) -> float:
        return 1 - (1 - jaccard**self.rows) ** self.bands


def tune_banding(threshold: float, recall: float, max_hashes: int = 64) -> Banding:
    """Return the most selective banding that achieves ``recall`` for pairs at the threshold.

    The result exceeds ``max_hashes`` MinHashes only if even single-row bands need more.
    """
    if not 0 < recall < 1:
        raise ValueError("the recall must lie between 0 and 1")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    return Banding(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)


def find_paragraph_candidates(
    docs: DataFrame,
    similarity: Similarity,
    min_words: int,
    recall: float,
    materializer: Materializer,
) -> CandidateSpans:
    """Build the candidate search for duplicates: all but the first paragraph of each component.

    Identical paragraphs share one node. Nodes that collide in a band are verified by exact Jaccard
    similarity, and the verified edges define the connected components.
    """
    banding = tune_banding(similarity.threshold, recall)
    paragraphs = materializer(
        _build_paragraph_signatures(docs, similarity.shingle_words, min_words, banding)
    )
    postings = materializer(_find_colliding_postings(paragraphs))
    node_spans = paragraphs.select("node", F.struct(*SPAN_COLUMNS).alias("place"))
    representatives = (
        semi_join(node_spans, postings, ["node"]).groupBy("node").agg(F.min("place"))
    )

    def verify_candidates(excerpts: DataFrame) -> DataFrame:
        members = materializer(_build_members(excerpts, similarity.shingle_words))
        return _find_repeated_spans(
            node_spans,
            BucketJoin(postings, members, similarity, materializer).components(),
        )

    return CandidateSpans(
        representatives.toDF("node", "place").select("place.*"), verify_candidates
    )


def _find_repeated_spans(node_spans: DataFrame, components: DataFrame) -> DataFrame:
    component_spans = lookup_join(node_spans, components, ["node"]).select(
        F.coalesce("component", "node").alias("component"), "place"
    )
    first_spans = (
        component_spans.groupBy("component")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = lookup_join(component_spans, first_spans, ["component"], "inner")
    return duplicates.filter("NOT place <=> first").select("place.*")


def _compute_node_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 64-bit fingerprint per paragraph, shared only by paragraphs with the same shingles."""
    return np.add.reduceat(shingles, bounds[:-1]).view(np.int64)


def _compute_band_keys(
    shingles: np.ndarray, bounds: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return a matrix of band hashes, with one row per paragraph and one column per band."""
    seeds = np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
    # Multiplying by an odd number permutes the 32-bit values.
    permutations = (mix64(seeds).astype(np.uint32) | 1).reshape(banding)
    values = shingles.astype(np.uint32)
    keys = np.empty((len(bounds) - 1, banding.bands), np.uint64)
    for band, multipliers in enumerate(permutations):
        key = np.full(len(keys), band << 32, np.uint64)
        for multiplier in multipliers:
            key = mix64(key + np.minimum.reduceat(values * multiplier, bounds[:-1]))
        keys[:, band] = key
    return keys


def _build_paragraph_signatures(
    docs: DataFrame, shingle_words: int, min_words: int, banding: Banding
) -> DataFrame:
    def compute_signatures(texts: list[bytes], doc_ids: np.ndarray) -> Sequence:
        words = Words(texts)
        newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        line_bounds = np.searchsorted(words.starts, newlines)
        long_lines = np.flatnonzero(np.diff(line_bounds) >= min_words)
        start_word = line_bounds[long_lines]
        stop_word = line_bounds[long_lines + 1]
        shingle_counts = stop_word - start_word - shingle_words + 1
        shingles = rolling_hashes(words.hashes(), shingle_words)[
            concat_ranges(start_word, shingle_counts)
        ]
        bounds = counts_to_offsets(shingle_counts)
        keys = _compute_band_keys(shingles, bounds, banding)
        bands = to_list_array(keys.ravel(), np.arange(len(keys) + 1) * banding.bands)
        text_idx, *span = words.spans(start_word, stop_word - 1)
        return (
            doc_ids[text_idx],
            *span,
            _compute_node_ids(shingles, bounds),
            shingle_counts,
            bands,
        )

    schema = "doc_id long, start int, stop int, node long, size int, bands array<long>"
    return map_texts(docs, compute_signatures, schema)


def _find_colliding_postings(paragraphs: DataFrame) -> DataFrame:
    """Return the postings of buckets that contain more than one node.

    Nodes are ranked by size, because the shortest paragraph has the least unique content.
    """
    postings = paragraphs.selectExpr("explode(bands) AS bucket", "node", "size AS rank")
    buckets = postings.groupBy("bucket").agg(F.expr("min(node) < max(node) AS shared"))
    colliding = splittable_join(
        postings, buckets.filter("shared"), ["bucket"], "left_semi"
    )
    return colliding.distinct().withColumn("position", F.lit(0))


def _build_members(excerpts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_member_columns(paragraphs: list[bytes], _: np.ndarray) -> Sequence:
        shingles = Shingles(paragraphs, shingle_words)
        unique_hashes, bounds = sorted_unique_by_group(shingles.hashes, shingles.bounds)
        sizes = np.diff(bounds)
        node_ids = _compute_node_ids(shingles.hashes, shingles.bounds)
        return (
            node_ids,
            paragraphs,
            sizes,
            sizes,
            *compute_bitmaps(unique_hashes, sizes),
        )

    return map_texts(excerpts, compute_member_columns, MEMBER_SCHEMA)
