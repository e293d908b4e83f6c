"""Find exact duplicate passages, regardless of where they start and end within a paragraph.

A window is a word n-gram of fixed length. Comparing all windows would shuffle one row per word.
Instead, each window is keyed by its minimizer: the shorter n-gram within it with the smallest hash.
Identical windows have the same minimizer, and adjacent windows usually share one, so a single row
represents a span of consecutive windows. Individual windows are compared only when a minimizer
occurs in several documents and its spans differ. N-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.llm.documents import map_texts
from liveboard.llm.spans import SPAN_COLUMNS, CandidateSpans, merge_spans
from liveboard.llm.words import Words, rolling_hashes
from liveboard.operators.joins import lookup_join
from liveboard.sources.scratch import Materializer, keeping


def find_passage_candidates(
    docs: DataFrame, window_size: int, materializer: Materializer
) -> CandidateSpans:
    """Build the candidate search for word windows that also occur in a document with a smaller id.

    The verified spans may overlap.
    """
    with keeping(docs.sparkSession) as temp_materializer:
        minimizer_spans = temp_materializer(_extract_minimizer_spans(docs, window_size))
        all_identical = F.expr("min(content) = max(content) AS alike")
        shared_spans = materializer(
            _filter_cross_document_keys(minimizer_spans, all_identical).select(
                *SPAN_COLUMNS, "later", "alike"
            )
        )

    def verify_candidates(excerpts: DataFrame) -> DataFrame:
        windows = _filter_cross_document_keys(
            materializer(_hash_windows(excerpts, window_size))
        ).filter("later")
        return (
            shared_spans.filter("alike AND later")
            .select(*SPAN_COLUMNS)
            .union(windows.select(*SPAN_COLUMNS))
        )

    # Adjacent spans overlap heavily, so merge them to read each word only once.
    return CandidateSpans(
        merge_spans(shared_spans.filter("NOT alike")), verify_candidates
    )


def _filter_cross_document_keys(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep rows whose ``key`` occurs in several documents, flagging all but the first document's as ``later``."""
    shared_keys = (
        df.groupBy("key")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *extra_aggs)
        .filter("first < last")
    )
    matched = lookup_join(df, shared_keys, ["key"], "inner")
    return matched.withColumn("later", F.expr("NOT doc_id <=> first"))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_minimizer_spans(docs: DataFrame, window_size: int) -> DataFrame:
    # Shorter minimizers produce fewer spans, but more matches between texts that differ nearby.
    minimizer_size = max(2 * window_size // 5, 1)

    def extract_spans(texts: list[bytes], doc_ids: np.ndarray) -> Sequence:
        words = Words(texts)
        hashes = words.hashes()
        starts = words.run_starts(window_size)
        ngram_hashes = rolling_hashes(hashes, minimizer_size)
        minimizers = _sliding_min(ngram_hashes, window_size - minimizer_size + 1)[
            starts
        ]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[np.searchsorted(starts, words.bounds)] = True
        bounds = np.flatnonzero(is_boundary)
        first, last = bounds[:-1], bounds[1:] - 1
        content_hashes = np.add.reduceat(
            rolling_hashes(hashes, window_size)[starts], first
        )
        text_idx, *span = words.spans(starts[first], starts[last] + window_size - 1)
        return (
            doc_ids[text_idx],
            *span,
            minimizers[first].view(np.int64),
            content_hashes.view(np.int64),
        )

    return map_texts(
        docs, extract_spans, "doc_id long, start int, stop int, key long, content long"
    )


def _hash_windows(excerpts: DataFrame, window_size: int) -> DataFrame:
    def hash_batch(
        texts: list[bytes], doc_ids: np.ndarray, offsets: np.ndarray
    ) -> Sequence:
        words = Words(texts)
        window_starts = words.run_starts(window_size)
        keys = rolling_hashes(words.hashes(), window_size)[window_starts].view(np.int64)
        text_idx, start, stop = words.spans(
            window_starts, window_starts + window_size - 1
        )
        return (
            doc_ids[text_idx],
            offsets[text_idx] + start,
            offsets[text_idx] + stop,
            keys,
        )

    return map_texts(
        excerpts, hash_batch, "doc_id long, start int, stop int, key long", ["start"]
    )
