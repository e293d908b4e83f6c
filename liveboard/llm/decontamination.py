"""Detect benchmark contamination in documents using word-level Wu-Manber search.

The patterns are the word n-grams of the benchmark items. A shift table gives the distance the
search can skip after each block of words. When the shift is zero, the block's hash bucket lists the
n-grams that end with it, and these are verified against the text (Wu and Manber, "A Fast Algorithm
for Multi-Pattern Searching", 1994).

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from liveboard.llm.documents import (
    map_texts,
    small_batches,
    deduplicate_by_doc_id,
    to_utf8_bytes,
)
from liveboard.llm.lookups import exclude_documents
from liveboard.llm.words import (
    ALPHANUMERIC,
    Words,
    mix64,
    concat_ranges,
    rolling_hashes,
)
from liveboard.operators.joins import union_all
from liveboard.sources.scratch import Materializer, keeping, materialize

_NON_ALNUM_TO_SPACE = bytes(
    byte if is_alnum else ord(" ") for byte, is_alnum in enumerate(ALPHANUMERIC)
)
# Each chunk of texts is split into lanes of this many words, scanned together in vectorized steps.
_LANE_WORDS = 96
_FINDINGS_SCHEMA = (
    "doc_id long, n_words long,"
    " occurrences array<struct<item_id: string, first_word: long, last_word: long>>"
)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and join its words with single spaces."""
    return b" ".join(text.lower().translate(_NON_ALNUM_TO_SPACE).split())


def _compute_block_hashes(
    hashes: np.ndarray, ends: np.ndarray, block_size: int
) -> np.ndarray:
    combined = hashes[ends]
    for offset in range(1, block_size):
        combined = mix64(combined) + hashes[ends - offset]
    return combined


def _compute_bucket_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Build keys that bucket n-grams by their last block and sort each bucket by the first block."""
    suffix_hashes = _compute_block_hashes(hashes, starts + length - 1, block_size)
    return (
        suffix_hashes << 32
        | _compute_block_hashes(hashes, starts + block_size - 1, block_size) >> 32
    )


class _PatternTables(NamedTuple):
    """Search tables for n-grams of one ``length``, in bucket order. Each is ``text[start:stop]``."""

    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    text: bytes
    starts: np.ndarray
    stops: np.ndarray
    items: np.ndarray


def _compile_patterns(items: Sequence[bytes], window: int) -> Iterator[_PatternTables]:
    """Build separate tables per pattern length, so short items do not limit the others' shifts."""
    words = Words([_normalize_text(item) for item in items])
    hashes = words.hashes()
    lengths = np.minimum(words.counts, window)
    for length in np.unique(lengths[lengths > 0]).tolist():
        starts = concat_ranges(
            words.bounds[:-1], (words.counts - length + 1) * (lengths == length)
        )
        dedup_keys = rolling_hashes(hashes, length)[starts] + words.text_of(
            starts
        ).astype(np.uint64)
        starts = starts[np.unique(dedup_keys, return_index=True)[1]]

        block_size = min(3, (length + 1) // 2)
        max_shift = min(length - block_size + 1, 255)
        shifts = np.full(1 << (8 * len(hashes)).bit_length(), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            ends = starts + length - 1 - shift
            shifts[
                _compute_block_hashes(hashes, ends, block_size) & len(shifts) - 1
            ] = shift

        keys = _compute_bucket_keys(hashes, starts, length, block_size)
        starts = starts[keys.argsort()]
        locations = (
            words.starts[starts],
            words.stops[starts + length - 1],
            words.text_of(starts),
        )
        locations_int32 = (values.astype(np.int32) for values in locations)
        yield _PatternTables(
            length, block_size, shifts, np.sort(keys), words.data, *locations_int32
        )


def _find_candidate_ends(patterns: _PatternTables, hashes: np.ndarray) -> np.ndarray:
    """Return the word positions with a zero shift, the only positions where a match can end."""
    cursors = np.arange(patterns.length - 1, len(hashes), _LANE_WORDS)
    limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
    candidates = [cursors[:0]]
    while len(cursors):
        slots = (
            _compute_block_hashes(hashes, cursors, patterns.block)
            & len(patterns.shifts) - 1
        )
        shifts = patterns.shifts[slots]
        candidates.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.sort(np.concatenate(candidates))


def _iter_matches(
    patterns: _PatternTables, words: Words, hashes: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (text index, item index, first word index) for each n-gram match, in word order."""
    ends = _find_candidate_ends(patterns, hashes)
    starts = ends - patterns.length + 1
    text_indices = words.text_of(ends)
    keys = _compute_bucket_keys(hashes, starts, patterns.length, patterns.block)
    lows, highs = (
        np.searchsorted(patterns.keys, keys, side) for side in ("left", "right")
    )
    is_candidate = (lows < highs) & (starts >= words.bounds[text_indices])
    candidates = np.column_stack((text_indices, starts, ends, lows, highs))[
        is_candidate
    ]
    for text_idx, start, end, low, high in candidates.tolist():
        ngram = _normalize_text(words.data[words.starts[start] : words.stops[end]])
        for pattern_idx in range(low, high):
            if (
                ngram
                == patterns.text[
                    patterns.starts[pattern_idx] : patterns.stops[pattern_idx]
                ]
            ):
                yield text_idx, int(patterns.items[pattern_idx]), start - int(
                    words.bounds[text_idx]
                )


def _search_documents(
    docs: DataFrame, items: Sequence[Row], window: int, persist: Materializer
) -> DataFrame:
    tables = [
        tuple(patterns)
        for patterns in _compile_patterns([item.text for item in items], window)
    ]
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (tables, [item.item_id for item in items])
    )

    def search_chunk(texts: list[bytes], doc_ids: np.ndarray) -> Sequence:
        compiled_tables, item_ids = broadcast_tables.value
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        spans_by_pair: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for patterns in map(_PatternTables._make, compiled_tables):
            for text_idx, item_idx, start in _iter_matches(patterns, words, hashes):
                merged_spans = spans_by_pair[text_idx, item_idx]
                end = start + patterns.length - 1
                if merged_spans and start <= merged_spans[-1][1] + 1:
                    merged_spans[-1][1] = end
                else:
                    merged_spans.append([start, end])
        occurrences: list[list[tuple]] = [[] for _ in texts]
        for (text_idx, item_idx), spans in spans_by_pair.items():
            occurrences[text_idx] += [(item_ids[item_idx], *span) for span in spans]
        return doc_ids, words.counts, occurrences

    findings = persist(map_texts(docs, search_chunk, _FINDINGS_SCHEMA))
    broadcast_tables.unpersist()
    return findings


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Measure each document's overlap with the items (``item_id``, ``text``) of a benchmark.

    A match is ``window`` consecutive words of an item, or the whole item if it is shorter. The
    result has one row per document:

    - ``doc_id`` and ``n_words``; a null text has zero words;
    - ``n_hit``: the number of words covered by at least one match;
    - ``items``: the sorted, distinct, non-null IDs of the matched items, as strings;
    - ``contaminated``: true if ``n_hit`` is positive and at least ``min_percent`` percent of
      ``n_words``;
    - ``occurrences``: ``item_id`` and the zero-based ``first_word`` and ``last_word`` of each
      matched span.

    Items without words never match. Rows are deduplicated with ``deduplicate_by_doc_id``, and other
    columns are ignored. The benchmark's size is computed first, and it is broadcast in shards of
    about ``shard_bytes`` of text. The documents are scanned once per shard and are never shuffled.
    """
    return _compute_contamination(
        deduplicate_by_doc_id(docs), benchmark, window, min_percent, shard_bytes
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    report = _compute_contamination(docs, benchmark, window, min_percent, shard_bytes)
    return exclude_documents(docs, report.filter("contaminated"))


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: int,
    shard_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    with small_batches(docs.sparkSession), keeping(docs.sparkSession) as persist:
        findings = union_all(
            _search_documents(
                docs, items.filter(shard_col == shard_id).collect(), window, persist
            )
            for shard_id in range(num_shards)
        )
        return materialize(
            findings.groupBy("doc_id", "n_words")
            .agg(
                F.sort_array(F.flatten(F.collect_list("occurrences"))).alias(
                    "occurrences"
                )
            )
            .withColumn("n_hit", _count_covered_words("occurrences"))
            .selectExpr(
                "doc_id",
                "n_words",
                "n_hit",
                "array_distinct(array_compact(occurrences.item_id)) AS items",
                f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words AS contaminated",
                "occurrences",
            )
        )


def _count_covered_words(occurrences_col: str) -> Column:
    """Count the words covered by any span, sweeping sorted spans to avoid enumerating words."""

    def merge_span(acc: Column, span: Column) -> Column:
        start = F.greatest(acc["end"], span["first_word"])
        end = F.greatest(acc["end"], span["last_word"] + 1)
        return F.struct(end.alias("end"), (acc["words"] + end - start).alias("words"))

    spans = F.sort_array(
        F.transform(occurrences_col, lambda span: span.dropFields("item_id"))
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, F.struct(zero.alias("end"), zero.alias("words")), merge_span
    )["words"]
