"""Vectorized 64-bit hashing of words and word n-grams over batches of texts.

Texts are UTF-8 bytes. The only normalization applied before hashing is ASCII lowercasing.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# An alphabet is a byte lookup table: 1 for word bytes and 0 for separators.
NON_BLANK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The odd constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end of the last one."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of every sliding window of ``length`` values."""
    if len(hashes) < length:
        return hashes[:0]
    window_hashes, width = hashes, 1
    for bit in f"{length:b}"[1:]:
        window_hashes = (
            window_hashes[:-width] * pow(_GOLDEN, width, 1 << 64)
            + window_hashes[width:]
        )
        width *= 2
        if bit == "1":
            window_hashes = window_hashes[:-1] * _GOLDEN + hashes[width:]
            width += 1
    return mix64(window_hashes)


def sorted_unique_by_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct values in ascending order, and the new group offsets."""
    values = values.copy()
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


class Words:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the texts with a newline on either side of each, and text ``t`` starts at byte
    ``origins[t]``. Word ``w`` is ``data[starts[w]:stops[w]]``. The words of text ``t`` have indices
    from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes = NON_BLANK):
        # Trailing padding allows an eight-byte read from the start of any word.
        self.data = b"\n".join([b"", *texts, b" " * 8])
        self.origins = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        is_word_byte = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.stops = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spans(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each word range's text index and its start and stop byte offsets in that text."""
        text_idx = self.text_of(first)
        return (
            text_idx,
            self.starts[first] - self.origins[text_idx],
            self.stops[last] - self.origins[text_idx],
        )

    def run_starts(self, length: int) -> np.ndarray:
        """Return the first word index of every ``length``-word n-gram within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a hash of every word, computed in eight-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) - 7, "<u8", self.data.lower(), strides=(1,)
        )

        def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                (uint64_view[offsets] << 64 - 8 * np.minimum(remaining, 8))
                + remaining * _GOLDEN
            )

        lengths = self.stops - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_hashes = hash_blocks(
            self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(block_hashes, counts_to_offsets(n_extra_blocks)[:-1])
        )
        return hashes


class Shingles:
    """The ``length``-word shingles of a batch of texts. A shorter non-empty text is one shingle."""

    def __init__(self, texts: Sequence[bytes], length: int):
        words = Words(texts)
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
        text_starts = counts_to_offsets(padded_lengths)[:-1]
        shingle_counts = np.maximum(padded_lengths - length + 1, 0)
        self.word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
        self.word_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
        self.first_words = concat_ranges(text_starts, shingle_counts)
        self.hashes = rolling_hashes(self.word_hashes, length)[self.first_words]
        self.bounds = counts_to_offsets(shingle_counts)
