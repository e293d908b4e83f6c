"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from liveboard.llm.words import counts_to_offsets

# The regex a byte-level BPE tokenizer uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte classes: 1 for a space or newline, 2 for a byte that cannot start a whitespace character.
# All other UTF-8 whitespace starts with a byte below 0x20 or one of the four listed here.
_BYTE_CLASSES = bytes(
    1 if byte in b" \n" else 2 * (byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3))
    for byte in range(256)
)
# This cannot occur inside a word, because its space would start a new word.
_WORD_SEPARATOR = "< >"
_MAX_FAST_PATH_WORD_LENGTH = 1000


def resolve_vocabulary_path(name: str) -> Path:
    """Return the path to a tokenizer file, resolving relative names against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


def extract_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return token ranks for a plain byte-level BPE tokenizer with IDs in merge order, else None."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or spec["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or not all(token["special"] for token in spec["added_tokens"])
    ):
        return None
    # The file stores printable bytes as themselves and maps the rest to code points from 256 up.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(unprintable, 256))
    byte_tokens = [
        chr(code) for code in [*range(256), *to_latin1] if code not in unprintable
    ]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    merged_ids = [vocab[token] for token in merged_tokens]
    if not vocab.keys() >= set(byte_tokens) or merged_ids != sorted(set(merged_ids)):
        return None
    return {
        token.translate(to_latin1).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }


class Encoder:
    """Encode texts with the given tokenizer, treating special tokens as ordinary text.

    Passing ``ranks`` from ``extract_merge_ranks`` enables a much faster path. Such tokenizers never
    merge across the last whitespace before a word, so each distinct word in a chunk is encoded once.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self._definition = tokenizer_json
        self._ranks = ranks

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_tokens = {_WORD_SEPARATOR: max(self._ranks.values()) + 1}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as one flat array, along with per-text offsets."""
        if self._ranks is None:
            encoded = self._encode_each(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        data = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES) + b"\0\0", np.uint8)
        is_word_start = (byte_classes[:-1] == 1) & (byte_classes[1:] == 2)
        # Trailing whitespace in one text must not start the first word of the next.
        is_word_start[text_offsets - 1] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        is_long = (
            pc.binary_length(words.dictionary).to_numpy() > _MAX_FAST_PATH_WORD_LENGTH
        )
        short_encoded = self._encode_together(words.dictionary.filter(~is_long))
        long_encoded = self._encode_each(words.dictionary.filter(is_long).to_pylist())
        row_indices = (
            np.where(
                is_long, len(short_encoded) + np.cumsum(is_long), np.cumsum(~is_long)
            ).astype(np.int32)
            - 1
        )
        encoded = pa.concat_arrays([short_encoded, long_encoded]).take(
            row_indices[words.indices.to_numpy()]
        )
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _encode_each(self, texts: Sequence[bytes]) -> pa.ListArray:
        strings = (text.decode(errors="replace") for text in texts)
        token_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        )
        return pa.array(
            [np.array(row, np.int32) for row in token_ids], pa.list_(pa.int32())
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        separator = pa.scalar(_WORD_SEPARATOR.encode(), words.type)
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), separator
        )[0]
        text = joined.as_py().decode(errors="replace") + _WORD_SEPARATOR
        token_ids = self._merger.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )
        is_separator = token_ids == self._merger.max_token_value
        offsets = np.concatenate(
            ([0], np.flatnonzero(is_separator) - np.arange(is_separator.sum()))
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_ids[~is_separator]
        )[: len(words)]
