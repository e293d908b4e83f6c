"""Linear-time token counting for greedy longest-match WordPiece tokenization.

The vocabulary is stored as a trie. On a mismatch, a failure link gives the node to resume from and
a precomputed count gives the number of completed pieces. This avoids backtracking and never builds
the pieces (Song, Salcianu, Song, Dopson and Zhou, "Fast WordPiece Tokenization", 2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Collection
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from liveboard.llm.documents import apply_text_kernel
from liveboard.llm.words import counts_to_offsets

# Trie roots for word-initial pieces and continuation pieces.
_OPENING, _CONTINUING = 0, 1
_NO_NODE = -1
# Each distinct word is tokenized once per chunk, so larger chunks mean fewer trie traversals.
_CHUNK_BYTES = 4 << 20
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class Vocabulary(NamedTuple):
    """Word-initial (``opening``) and continuation (``continuing``) pieces."""

    opening: Collection[str]
    continuing: Collection[str]


def load_vocabulary(path: Path | str) -> Vocabulary:
    """Load a SentencePiece ``.model``, or a WordPiece list whose continuations start with ##.

    SentencePiece marks its word-initial pieces. Its single-character pieces may also start a word.
    """
    if Path(path).suffix != ".model":
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuations = {piece[2:] for piece in pieces if piece.startswith("##")}
        return Vocabulary(
            {piece for piece in pieces if not piece.startswith("##")}, continuations
        )
    model = SentencePieceProcessor(model_file=str(path))
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuations = {piece for piece in pieces if not piece.startswith("▁")}
    word_initial = {piece[1:] for piece in pieces if piece.startswith("▁")}
    return Vocabulary(
        word_initial | {piece for piece in continuations if len(piece) == 1},
        continuations,
    )


class _Automaton(NamedTuple):
    """Each trie node's children, failure link, and number of pieces emitted by following it."""

    children: list[dict[str, int]]
    failure: list[int]
    popped: list[int]


def _build_automaton(vocabulary: Vocabulary) -> _Automaton:
    children: list[dict[str, int]] = [{}, {}]
    terminal_nodes = set()
    for root, pieces in (
        (_OPENING, vocabulary.opening),
        (_CONTINUING, vocabulary.continuing),
    ):
        for piece in pieces:
            node = root
            for character in piece:
                node = children[node].setdefault(character, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

    failure = [_NO_NODE] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_OPENING, _CONTINUING])
    while queue:
        parent = queue.popleft()
        for character, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pop_counts[node] = _CONTINUING, 1
                continue
            link, count = failure[parent], pop_counts[parent]
            while link != _NO_NODE and character not in children[link]:
                link, count = failure[link], count + pop_counts[link]
            if link != _NO_NODE:
                failure[node], pop_counts[node] = children[link][character], count
    return _Automaton(children, failure, pop_counts)


def _count_pieces(word: str, automaton: _Automaton) -> int:
    """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
    children, failure, pop_counts = automaton
    node, count = _OPENING, 0
    for character in word:
        while (child := children[node].get(character)) is None:
            node, count = failure[node], count + pop_counts[node]
            if node == _NO_NODE:
                return 0
        node = child
    while node != _CONTINUING:
        node, count = failure[node], count + pop_counts[node]
        if node == _NO_NODE:
            return 0
    return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown`` for each row's ``text``.

    Words are split on ASCII whitespace and may be of any length. A word that greedy matching cannot
    tokenize counts as one unknown token. Null or blank text has zero counts. No shuffle is needed.
    """
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_automaton(vocabulary))
    )

    def count_chunk(texts: list[bytes]) -> pa.Array:
        automaton = broadcast_automaton.value
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        unique_words = (
            b" ".join(words.dictionary.to_numpy(False))
            .decode(errors="replace")
            .split(" ")
        )
        piece_counts = np.array(
            [_count_pieces(word, automaton) for word in unique_words], np.int32
        )
        is_word = np.array([word != "" for word in unique_words])
        is_unknown = is_word & (piece_counts == 0)
        indices = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        per_word = (is_word, piece_counts + is_unknown, is_unknown)
        totals = [
            np.diff(counts_to_offsets(values[indices])[offsets]) for values in per_word
        ]
        return pa.StructArray.from_arrays(totals, list(_COUNT_COLUMNS))

    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = apply_text_kernel(F.col("text"), count_chunk, schema, _CHUNK_BYTES)
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
