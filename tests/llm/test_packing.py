import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liveboard.llm.encoding import Encoder, extract_merge_ranks, resolve_vocabulary_path
from liveboard.llm.packing import (
    best_fit_decreasing,
    tokenize_and_split,
    compute_lower_bound,
    pack_pieces,
)
from liveboard.llm.queries import TOKENIZER, packed_sequences
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "a",
    "É",
]
EDGE_CASE_FRAGMENTS += ["7", "<", ">", "< >", "<|endoftext|>", "語", "€", "😀"]


@cache
def tokenizer(name: str) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def reference_token_ids(text: str | None, name: str = TOKENIZER) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    tokenizer_json = resolve_vocabulary_path(name).read_text(encoding="utf-8")
    ranks = extract_merge_ranks(tokenizer_json)
    assert (ranks is not None) == (name == TOKENIZER)
    return Encoder(tokenizer_json, ranks)


def count_valid_sequences(pieces, capacity: int) -> int:
    """Count sequences, asserting their (sequence, offset, length) pieces are contiguous and fit."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in pieces:
        sequences[sequence_id].append((offset, length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements), strict=True)
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    choices = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, choice) for choice in choices)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=4,
    )
)
@example(["a " + "xy" * 4000 + " b", " " * 3000, ""])
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode([text.encode() for text in texts])
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(text, name) for text in texts]


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 30))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    )
    num_sequences = count_valid_sequences(
        zip(*best_fit_decreasing(lengths, capacity), lengths), capacity
    )
    optimum = optimal_bin_count(lengths.tolist(), capacity)
    assert (
        lengths.sum() / capacity
        <= compute_lower_bound(lengths, capacity)
        <= optimum
        <= num_sequences
    )


@pytest.mark.parametrize(
    "lengths, bound", [([51] * 10, 10), ([34] * 10, 5), ([75, 30] * 6, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert (
        compute_lower_bound(np.array(lengths), 100) == bound > -(-sum(lengths) // 100)
    )


def test_best_fit_selects_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([12, 9, 9, 2]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 9, 18])


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    pieces = create_small_table(spark, enumerate(lengths), "name long, length long")
    sequence_counts = []
    for exchanges in (0, 3):
        packed = pack_pieces(
            pieces, 100, partition_pieces=150, exchanges=exchanges
        ).toArrow()
        assert to_multiset(packed, "name", "length") == to_multiset(pieces)
        sequence_counts.append(
            count_valid_sequences(
                to_multiset(packed, "sequence_id", "offset", "length"), 100
            )
        )
    bound = compute_lower_bound(np.array(lengths), 100)
    assert 0 <= sequence_counts[1] - bound < (sequence_counts[0] - bound) / 2


def test_packing_handles_invalid_lengths_and_clashing_columns(spark):
    rows = [(length, "old") for length in (5, 5, 5, 10, 0, 11, None)]
    pieces = with_clashing_columns(
        create_small_table(spark, rows, "length int, offset string")
    )
    assert to_multiset(pack_pieces(pieces, 10), "length", "offset", "gap", "item") == {
        (5, 0, 0, "item"): 2,
        (5, 5, 0, "item"): 1,
        (10, 0, 0, "item"): 1,
        **{(length, None, None, "item"): 1 for length in (0, 11, None)},
    }


def test_concatenated_pieces_reconstruct_documents(spark):
    texts = [*EDGE_CASE_TEXTS, *(" a" * count for count in (14, 15, 16, 31, 32))]
    docs = with_clashing_columns(
        documents(spark, [*texts, (3, texts[3]), (None, "lost")])
    )
    ids = defaultdict(list)
    for row in sorted(
        tokenize_and_split(docs, resolve_vocabulary_path(TOKENIZER), 16, 2).collect()
    ):
        assert row.start == len(ids[row.doc_id]) and len(row.ids) == 4 * row.length
        assert row.length == 16 or (row.piece == 0 and 0 < row.length < 16)
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in enumerate(texts)
    }


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenize_and_split(
        documents(spark, []), resolve_vocabulary_path(TOKENIZER), 16, 2
    )
    assert pack_pieces(pieces, 16).collect() == []


def test_query_packs_every_token(spark, data_dir):
    folder = data_dir / "sf0.001"
    texts = to_multiset(pq.read_table(folder / "documents.parquet"), "doc_id", "text")
    ids = {
        doc_id: np.array([*reference_token_ids(text), 2], "<u4")
        for doc_id, text in texts
    }
    rows = packed_sequences(spark, str(folder)).collect()
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    num_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in rows) == num_tokens
    num_sequences = count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 1024
    )
    assert num_sequences <= 1.05 * num_tokens / 1024


def test_token_ids_are_independent_of_next_text_in_batch():
    tokenizer_json = resolve_vocabulary_path("byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    texts = ["", "\n\n", "'s", "end\n\n", "", "next \n", "\n", "a", " ", "b\n\n"]
    ids, offsets = Encoder(tokenizer_json, extract_merge_ranks(tokenizer_json)).encode(
        [t.encode() for t in texts]
    )
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
        row.ids for row in expected
    ]
