import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from liveboard.llm.documents import iter_text_chunks, deduplicate_by_doc_id
from liveboard.llm.words import (
    ALPHANUMERIC,
    Shingles,
    Words,
    rolling_hashes,
    sorted_unique_by_group,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    shingle_set,
    with_clashing_columns,
)
from tests.support import to_multiset

TEXTS = st.lists(st.text("aaaaAbÉé.\x00\x1c \t\n\x0b\u00a0", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    encoded = [text.encode() for text in texts]
    words = Words(encoded)
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    lowercase_words = [word for text in encoded for word in text.lower().split()]
    pairs = set(zip(lowercase_words, words.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(lowercase_words)) == len(set(words.hashes().tolist()))


@settings(deadline=None)
@given(st.text(max_size=80))
def test_alphanumeric_tokenization_matches_regex(text):
    words = Words([text.encode()], ALPHANUMERIC)
    actual = [
        words.data[start:stop].decode()
        for start, stop in zip(words.starts, words.stops)
    ]
    assert actual == re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70), st.integers(1, 20))
def test_rolling_hashes_match_iff_windows_are_equal(values, length):
    hashes = rolling_hashes(
        Words([b"%d" % value for value in values]).hashes(), length
    ).tolist()
    windows = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, length):
    shingles = Shingles([text.encode() for text in texts], length)
    _, bounds = sorted_unique_by_group(shingles.hashes, shingles.bounds)
    assert np.diff(bounds).tolist() == [
        len(shingle_set(text, length)) for text in texts
    ]


def test_chunking_preserves_all_texts_without_splitting_them():
    texts = [b"", b"abc", b"x" * 50, b"", b"de", b"f"]
    chunks = list(iter_text_chunks(pa.array(texts), chunk_bytes=4))
    assert len(chunks) > 1 and [text for _, chunk in chunks for text in chunk] == texts
    assert all(texts[row_slice] == chunk for row_slice, chunk in chunks)


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    deduplicated_df = deduplicate_by_doc_id(
        with_clashing_columns(documents(spark, rows))
    )
    assert to_multiset(deduplicated_df) == {
        (*row, *CLASHING_COLUMNS): 1 for row in [(1, "a"), (2, "c"), (3, None)]
    }
