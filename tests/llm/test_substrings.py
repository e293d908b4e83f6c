import random
import re
from itertools import combinations

import numpy as np
import pytest

from liveboard.llm.lookups import BROADCAST_ROWS_CONF
from liveboard.llm.paragraphs import _compute_band_keys, tune_banding
from liveboard.llm.substrings import _remove_spans, remove_duplicate_spans, drop_repeats
from liveboard.llm.words import Shingles
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    shingle_set,
    reference_components,
    with_clashing_columns,
)
from tests.support import to_multiset


def reference_deduplicate(
    texts: list[str | None], min_words: int = 50
) -> list[list[bytes]]:
    """Deduplicate by brute force: compare all paragraph pairs, and each window with earlier documents."""
    words = [(text or "").encode().split() for text in texts]
    paragraphs, removed, first_doc_by_window = {}, set(), {}
    for doc_id, text in enumerate(texts):
        start = 0
        for line in (text or "").split("\n"):
            stop = start + len(line.encode().split())
            if stop - start >= min_words:
                paragraphs[doc_id, start, stop] = shingle_set(line, 5)
            start = stop
        for offset in range(len(words[doc_id]) - min_words + 1):
            window = b" ".join(words[doc_id][offset : offset + min_words]).lower()
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removed |= {(doc_id, i) for i in range(offset, offset + min_words)}
    pairs = combinations(paragraphs.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    for (doc_id, start, stop), representative in reference_components(
        paragraphs, edges
    ).items():
        if representative != (doc_id, start, stop):
            removed |= {(doc_id, i) for i in range(start, stop)}
    return [
        [word for i, word in enumerate(words[doc_id]) if (doc_id, i) not in removed]
        for doc_id in range(len(texts))
    ]


def make_corpus() -> list[str | None]:
    rng = random.Random(3)
    paragraphs = [random_words(rng, length) for length in (49, 50, 60, 80, 95, 200)]
    passages = [random_words(rng, length) for length in (30, 49, 50, 51, 70, 300)]
    texts = []
    for _ in range(60):
        lines = [
            random_words(rng, rng.randint(1, 90)) for _ in range(rng.randint(1, 3))
        ]
        line, passage = rng.choice(lines), rng.choice(passages)
        offset = rng.randrange(len(line))
        line[offset:offset] = passage[rng.choice([0, 0, 5, 17]) :]
        if rng.random() < 0.3:
            line[rng.randrange(len(line))] += "\n"
        lines.insert(
            rng.randint(0, 2), apply_random_edits(rng, rng.choice(paragraphs), 2)
        )
        texts.append("é " + "\n".join(" ".join(line) for line in lines))
    return [
        *texts,
        texts[0],
        texts[1].upper(),
        "la " * 5000,
        "la la\n" * 900,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "most_rows", [None, 8, -1], ids=["broadcast", "sifted", "shuffled"]
)
def test_span_deduplication_matches_brute_force(spark, configure, most_rows):
    if most_rows:
        configure(
            {
                BROADCAST_ROWS_CONF: most_rows,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
    texts = make_corpus()
    rows = remove_duplicate_spans(documents(spark, texts)).sort("doc_id").collect()
    assert [(row.text or "").encode().split() for row in rows] == reference_deduplicate(
        texts
    )
    for row, text in zip(rows, texts, strict=True):
        original = (text or "").encode()
        n_removed = len(original.split()) - len((row.text or "").encode().split())
        assert (
            row.n_cut_words
            == n_removed
            == sum(len(original[a:b].split()) for a, b in row.cuts)
        )
        assert row.cuts or row.text == text


def test_removes_near_duplicates_without_long_common_substring(spark):
    words = random_words(random.Random(4), 90)
    original = " ".join(words)
    near_duplicate = " ".join([*words[:45], "changed", *words[46:]])
    rows = [
        (5, f"intro\n{near_duplicate}\nend"),
        (2, original),
        (2, original),
        (9, near_duplicate),
        (None, near_duplicate),
    ]
    deduplicated_df = drop_repeats(
        with_clashing_columns(documents(spark, [*rows, (3, None), (4, "")]))
    )
    expected = [(2, original), (3, None), (4, ""), (5, "intro\nend")]
    assert to_multiset(deduplicated_df) == {
        (*row, *CLASHING_COLUMNS): 1 for row in expected
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marked, rest",
    [
        (b"a XX b", b"a b"),
        (b" a\n\nXX\n  b\n", b" a\n\nb\n"),
        (b"a XX\n  b", b"a\n  b"),
        (b"XX\nXX b XX", b"b"),
        (b" XX\nXX ", b""),
    ],
)
def test_span_removal_leaves_single_separator(marked, rest):
    assert (
        _remove_spans(marked, [match.span() for match in re.finditer(b"XX", marked)])
        == rest
    )


@pytest.mark.parametrize("threshold", [0.05, 0.5, 0.8, 0.95, 1])
def test_banding_meets_target_recall_with_fewest_bands(threshold):
    banding = tune_banding(threshold, 0.999)
    assert banding.recall(threshold) >= 0.999
    assert banding._replace(bands=banding.bands - 1).recall(threshold) < 0.999


def test_lsh_collision_rate_at_threshold_matches_target_recall():
    rng, texts = random.Random(5), []
    for _ in range(4000):
        words = random_words(rng, 104)
        texts += [" ".join(words[:-10]).encode(), " ".join(words[10:]).encode()]
    shingles = Shingles(texts, 5)
    keys = _compute_band_keys(
        shingles.hashes, shingles.bounds, tune_banding(0.8, 0.999)
    )
    assert np.mean((keys[0::2] == keys[1::2]).any(axis=1)) > 0.997
    assert not (keys[0:-2:2] == keys[2::2]).any()
