import random
import re

import pytest

from liveboard.llm.decontamination import (
    _compile_patterns,
    _find_candidate_ends,
    _count_covered_words,
    drop_contaminated,
    find_contamination,
)
from liveboard.llm.queries import benchmark_overlap
from liveboard.llm.words import Words
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, to_multiset


def benchmark(spark, items):
    return create_small_table(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(text, items, window):
    words = split_words(text)
    covered = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        }
        for i in range(len(words) - length + 1):
            if length and tuple(words[i : i + length]) in ngrams:
                covered |= set(range(i, i + length))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(covered),
        sorted_ids,
        bool(covered) and 20 * len(covered) >= len(words),
    )


@pytest.mark.parametrize(
    "window, vocabulary, shard_bytes", [(13, 300, 10**6), (4, 4, 1000)]
)
def test_search_matches_brute_force(spark, window, vocabulary, shard_bytes):
    rng = random.Random(window)
    sources = [
        random_words(rng, length, vocabulary) for length in [*range(1, 16), 40, 90]
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(sources)]
    items += [
        items[15],
        (100, items[15][1]),
        (16, "É é x"),
        (None, "ONE"),
        (20, None),
        (21, "?!"),
    ]
    items += [(22, "ha " * 300)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Ha! " * 3000,
        " ".join(sources[-1][:7]),
        " ".join(sources[-1][7:14]),
    ]
    for _ in range(120):
        words = random_words(rng, rng.randint(0, 400), vocabulary)
        position = rng.randint(0, len(words))
        source = rng.choice(sources)
        words[position:position] = source[rng.choice([0, 0, 1]) : rng.randint(1, 120)]
        texts.append(
            "".join(rng.choice([w, w.upper()]) + rng.choice(" \n-_") for w in words)
        )
    docs = documents(spark, texts).coalesce(1)
    report = find_contamination(
        docs, benchmark(spark, items), window, shard_bytes=shard_bytes
    )
    actual = [tuple(row)[1:5] for row in report.sort("doc_id").collect()]
    assert actual == [reference_search(text, items, window) for text in texts]


def test_shift_table_prunes_most_positions_in_clean_text():
    rng = random.Random(1)
    (patterns,) = _compile_patterns(
        [" ".join(random_words(rng, 40)).encode() for _ in range(50)], 13
    )
    clean_words = Words([" ".join(random_words(rng, 20_000)).encode()])
    assert len(_find_candidate_ends(patterns, clean_words.hashes())) < 200


def test_drops_documents_at_five_percent_overlap(spark):
    rows = [
        (1, "hit " + "x " * 19),
        (2, "hit " + "x " * 20),
        (3, None),
        (3, None),
        (None, "x"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    clean_docs = drop_contaminated(
        docs, with_clashing_columns(benchmark(spark, [(0, "hit")]))
    )
    assert to_multiset(clean_docs) == {
        (*row, *CLASHING_COLUMNS): 1 for row in rows[1:3]
    }


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).count()
        == 0
    )
    report = find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    assert report.collect() == [(0, 2, 0, [], False, [])]


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    expected = run_reference_sql("benchmark_overlap", folder)
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(benchmark_overlap(spark, str(folder)), expected)


def test_counts_covered_words_without_expanding_ranges(spark):
    nested_adjacent_and_disjoint = [
        ("c", 0, 9),
        ("b", 2, 4),
        ("a", 10, 11),
        (None, 20, 20),
    ]
    huge_runs = [(str(item), item, 10**9 + item) for item in range(1000)]
    schema = "runs array<struct<item_id: string, first_word: long, last_word: long>>"
    df = create_small_table(
        spark, zip([[], nested_adjacent_and_disjoint, huge_runs]), schema
    )
    assert to_multiset(df.select(_count_covered_words("runs"))) == {
        (0,): 1,
        (13,): 1,
        (10**9 + 1000,): 1,
    }
