import random
from fractions import Fraction
from itertools import combinations

import pytest

from liveboard.llm import linking
from liveboard.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from liveboard.llm.linking import BucketJoin, Similarity, find_components
from liveboard.llm.lookups import BROADCAST_ROWS_CONF
from liveboard.llm.queries import near_duplicate_groups
from liveboard.sources.scratch import materialize
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    shingle_set,
    reference_components,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_tables_equal, to_multiset


def make_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts by cumulative random edits, so many pairs fall on each side of a threshold."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for length, vocab_size in [
        (6, 3),
        (12, 4),
        (40, 50),
        (60, 100_000),
        (150, 100_000),
        (900, 30),
    ]:
        variants = [random_words(rng, length, vocab_size)]
        for _ in range(30):
            num_edits = rng.randint(0, 2 + length // 40)
            variants.append(apply_random_edits(rng, rng.choice(variants), num_edits))
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return texts


def reference_similar_pairs(
    texts: list[str | None], length: int, threshold: str
) -> dict[tuple, tuple]:
    shingle_sets = [shingle_set(text, length) for text in texts]
    sizes = {
        (a, b): (len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    }
    return {
        pair: (overlap, union)
        for pair, (overlap, union) in sizes.items()
        if overlap and overlap >= Fraction(threshold) * union
    }


@pytest.mark.parametrize(
    "length, threshold, broadcast", [(3, "0.9", True), (5, "0.8", False)]
)
def test_groups_match_all_pairs_reference(
    spark, configure, monkeypatch, length, threshold, broadcast
):
    monkeypatch.setattr(linking, "_BLOCK_MEMBERS", 4)
    if not broadcast:
        configure(
            {BROADCAST_ROWS_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
    texts = make_near_duplicates(length)
    component_ids = reference_components(
        range(len(texts)), reference_similar_pairs(texts, length, threshold)
    )
    groups = find_similar_groups(
        documents(spark, texts), Similarity(length, float(threshold))
    )
    assert to_multiset(groups, "doc_id", "n_shingles", "component_id") == {
        (doc_id, len(shingle_set(text, length)), component_ids[doc_id]): 1
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("length, threshold", [(3, "0.9"), (2, "0.5")])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, length, threshold):
    texts = make_near_duplicates(7)
    shingle_sets = [shingle_set(text, length) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    classes, pairs = find_similar_pairs(
        documents(spark, texts), Similarity(length, float(threshold))
    )
    assert to_multiset(classes, "doc_id", "class_id") == dict.fromkeys(
        enumerate(class_ids), 1
    )
    assert to_multiset(pairs) == {
        (a, b, *sizes): 1
        for (a, b), sizes in reference_similar_pairs(texts, length, threshold).items()
        if (class_ids[a], class_ids[b]) == (a, b)
    }


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    verified_pairs = []
    original_verify = BucketJoin._verify

    def spy_verify(bucket_join, pairs):
        verified_pairs.extend(pairs.collect())
        return original_verify(bucket_join, pairs)

    monkeypatch.setattr(BucketJoin, "_verify", spy_verify)
    rng = random.Random(1)
    base_words = random_words(rng, 200)
    texts = [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(1500)]
    assert to_multiset(
        find_similar_groups(documents(spark, texts)), "component_id"
    ) == {(0,): len(texts)}
    assert len(verified_pairs) == len(set(verified_pairs)) < 10 * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    # With single-word shingles, documents 7 and 8 are exactly at the threshold and 9 is just below.
    rows = [
        (8, "a b c d e"),
        (7, "A b c d"),
        (7, "A b c d"),
        (9, "a b c e f"),
        (None, "g"),
    ]
    rows += [(1, None), (2, None), (3, ""), (4, "")]
    docs = with_clashing_columns(documents(spark, rows))
    expected = [(7, "A b c d"), (9, "a b c e f"), *rows[5:]]
    assert to_multiset(drop_near_duplicates(docs, Similarity(1))) == {
        (*row, *CLASHING_COLUMNS): 1 for row in expected
    }


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("task_links", [0, 1000])
def test_single_task_and_distributed_components_match_reference(spark, task_links):
    rng = random.Random(2)
    edges = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(70)]
    actual = find_components(
        create_small_table(spark, edges, "a long, b long"), materialize, task_links
    )
    expected = reference_components(range(-60, 61), edges).items()
    assert to_multiset(actual, "node", "component") == {
        (node, label): 1 for node, label in expected if node != label
    }


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    assert_tables_equal(
        near_duplicate_groups(spark, str(folder)),
        run_reference_sql("near_duplicate_groups", folder),
    )
