import math
import random

import numpy as np
import pytest

from liveboard.llm.queries import nearest_embeddings
from liveboard.llm.search import (
    _iter_value_bounds,
    _select_top_k,
    quantize,
    top_inner_products,
)
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import run_reference_sql, with_clashing_columns
from tests.support import assert_tables_equal, to_multiset


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_table(spark, rows, "vec_id long, vector array<long>")
    )


def reference_search(queries, rows, k):
    results = {}
    for query_id, query in queries:
        candidates = [(vec_id, row) for vec_id, row in rows if vec_id != query_id]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, row)), vec_id)
            for vec_id, row in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            results[query_id, rank, vec_id, -neg_score] = 1
    return results


@pytest.mark.parametrize(
    "largest, block_rows", [(1, 25), (300, 25), (300, 1000), (10**9, 1000)]
)
def test_top_k_matches_brute_force(spark, largest, block_rows):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 3, 6, 6, 6]))
            ],
        )
        for vec_id in range(-20, 100)
    ]
    result_df = top_inner_products(
        vectors(spark, rows[::3]), vectors(spark, rows), 5, block_rows
    )
    assert to_multiset(result_df) == reference_search(rows[::3], rows, 5)


def test_top_k_stops_early_when_no_unseen_row_can_qualify():
    rows = np.random.default_rng(1).integers(-5, 5, (1000, 8)).astype(float)
    rows[[7, 70, 700]] = 100
    first_bounds, *_ = _iter_value_bounds(rows)
    assert sorted(_select_top_k(np.ones((1, 8)), [first_bounds, None], 3)[0]) == [
        7,
        70,
        700,
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3, 4]), (3, [0, 0])]
    ignored_rows = [(None, [9, 9]), (4, None), (5, [9, None]), (1, [1, 2]), (2, [2, 9])]
    df = vectors(spark, valid_rows + ignored_rows)
    assert to_multiset(top_inner_products(df, df, 5, block_rows=1)) == reference_search(
        valid_rows, valid_rows, 5
    )


def test_handles_empty_tables(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for queries_df, vectors_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert top_inner_products(queries_df, vectors_df, 5).collect() == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    df = create_small_table(spark, zip(rows), "embedding array<float>")
    actual = [vector for (vector,) in df.select(quantize("embedding", 256)).collect()]
    assert actual == [[128, -1], [], *[None] * 5]


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    assert_tables_equal(
        nearest_embeddings(spark, str(source_dir)),
        run_reference_sql("nearest_embeddings", source_dir),
    )
