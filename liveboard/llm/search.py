"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Each dimension of a block of rows is a list sorted by value. The lists are scanned from both ends,
since a query weight may be positive or negative. The entries scanned so far give every row a lower
and an upper bound on its score, and a query terminates once no other row can beat its k-th best
(Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.operators.aggregates import top_n_per_group

# Number of queries evaluated together. Limits the size of the score bound matrices.
_QUERY_BATCH_SIZE = 64


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to floor(scale * x). Null if any is null, NaN or overflows a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: F.abs(x) < 2.0**63)
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Self-matches (same id) are excluded,
    and ties are broken by the smaller id. Rows with a null id, vector or component are ignored.
    Missing dimensions are treated as 0. Duplicate ids are deduplicated by keeping the greatest
    vector. A score that overflows a long raises an error.

    Both sides are hash-partitioned into blocks of about ``block_rows``, and each pair of a query
    block and a corpus block (a tile) is searched independently. Neither side is broadcast,
    regardless of the number of queries.
    """
    queries, corpus = _prepare_vectors(queries), _prepare_vectors(corpus)
    n_blocks = [max(math.ceil(df.count() / block_rows), 1) for df in (queries, corpus)]

    def assign_tiles(
        df: DataFrame, n_own_blocks: int, n_other_blocks: int
    ) -> DataFrame:
        block_expr = f"pmod(xxhash64(vec_id), {n_own_blocks}) AS own"
        return df.selectExpr(
            "*", block_expr, f"explode(sequence(0L, {n_other_blocks - 1})) AS other"
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    query_tiles = assign_tiles(queries, *n_blocks).selectExpr(
        "vec_id", "vector", "true AS asks", "own", "other"
    )
    corpus_tiles = assign_tiles(corpus, *reversed(n_blocks)).selectExpr(
        "vec_id", "vector", "false", "other", "own"
    )
    # Tiles are small but CPU-heavy, so adaptive query execution must not coalesce the partitions.
    n_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = query_tiles.union(corpus_tiles).repartition(n_partitions, "own", "other")
    candidates = tiles.groupBy("own", "other").applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


class _ValueBounds(NamedTuple):
    """Sum and difference of every value's lower and upper bounds at a given scan depth."""

    low_plus_high: np.ndarray
    high_minus_low: np.ndarray


def _iter_value_bounds(vectors: np.ndarray) -> Iterator[_ValueBounds]:
    """Scan the sorted lists from both ends, yielding bounds each time the unread range halves."""
    order = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, order, axis=0)
    known = np.zeros_like(vectors)
    is_seen = np.zeros(vectors.shape, bool)
    left, right = 0, len(vectors)
    while left < right:
        step = math.ceil((right - left) / 4)
        for entries in (slice(left, left + step), slice(right - step, right)):
            np.put_along_axis(known, order[entries], values[entries], axis=0)
            np.put_along_axis(is_seen, order[entries], True, axis=0)
        left, right = left + step, right - step
        low = np.where(is_seen, known, values[left - 1])
        high = np.where(is_seen, known, values[right])
        yield _ValueBounds(low + high, high - low)


def _select_top_k(
    queries: np.ndarray, bounds_by_depth: list[_ValueBounds], k: int
) -> np.ndarray:
    """Return the unordered indices of each query's top ``k`` rows. Ties go to the lower index."""
    n_rows = len(bounds_by_depth[0].low_plus_high)
    top_indices = np.empty((len(queries), k), np.int64)
    pending = np.arange(len(queries))
    candidates = np.arange(n_rows)
    for bounds in bounds_by_depth:
        # Scale the scores so the row index acts as a low-order tiebreaker, making them all unique.
        weights = queries[pending] * n_rows
        midpoint = weights @ bounds.low_plus_high[candidates].T - candidates
        margin = abs(weights) @ bounds.high_minus_low[candidates].T
        kth_lower_bound = np.partition(midpoint - margin, -k, axis=1)[:, -k, None]
        may_qualify = midpoint + margin >= kth_lower_bound
        done = may_qualify.sum(axis=1) == k
        top_indices[pending[done]] = candidates[may_qualify[done].nonzero()[1]].reshape(
            -1, k
        )
        if done.all():
            break
        pending = pending[~done]
        candidates = candidates[may_qualify[~done].any(axis=0)]
    return top_indices


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Zero-pad vectors into a matrix: float64 if all sums stay exact, otherwise Python integers."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if 8 * max_abs**2 * matrix.size < 2**53 else object)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    matrix = _to_padded_matrix(tile["vector"])
    query_ids = ids[is_query]
    queries = matrix[is_query]
    corpus_ids = ids[~is_query]
    corpus = matrix[~is_query]
    bounds_by_depth = list(_iter_value_bounds(corpus))
    # Fetch one extra result because a query may match itself.
    n_results = min(k + 1, len(corpus))
    top_indices, scores = np.zeros((2, len(queries), n_results), np.int64)
    for start in range(0, len(queries) if n_results else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        top_indices[batch] = _select_top_k(queries[batch], bounds_by_depth, n_results)
        scores[batch] = (corpus[top_indices[batch]] * queries[batch, None]).sum(axis=2)
    query_idx, result_idx = (corpus_ids[top_indices] != query_ids[:, None]).nonzero()
    columns = [
        query_ids[query_idx],
        corpus_ids[top_indices[query_idx, result_idx]],
        scores[query_idx, result_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])
