"""Range operators: trailing time window joins and key range predicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from heapq import nlargest
from itertools import count, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.functions.times import ceil_period_index, to_interval, period_index
from liveboard.operators.joins import lookup_join

_SECOND = timedelta(seconds=1)
# Maximum number of buckets of adjacent key values used to compute key ranges.
_MAX_SEGMENTS = 2000


def join_trailing_window(
    windows: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    end_col: str,
    time_col: str,
    duration: timedelta,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Join each row of ``windows`` to partial aggregates of ``df`` for its key and time window.

    A window runs from ``end_col - duration`` to ``end_col``, inclusive, and ``end_col`` must hold
    whole seconds. ``aggregate_fn(df, group_cols)`` aggregates groups of rows. Each window is
    returned once per matching group, and together those groups cover its rows exactly once.

    A range join would pair every window of a hot key with every nearby row, so this uses a segment
    tree per key. The leaves are the seconds from the first window end to the last, and node ``n``
    has children ``2n`` and ``2n + 1``. A row is assigned to the few nodes that cover the window
    ends it contributes to, and a window looks up the nodes on the path from its leaf to the root.
    For most keys the tree is a single node.
    """
    windows = windows.withColumn("_second", period_index(end_col, _SECOND))
    trees = (
        windows.groupBy(*keys)
        .agg(F.min("_second").alias("_first"), F.max("_second").alias("_last"))
        .withColumn(
            "_height", F.expr("IF(_first = _last, 0, length(bin(_last - _first)))")
        )
        .withColumn("_leaves", F.expr("shiftleft(1L, _height)"))
    )
    interval_bounds = {
        "_from": ceil_period_index(time_col, _SECOND),
        "_to": period_index(F.col(time_col) + to_interval(duration), _SECOND),
    }
    intervals = lookup_join(df.withColumns(interval_bounds), trees, keys, "inner")
    node_keys = [*keys, "_node"]
    aggregates = aggregate_fn(
        _explode_to_tree_nodes(intervals).select(*df.columns, "_node"), node_keys
    )
    window_nodes = (
        lookup_join(windows, trees, keys, "inner")
        .withColumn("_level", F.expr("explode(sequence(0, _height))"))
        .withColumn("_node", F.expr("shiftright(_leaves + _second - _first, _level)"))
        .select(*windows.columns, "_node")
    )
    return lookup_join(window_nodes, aggregates, node_keys, "inner").drop(
        "_second", "_node"
    )


def _explode_to_tree_nodes(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the tree nodes it fully covers but whose parents it does not."""
    return (
        intervals.filter("_from <= _last AND _to >= _first")
        .selectExpr(
            "*",
            "_leaves + greatest(_from - _first, 0) AS _start",
            "_leaves + IF(_to >= _last, _leaves, _to - _first + 1) AS _stop",
        )
        .selectExpr(
            "*",
            "explode(sequence(IF(_stop - _start = _leaves, _height, 0), _height)) AS _level",
        )
        .selectExpr(
            "*",
            "shiftright(_start - 1, _level) + 1 AS _left",
            "shiftright(_stop, _level) AS _right",
        )
        .filter("_left < _right")
        .selectExpr(
            "*",
            "stack(2, _left, _left % 2, _right - 1, _right % 2) AS (_node, _unpaired)",
        )
        .filter("_unpaired = 1")
    )


def compute_key_ranges(
    df: DataFrame, key: str, most: int = 16
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges that tightly cover all values of an integer key.

    A filter on these ranges is pushed down to another table's scan, unlike a join with ``df``.
    """
    keyed = df.filter(F.col(key).isNotNull())
    for bits in count(6, step=6):
        bucket_bounds = keyed.groupBy(F.shiftright(key, min(bits, 63))).agg(
            F.min(key), F.max(key)
        )
        segments = sorted(row[1:] for row in bucket_bounds.take(_MAX_SEGMENTS + 1))
        if len(segments) <= _MAX_SEGMENTS:
            break
    if not segments:
        return []
    gaps = ((left[1], right[0]) for left, right in pairwise(segments))
    widest_gaps = sorted(nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    lower_bounds = [segments[0][0], *(gap_end for _, gap_end in widest_gaps)]
    upper_bounds = [*(gap_start for gap_start, _ in widest_gaps), segments[-1][1]]
    return list(zip(lower_bounds, upper_bounds, strict=True))


def build_range_predicate(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a portable SQL predicate that checks whether a column is in any of the ranges."""
    conditions = (f"({column} >= {low} AND {column} <= {high})" for low, high in ranges)
    return " OR ".join(conditions) or "1 = 0"
