"""Skew-aware running totals, lag/lead and as-of joins that never sort a hot key in a single task.

A window shuffles all rows of a key to one task, so rows are first counted per key. Non-hot keys
use a regular window. Rows of hot keys are range-partitioned into ordered segments; each segment
runs its own window, and the result is combined with one-row summaries of the other segments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liveboard.operators.joins import lookup_join, splittable_join, union_all
from liveboard.operators.ranges import compute_key_ranges, build_range_predicate
from liveboard.sources.scratch import Materializer, materialize

# Session config: a key with more rows than this threshold is treated as hot.
HOT_KEY_ROWS_CONF = "spark.liveboard.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

SortOrder = Sequence[Column | str]


class SegmentedWindowFunction(NamedTuple):
    """A window function over ``value`` that can be evaluated segment by segment."""

    value: Column
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a whole segment into a single value.
    summarize: Callable[[str], Column]
    # Combines a row's segment-local result with the value carried over from the other segments.
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(amount: Column) -> SegmentedWindowFunction:
    """Return the sum of ``amount`` over the key's preceding rows, or 0 if there are none."""
    return SegmentedWindowFunction(
        amount,
        over=lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summarize=F.sum,
        combine=lambda local_sum, offset: local_sum + offset,
    )


def last_preceding(value: Column) -> SegmentedWindowFunction:
    """Return the last non-null ``value`` among the key's preceding rows."""
    return SegmentedWindowFunction(
        value,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda name: F.max_by(
            name, F.when(F.col(name).isNotNull(), F.col("_position"))
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> SegmentedWindowFunction:
    """Return ``value`` from the key's next row. ``value`` must never be null."""
    return SegmentedWindowFunction(
        value,
        over=lambda name, window: F.lead(name).over(window),
        summarize=lambda name: F.min_by(name, "_position"),
        combine=F.coalesce,
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Mapping[str, SegmentedWindowFunction],
    sized_by: DataFrame | None = None,
    distinct: bool = False,
    keep: Materializer | None = None,
) -> DataFrame:
    """Add window ``columns``, partitioned by ``keys`` and sorted by ``order_by``.

    ``sized_by`` is a cheaper DataFrame with similar row counts per key, such as the scan that
    ``df`` derives from. It is used to detect hot keys and affects performance, never the result.

    ``distinct`` drops exact duplicates first, with no extra shuffle for non-hot keys. ``keys`` and
    ``order_by`` must then cover all columns. ``keep`` materializes the key counts so that they are
    computed only once.
    """

    def apply_regular_window(input_df: DataFrame) -> DataFrame:
        input_df = _deduplicate_ties(input_df, keys, order_by) if distinct else input_df
        return _apply_window(input_df, keys, order_by, columns).select(output_columns)

    output_columns = [*df.columns, *columns]
    hot_keys = _detect_hot_keys(df if sized_by is None else sized_by, keys, keep)
    df = df.withColumns(
        {_input_column_name(name): func.value for name, func in columns.items()}
    )
    if hot_keys is None:
        return apply_regular_window(df)
    hashed_df = df.withColumn("_key", _hash_keys(df, keys))
    non_hot_df = splittable_join(hashed_df, hot_keys.hashes, ["_key"], "left_anti")
    hot_df = splittable_join(hashed_df, hot_keys.hashes, ["_key"], "left_semi")
    if _is_single_bigint_key(df, keys):
        # Unlike the join, the range predicate is pushed down, so the scan skips data with no hot keys.
        key = f"`{keys[0]}`"
        range_predicate = build_range_predicate(
            key, compute_key_ranges(hot_keys.hashes, "_key")
        )
        hot_df = hot_df.filter(f"{key} IS NULL OR {range_predicate}")
    if distinct:
        hot_df = hot_df.distinct()
    hot_df = _apply_segmented_window(hot_df, keys, order_by, columns, hot_keys.segments)
    return apply_regular_window(non_hot_df).unionByName(hot_df.select(output_columns))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    forward: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the ``value`` of its key's latest version at or before the row's ``time``.

    With ``forward``, use the first version at or after that time. Both sides must use the same
    time column name, and ties on time resolve to the greatest value. The sides are unioned and
    sorted, so no row-version pairs are generated. A null key or time never matches.
    """
    valid_versions = versions.select(
        *keys, time, F.col(value).alias("_version")
    ).dropna()
    time_order = F.desc_nulls_first(time) if forward else F.asc_nulls_first(time)
    order_by = [time_order, F.asc_nulls_last("_version")]
    window_columns = {value: last_preceding(F.col("_version"))}
    timeline = with_window_columns(
        union_all([df, valid_versions]), keys, order_by, window_columns, sized_by
    )
    return timeline.filter(F.col("_version").isNull()).drop("_version")


class _HotKeyInfo(NamedTuple):
    hashes: DataFrame
    segments: int


def _is_single_bigint_key(df: DataFrame, keys: Sequence[str]) -> bool:
    return [dtype for _, dtype in df.select(*keys).dtypes] == ["bigint"]


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null hash of the keys. A single bigint key is used as its own hash."""
    return (
        F.coalesce(keys[0], F.lit(0))
        if _is_single_bigint_key(df, keys)
        else F.xxhash64(*keys)
    )


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], keep: Materializer | None = None
) -> _HotKeyInfo | None:
    conf = df.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
    hot_key_counts = (
        df.groupBy(_hash_keys(df, keys).alias("_key"))
        .count()
        .filter(F.col("count") > threshold)
    )
    if keep:
        hot_key_counts = keep(hot_key_counts)
    if not (hot_row_count := hot_key_counts.agg(F.sum("count")).first()[0]):
        return None
    num_segments = min(
        math.ceil(hot_row_count / threshold),
        int(conf.get("spark.sql.shuffle.partitions")),
    )
    hashes = hot_key_counts.select("_key")
    return _HotKeyInfo(hashes if keep else materialize(hashes), num_segments)


def _input_column_name(name: str) -> str:
    return f"_input_of_{name}"


def _deduplicate_ties(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_first = F.rank().over(window) == F.row_number().over(window)
    return df.withColumn("_first", is_first).filter("_first").drop("_first")


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Mapping[str, SegmentedWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: func.over(_input_column_name(name), window)
            for name, func in columns.items()
        }
    )


def _apply_segmented_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    columns: Mapping[str, SegmentedWindowFunction],
    num_segments: int,
) -> DataFrame:
    # The input partition ID breaks ties, so even large runs of identical rows are split. Segments
    # are materialized because their boundaries are sampled and would differ between evaluations.
    position_columns = {
        "_segment": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    segments = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_segments, *keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(position_columns)
    )
    segment_keys = [*keys, "_segment"]
    summaries = segments.groupBy(segment_keys).agg(
        *(
            func.summarize(_input_column_name(name)).alias(_input_column_name(name))
            for name, func in columns.items()
        )
    )
    carryover = _apply_window(summaries, keys, ["_segment"], columns).select(
        F.struct(*segment_keys).alias("_carried_into"),
        F.struct(*columns).alias("_carried"),
    )
    local_results = _apply_window(
        segments.repartitionById(num_segments, "_segment"),
        segment_keys,
        ["_position"],
        columns,
    )
    keyed_results = local_results.withColumn("_carried_into", F.struct(*segment_keys))
    # Materializing the summaries gives Spark their size, so it can broadcast them if they are small.
    joined = lookup_join(keyed_results, materialize(carryover), ["_carried_into"])
    return joined.withColumns(
        {
            name: func.combine(F.col(name), F.col("_carried")[name])
            for name, func in columns.items()
        }
    )
