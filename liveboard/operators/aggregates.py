"""Grouping operators. Each reduces groups before the shuffle or collects a bounded subset."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveboard.operators.mutations import delete_where
from liveboard.operators.sequences import SortOrder, sum_preceding, with_window_columns

# Salt buckets per group in ``select_leading_rows``. Each emits enough text to fill ``max_length``.
_NUM_SALTS = 1 << 16
# The largest rank limit that Spark applies map-side with its default configuration.
_MAP_SIDE_RANK_LIMIT = 1000


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop identical rows, treating nulls as equal. Distinct rows that share a key are kept."""
    return df.distinct()


def count_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Return the exact count of distinct non-null values per group as ``output_column``."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(output_column))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark ranks within each map task first and shuffles only that task's top rows, so no single task
    receives all rows of a hot key. By default this optimization applies for ``n`` up to 1,000.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= n)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group. Nulls rank lowest."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def collect_sorted_list(value: Column | str, *order: Column | str) -> Column:
    """Collect a group into an array sorted by ``order``. The caller must bound the group size."""
    item = (F.col(value) if isinstance(value, str) else value).alias("_item")
    return F.sort_array(F.collect_list(F.struct(*order, item)))["_item"]


def collect_ordered(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order: SortOrder,
    chunk_size: int = 1000,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Collect each group's values, including duplicates, into ordered ``items`` arrays.

    Groups larger than ``chunk_size`` are split across rows, numbered from 1 in ``chunk_no``.
    """
    indexed = with_window_columns(
        df, keys, order, {"_index": sum_preceding(F.lit(1))}, sized_by
    )
    chunk_no = F.expr(f"_index div {chunk_size} + 1").alias("chunk_no")
    return indexed.groupBy(*keys, chunk_no).agg(
        collect_sorted_list(column, "_index").alias("items")
    )


def max_texts_within(max_length: int, separator: str) -> int:
    """Return how many non-empty strings can contribute to ``max_length`` code points when joined."""
    return (max_length + 2 * len(separator)) // (1 + len(separator))


def select_leading_rows(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order: SortOrder,
    max_length: int,
    separator: str,
    sum_columns: Sequence[str] = (),
    sort_by_key: bool = False,
    is_hot: Column | None = None,
) -> DataFrame:
    """Return the rows that form the first ``max_length`` code points of each group's joined text.

    Rows are numbered in the ``place`` column. Text must not be null or empty. Adding rows to a
    group can only displace others, so the result can replace the full group in any later merge.
    ``sum_columns`` hold the total for the whole group in its first row and null in the others.

    To handle skew, groups are first salted by input partition and truncated per salt, so no task
    receives all rows of a hot key. Without ``sum_columns``, which need every row, most of those
    rows are pruned before the shuffle. ``is_hot`` restricts salting to matching rows, saving a
    shuffle for the rest. It affects only performance, never the result.

    With ``sort_by_key``, the partial results are range-partitioned by key, so the output needs no
    further sort.
    """

    def truncate_groups(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*order)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        width = F.length(column) + len(separator)
        sums = {name: F.sum(name).over(full_window) for name in sum_columns}
        with_offsets = input_df.withColumns(
            {"_end": F.sum(width).over(running_window), **sums}
        )
        ranked = top_n_per_group(
            with_offsets,
            group_keys,
            order,
            max_texts_within(max_length, separator),
            "place",
        )
        truncated = ranked.filter(
            F.col("_end") - width - len(separator) < max_length
        ).drop("_end")
        return truncated.withColumns(
            {name: F.expr(f"IF(place = 1, `{name}`, NULL)") for name in sum_columns}
        )

    hot_df = df if is_hot is None else df.filter(is_hot)
    salted_df = hot_df.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
    salted_keys = [*keys, "_salt"]
    if not sum_columns:
        salted_df = _prune_map_side(
            salted_df, salted_keys, column, order, max_length, separator
        )
    partial_df = truncate_groups(salted_df, salted_keys).select(df.columns)
    if is_hot is not None:
        partial_df = partial_df.unionByName(delete_where(df, is_hot))
    return truncate_groups(
        partial_df.repartitionByRange(*keys) if sort_by_key else partial_df, keys
    )


def _prune_map_side(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    order: SortOrder,
    max_length: int,
    separator: str,
) -> DataFrame:
    """In each map task, drop long strings preceded by enough other long ones to fill the limit.

    A string is long if fewer than ``_MAP_SIDE_RANK_LIMIT`` strings of its length fill
    ``max_length``, so no session config is needed. Rows with short strings have their values moved
    to temporary columns and the originals set to null, so they tie for first rank and are all kept.
    """
    min_width = math.ceil((max_length + len(separator)) / (_MAP_SIDE_RANK_LIMIT - 1))
    is_long = F.length(column) + len(separator) >= min_width
    temp_columns = {name: f"_spare_{name}" for name in df.columns if name not in keys}
    masked_df = df.select(
        *keys,
        is_long.alias("_long"),
        *(F.when(is_long, F.col(name)).alias(name) for name in temp_columns),
        *(
            F.when(~is_long, F.col(name)).alias(temp_name)
            for name, temp_name in temp_columns.items()
        ),
    )
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_long", *order))
    pruned_df = masked_df.withColumn("_rank", rank).filter(
        F.col("_rank") <= _MAP_SIDE_RANK_LIMIT
    )
    restored_columns = {
        name: F.coalesce(name, temp_name) for name, temp_name in temp_columns.items()
    }
    return pruned_df.withColumns(restored_columns).select(df.columns)
