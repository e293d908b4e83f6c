"""Equi-joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config: the maximum row count that ``disable_broadcast_if_large`` lets Spark broadcast.
BROADCAST_ROWS_CONF = "spark.liveboard.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits them only if both sides come directly from a shuffle and nothing downstream relies on
    the join's partitioning. A side that was just aggregated on the same keys prevents this. Adding
    a key's hash to the join condition gives the join its own partitioning. Spark can still
    broadcast a small side.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [f"`{key}` = `{right_key}`" for key, right_key in right_keys.items()]
    key_field = left.schema[keys[0]]
    cast_right_key = f"try_cast(`{right_keys[key_field.name]}` AS {key_field.dataType.simpleString()})"
    conditions.append(f"hash(`{key_field.name}`) = hash({cast_right_key})")
    joined = left.join(
        right.withColumnsRenamed(right_keys), F.expr(" AND ".join(conditions)), how
    )
    return (
        joined
        if how in ("left_semi", "left_anti")
        else joined.drop(*right_keys.values())
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    An ``inner`` join also runs as a left join. Otherwise Spark could broadcast ``df``, and the task
    with the hot key's lookup row would hold a copy of that row in memory for every match.
    """
    if how == "left":
        return splittable_join(df, lookup, keys, "left")
    non_null_df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    joined = splittable_join(
        non_null_df, lookup.withColumn("_found", F.col(keys[0])), keys, "left"
    )
    return joined.filter(f"_found <=> `{keys[0]}`").drop("_found")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that is much larger in memory than on disk.

    Spark estimates a stored table's size from its files. Repeated strings and key-only data
    compress to almost nothing, and exploded rows are not counted at all.
    """
    return df.hint("merge")


def disable_broadcast_if_large(stored_df: DataFrame) -> DataFrame:
    """Count a stored table's rows and apply ``disable_broadcast`` if they exceed the limit."""
    max_rows = int(
        stored_df.sparkSession.conf.get(
            BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS)
        )
    )
    return stored_df if stored_df.count() <= max_rows else disable_broadcast(stored_df)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``. Null keys never match."""
    return splittable_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``, including rows with null keys."""
    return splittable_join(left, right.select(*keys).distinct(), keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
