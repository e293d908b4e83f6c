"""MERGE and DELETE for immutable tables. Each operation returns a new DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.operators.joins import anti_join, lookup_join, union_all

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    action: str | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Overwrite ``columns`` of every target row whose key is in the source, even with nulls.

    Null keys never match, and unmatched source rows are ignored. ``action`` names an optional
    output column set to ``updated`` or ``kept``. The job fails if different source rows share a
    key; disable ``check_keys`` when the source is already guaranteed to have one row per key.
    """
    if check_keys:
        source = _deduplicate_by_key(source.select(*keys, *columns), keys)
    joined = lookup_join(
        target, source.select(*keys, F.struct(*columns).alias("_new")), keys
    )
    select_exprs = {name: f"`{name}`" for name in target.columns}
    select_exprs |= {
        name: f"IF(_new IS NULL, `{name}`, _new.`{name}`)" for name in columns
    }
    if action:
        select_exprs[action] = f"IF(_new IS NULL, '{KEPT}', '{UPDATED}')"
    return joined.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in select_exprs.items())
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    action: str | None = None,
    check_keys: bool = True,
) -> DataFrame:
    """Apply ``update_matched`` to all source columns and insert the unmatched source rows.

    Target-only columns are preserved on update and null on insert. This uses a left join and an
    anti join because a full outer join supports neither broadcasting nor skew splitting.
    """
    if check_keys:
        null_key_rows = source.filter(any_null(keys)).distinct()
        source = _deduplicate_by_key(source, keys).unionByName(null_key_rows)
    columns = [name for name in source.columns if name not in keys]
    updated = update_matched(target, source, keys, columns, action, check_keys=False)
    inserted = anti_join(source, target, keys)
    if action:
        inserted = inserted.withColumn(action, F.lit(INSERTED))
    return union_all([updated, inserted])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete rows where the predicate is true. Rows where it is null are retained."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def mark_conflicts(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a conflict ``reason`` column to deduplicated rows. It is null for mergeable rows."""
    key_counts = (
        source.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    joined = lookup_join(source, key_counts.filter("_rows > 1"), keys)
    reason = F.when(any_null(keys), NULL_KEY).when(F.col("_rows") > 1, DUPLICATE_KEY)
    return joined.select(*source.columns, reason.alias("reason"))


def split_conflicts(marked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``mark_conflicts`` into mergeable rows and conflicting rows."""
    is_mergeable = F.col("reason").isNull()
    return marked_df.filter(is_mergeable).drop("reason"), marked_df.filter(
        ~is_mergeable
    )


def merge_conflicts(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows that have a null or duplicate key, with their ``reason``."""
    return split_conflicts(mark_conflicts(source.distinct(), keys))[1]


def _deduplicate_by_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    row = F.struct(*source.columns)
    keyed = source.dropna(subset=list(keys))
    min_max = keyed.groupBy(*keys).agg(
        F.min(row).alias("_least"), F.max(row).alias("_greatest")
    )
    message = F.concat(
        F.lit("different source rows share the key "), F.to_json(F.struct(*keys))
    )
    # Assert inside a filter, because the optimizer would prune the check from an unused column.
    rows_match = F.assert_true(F.col("_least") == F.col("_greatest"), message).isNull()
    return min_max.filter(rows_match).select("_least.*")
