"""Join documents with materialized numeric lookup tables while shuffling as little text as possible."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Session config: the maximum number of narrow numeric rows to broadcast.
BROADCAST_ROWS_CONF = "spark.liveboard.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000
# A Bloom filter cell is one long, in which each id sets three bits. At 4 ids per cell the false
# positive rate is about 1%. At 32 it is about 50%, and the filter is no longer worthwhile.
_IDS_PER_CELL, _MOST_IDS_PER_CELL = 4, 32


def broadcast_if_small(
    lookup: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if its row count is within the limit.

    If ``lookup`` aggregates another table's rows into arrays, pass that table as ``sized_by``.
    """
    return F.broadcast(lookup) if _is_broadcastable(lookup, sized_by) else lookup


def join_by_id(
    docs: DataFrame,
    lookup: DataFrame,
    how: Literal["inner", "left", "left_anti"],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``docs.join(lookup, "doc_id", how)`` for a materialized ``lookup`` with unique ids.

    If the lookup is too large to broadcast, a Bloom filter of its ids is broadcast instead, and
    only documents that pass the filter are shuffled. If the ids would saturate even the largest
    filter, this falls back to a plain shuffle join. All strategies return the same rows.
    """
    if _is_broadcastable(lookup, sized_by):
        return docs.join(F.broadcast(lookup), "doc_id", how)
    num_ids = lookup.count()
    cells = min(num_ids // _IDS_PER_CELL + 1, _get_broadcast_limit(lookup))
    if num_ids > cells * _MOST_IDS_PER_CELL:
        return docs.join(lookup, "doc_id", how)
    candidates, unmatched = split_by_bloom_filter(docs, lookup, cells)
    joined = candidates.join(lookup, "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame, cells: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose id may be in ``lookup`` and those whose id definitely is not.

    The documents are not shuffled, and at most ``cells`` rows of two longs are broadcast.
    """
    hash_sql = "xxhash64(bigint(doc_id))"
    cell_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {cells})")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bitmask = F.expr(" | ".join(bit_exprs))
    bloom = lookup.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = docs.join(F.broadcast(bloom), cell_index == F.col("_cell"), "left")
    may_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in the materialized table ``excluded``."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return join_by_id(rows, excluded.select("doc_id"), "left_anti").select("row.*")


def attach_spans(
    docs: DataFrame, spans: DataFrame, how: Literal["inner", "left"]
) -> DataFrame:
    """Add each document's rows from the materialized table ``spans`` as the sorted array ``spans``."""
    span = F.struct(*spans.drop("doc_id").columns)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return join_by_id(docs, spans_by_doc, how, sized_by=spans)


def _get_broadcast_limit(lookup: DataFrame) -> int:
    return int(
        lookup.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )


def _is_broadcastable(lookup: DataFrame, sized_by: DataFrame | None) -> bool:
    return (lookup if sized_by is None else sized_by).count() <= _get_broadcast_limit(
        lookup
    )
