"""Repair a legacy board table that contains duplicate rows, conflicting rows and null keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import empty_to_null, filter_complete
from liveboard.operators.joins import lookup_join, disable_broadcast
from liveboard.operators.mutations import DUPLICATE_KEY, NULL_KEY, any_null
from liveboard.schemas import ADDRESS, BOARD, CALL_KEY

REPEATED_ROW = "repeated_row"
# Prefer the latest update. The remaining columns are only deterministic tie-breakers.
_PREFERENCE_COLUMNS = (
    "udts",
    "ag_id",
    "tycod",
    "sub_tycod",
    "xdts",
    *ADDRESS,
    "esz",
    "comments",
    "unit_count",
)


def get_latest_rows(board: DataFrame, key: Sequence[str] = CALL_KEY) -> DataFrame:
    """Return the most recently updated row for each call."""
    return max_row_per_group(
        empty_to_null(filter_complete(board, key)), key, _PREFERENCE_COLUMNS
    )


def deduplicate_board(board: DataFrame) -> DataFrame:
    """Keep the latest row per call, with the number of discarded rows in ``rows_dropped``."""
    dropped_counts = board.groupBy(*CALL_KEY).agg(
        (F.count("*") - 1).alias("rows_dropped")
    )
    return (
        get_latest_rows(board)
        .join(dropped_counts, list(CALL_KEY))
        .select(*BOARD.names, "rows_dropped")
    )


def find_removed_rows(board: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return each distinct row the repair removed, with its ``reason`` and number of ``copies``."""
    row_struct = F.struct(*BOARD.names)
    row_counts = empty_to_null(board).groupBy(BOARD.names).count()
    retained = disable_broadcast(repaired.select(*CALL_KEY, row_struct.alias("best")))
    joined = lookup_join(row_counts, retained, CALL_KEY)
    is_retained = row_struct.eqNullSafe(F.col("best"))
    reason = (
        F.when(any_null(CALL_KEY), NULL_KEY)
        .when(is_retained, REPEATED_ROW)
        .otherwise(DUPLICATE_KEY)
    )
    copies = F.col("count") - is_retained.cast("long")
    return joined.select(
        *BOARD.names, reason.alias("reason"), copies.alias("copies")
    ).filter("copies > 0")
