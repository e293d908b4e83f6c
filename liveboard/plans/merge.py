"""The merge phase of a cycle: upserts, updates and deletes applied to the board.

Every step expects a board with empty strings already converted to null, and passes extra columns
through. ``action`` names an optional column that records the merge action applied to each row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.functions.text import truncate_text
from liveboard.functions.times import COMPACT_DIGITS, format_compact, time_cutoff
from liveboard.operators.joins import disable_broadcast
from liveboard.operators.mutations import delete_where, update_matched, upsert
from liveboard.schemas import CALL_KEY
from liveboard.settings import DEFAULTS, Settings


def merge_calls(
    board: DataFrame, calls: DataFrame, action: str | None = None
) -> DataFrame:
    """Upsert conflict-free calls. Matched rows keep their comments and unit count."""
    return upsert(board, calls, CALL_KEY, action, check_keys=False)


def merge_comments(
    board: DataFrame, digests: DataFrame, action: str | None = None
) -> DataFrame:
    """Update the comments of rows that have a matching digest."""
    updates = disable_broadcast(digests)
    return update_matched(
        board, updates, CALL_KEY, ["comments"], action, check_keys=False
    )


def merge_unit_counts(
    board: DataFrame, counts: DataFrame, action: str | None = None
) -> DataFrame:
    """Update the unit count of rows that match ``counts`` on call key and agency."""
    join_keys = [*CALL_KEY, "ag_id"]
    return update_matched(
        board, counts, join_keys, ["unit_count"], action, check_keys=False
    )


def is_closed() -> Column:
    """Return whether a call has a non-null closing time, even if it is not a valid timestamp."""
    return F.col("xdts").isNotNull()


def is_expired(as_of: datetime | str, settings: Settings = DEFAULTS) -> Column:
    """Return whether a call is older than the retention period, or null if it has no timestamp."""
    cutoff = format_compact(time_cutoff(as_of, settings.retention))
    return truncate_text("ad_ts", COMPACT_DIGITS) < cutoff


def evict_closed(board: DataFrame) -> DataFrame:
    return delete_where(board, is_closed())


def evict_expired(
    board: DataFrame, as_of: datetime | str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete calls that have expired at ``as_of``, which is a datetime or a column name."""
    return delete_where(board, is_expired(as_of, settings))
