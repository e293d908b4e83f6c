"""A full refresh cycle, which computes the next board from the previous board and the sources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.operators.filters import empty_to_null
from liveboard.operators.mutations import (
    INSERTED,
    UPDATED,
    mark_conflicts,
    split_conflicts,
)
from liveboard.plans import collect, merge
from liveboard.schemas import BOARD, CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import Materializer, materialize_all, recompute
from liveboard.sources.tables import Sources


class CycleResult(NamedTuple):
    """The new board and the collected call rows rejected as conflicts, with their reason."""

    board: DataFrame
    conflicts: DataFrame


def run_cycle(
    board: DataFrame,
    sources: Sources,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    materializer: Materializer = recompute,
) -> CycleResult:
    """Collect, merge and evict, using ``as_of`` as the time for every step. This is idempotent.

    A call's details, comments and unit count stop updating once the call is older than their
    respective lookbacks. Calls usually close after that, so most are evicted by expiry.
    """
    collected = materialize_all(materializer, *collect_rows(sources, as_of, settings))
    return merge_and_evict(board, collected, as_of, settings)


def collect_rows(
    sources: Sources, as_of: datetime, settings: Settings
) -> list[DataFrame]:
    """Return the recent calls, their comment digests and their unit counts."""
    events, locations, lines, unit_history = sources
    return [
        collect.recent_calls(events, locations, as_of, settings),
        collect.comment_digests(events, lines, as_of, settings),
        collect.arrived_unit_counts(events, unit_history, as_of, settings),
    ]


def merge_and_evict(
    board: DataFrame,
    collected: Sequence[DataFrame],
    as_of: datetime,
    settings: Settings,
) -> CycleResult:
    """Run the second half of a cycle on the output of ``collect_rows``. No sources are needed."""
    merged, conflicts = _merge_all(empty_to_null(board), *collected)
    return CycleResult(
        merge.evict_expired(merge.evict_closed(merged), as_of, settings), conflicts
    )


def cycle_changes(
    board: DataFrame,
    sources: Sources,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    materializer: Materializer = recompute,
) -> DataFrame:
    """Return the inserts, updates and deletes that a cycle makes.

    Each row carries its before image through the merges, because diffing two boards by key would
    mismatch rows with duplicate or null keys.
    """
    tracked_board = empty_to_null(board).withColumn("before", F.struct(*BOARD.names))
    merged, _ = _merge_all(
        tracked_board,
        *materialize_all(materializer, *collect_rows(sources, as_of, settings)),
    )
    column_diffs = [
        F.expr(f"IF({name} <=> before.{name}, NULL, '{name}')") for name in BOARD.names
    ]
    changed_columns = F.concat_ws(",", *column_diffs)
    eviction_reason = F.when(merge.is_closed(), "closed").when(
        merge.is_expired(as_of, settings), "expired"
    )
    change_type = (
        F.when(F.col("before").isNull(), F.when(eviction_reason.isNull(), INSERTED))
        .when(eviction_reason.isNotNull(), eviction_reason)
        .when(changed_columns != "", UPDATED)
    )
    return (
        merged.withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
        .withColumn(
            "changed_columns", F.when(F.col("change_type") == UPDATED, changed_columns)
        )
        .select(*CALL_KEY, "change_type", "changed_columns")
    )


def _merge_all(
    board: DataFrame, calls: DataFrame, digests: DataFrame, unit_counts: DataFrame
) -> CycleResult:
    mergeable_calls, conflicts = split_conflicts(mark_conflicts(calls, CALL_KEY))
    board = merge.merge_calls(board, mergeable_calls)
    board = merge.merge_comments(board, digests)
    board = merge.merge_unit_counts(board, unit_counts)
    return CycleResult(board, conflicts)
