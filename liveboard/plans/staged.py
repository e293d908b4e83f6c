"""Run the cycle as eleven separate steps through staging tables, logging row counts per step.

Produces the same board as ``run_cycle`` but materializes every intermediate result. Use it to debug
unexpected or missing rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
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
from liveboard.plans.boards import BoardStore
from liveboard.plans.cycle import CycleResult, collect_rows
from liveboard.schemas import CALL_KEY, CALLS, DIGESTS, UNIT_COUNTS
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.files import SharedPath
from liveboard.sources.scratch import keeping, materialize, scratch_root, working_folder
from liveboard.sources.staging import StagingTable
from liveboard.sources.tables import Sources, create_small_table

_STEP_LOG_SCHEMA = (
    "step_no int, step_name string, "
    "rows_inserted bigint, rows_updated bigint, rows_deleted bigint, rows_after bigint"
)


class StagingTables(NamedTuple):
    calls: StagingTable
    digests: StagingTable
    unit_counts: StagingTable


def staging_tables(folder: SharedPath, settings: Settings = DEFAULTS) -> StagingTables:
    """Return the three staging tables in ``folder``, using the table names from ``settings``."""
    schemas = {"calls": CALLS, "digests": DIGESTS, "unit_counts": UNIT_COUNTS}
    return StagingTables(
        *(
            StagingTable(folder, settings.name_of(name), schema)
            for name, schema in schemas.items()
        )
    )


class _StepMetrics(NamedTuple):
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    after: int = 0


class _StagedCycleRun:
    """State of one staged cycle. Each step modifies one table and reports its row counts."""

    def __init__(self, store: BoardStore, board: DataFrame, folder: SharedPath):
        self.board = empty_to_null(board)
        self.conflicts: DataFrame | None = None
        self.log: list[tuple] = []
        self._store = store
        self._folder = folder

    def step(self, name: str, step_fn: Callable[..., _StepMetrics], *args) -> None:
        step_no = len(self.log) + 1
        with self._store.reporting(f"step {step_no} ({name})"):
            self.log.append((step_no, name, *step_fn(*args)))

    def stage(self, table: StagingTable, df: DataFrame) -> _StepMetrics:
        row_count = table.append(df).count()
        return _StepMetrics(inserted=row_count, after=row_count)

    def merge_calls(self, table: StagingTable) -> _StepMetrics:
        mergeable, conflicts = split_conflicts(mark_conflicts(table.read(), CALL_KEY))
        self.conflicts = materialize(conflicts, self._folder / "conflicts")
        return self._store_merged(merge.merge_calls(self.board, mergeable, "action"))

    def update(
        self, merge_fn: Callable[..., DataFrame], table: StagingTable
    ) -> _StepMetrics:
        return self._store_merged(merge_fn(self.board, table.read(), "action"))

    def purge(self, table: StagingTable) -> _StepMetrics:
        rows_before = table.read().count()
        rows_after = table.truncate().count()
        return _StepMetrics(deleted=rows_before - rows_after, after=rows_after)

    def evict(self, evict_fn: Callable[[DataFrame], DataFrame]) -> _StepMetrics:
        rows_before = self.board.count()
        self.board = evict_fn(self.board)
        rows_after = self.board.count()
        return _StepMetrics(deleted=rows_before - rows_after, after=rows_after)

    def _store_merged(self, board: DataFrame) -> _StepMetrics:
        materialized = materialize(board, self._folder / f"board-{len(self.log) + 1}")
        self.board = materialized.drop("action")
        action_counts = (
            F.count_if(F.col("action") == action) for action in (INSERTED, UPDATED)
        )
        inserted, updated, rows_after = materialized.agg(
            *action_counts, F.count("*")
        ).first()
        return _StepMetrics(inserted, updated, after=rows_after)


def run_staged_cycle(
    store: BoardStore,
    board: DataFrame,
    sources: Sources,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the steps, publish the board if all succeeded, and return one log row per step.

    A failure raises a ``CycleError`` that names the step. Each run has its own staging tables, so
    rows left over from an aborted run can never be merged by a later one.
    """
    spark = board.sparkSession
    with working_folder(scratch_root(spark)) as folder, keeping(spark) as materializer:
        with store.reporting("finding the recent calls"):
            recent = collect.prune_sources(sources, as_of, settings, materializer)
            new_calls, new_digests, new_counts = collect_rows(recent, as_of, settings)
            calls_table, digests_table, counts_table = staging_tables(folder)
        run = _StagedCycleRun(store, board, folder)
        run.step("collect_calls", run.stage, calls_table, new_calls)
        run.step("collect_comments", run.stage, digests_table, new_digests)
        run.step("collect_counts", run.stage, counts_table, new_counts)
        run.step("merge_calls", run.merge_calls, calls_table)
        run.step("merge_comments", run.update, merge.merge_comments, digests_table)
        run.step("merge_counts", run.update, merge.merge_unit_counts, counts_table)
        run.step("purge_calls", run.purge, calls_table)
        run.step("purge_comments", run.purge, digests_table)
        run.step("purge_counts", run.purge, counts_table)
        run.step("evict_closed", run.evict, merge.evict_closed)
        evict_expired = partial(merge.evict_expired, as_of=as_of, settings=settings)
        run.step("evict_expired", run.evict, evict_expired)
        with store.reporting(f"publishing the board of {as_of}"):
            store.publish(CycleResult(run.board, run.conflicts), as_of)
    return create_small_table(spark, run.log, _STEP_LOG_SCHEMA)
