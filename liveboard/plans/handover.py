"""Run the cycle as three separate jobs that exchange data through persistent staging tables.

The jobs share only ``target``, which holds the staging tables and the board versions. Run them in
order: collect, merge, purge. Rows that are not purged are merged again. Each job is safe to retry.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liveboard.operators.mutations import mark_conflicts, split_conflicts
from liveboard.plans.boards import BoardStore
from liveboard.plans.collect import prune_sources
from liveboard.plans.cycle import collect_rows, merge_and_evict
from liveboard.plans.replay import filter_arrived_by
from liveboard.plans.staged import StagingTables, staging_tables
from liveboard.schemas import CALL_KEY
from liveboard.session import run_concurrently
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.files import SharedPath
from liveboard.sources.scratch import keeping
from liveboard.sources.staging import StagingTable
from liveboard.sources.tables import read_catalog_sources


def _open_stores(
    spark: SparkSession, target: str, settings: Settings
) -> tuple[BoardStore, StagingTables]:
    base_path = SharedPath(spark, target)
    return BoardStore(base_path, settings), staging_tables(base_path, settings)


def collect_to_staging(
    spark: SparkSession, target: str, as_of: datetime, settings: Settings = DEFAULTS
) -> None:
    """Append the recent calls, digests and unit counts to the staging tables.

    The sources are the Spark catalog tables or views named in the settings. Only rows that had
    arrived by ``as_of`` are read, so a retry stages the same rows.
    """
    store, staging = _open_stores(spark, target, settings)
    with store.reporting(f"collecting for {as_of}"), keeping(spark) as materializer:
        sources = filter_arrived_by(read_catalog_sources(spark, settings), as_of)
        collected = collect_rows(
            prune_sources(sources, as_of, settings, materializer), as_of, settings
        )
        dfs_by_table = dict(zip(staging, collected, strict=True))
        run_concurrently(
            spark, lambda table: table.append(dfs_by_table[table]), dfs_by_table
        )


def merge_from_staging(
    spark: SparkSession, target: str, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the distinct staged rows into the stored board, evict, and publish the result.

    Staged rows can conflict if a purge was missed. Conflicting calls are recorded as conflicts,
    and conflicting digests and unit counts are skipped.
    """
    store, staging = _open_stores(spark, target, settings)
    with store.reporting(f"merging for {as_of}"):
        calls, digests, unit_counts = (table.read().distinct() for table in staging)
        digests, _ = split_conflicts(mark_conflicts(digests, CALL_KEY))
        unit_counts, _ = split_conflicts(
            mark_conflicts(unit_counts, [*CALL_KEY, "ag_id"])
        )
        cycle_result = merge_and_evict(
            store.board(as_of), [calls, digests, unit_counts], as_of, settings
        )
        return store.publish(cycle_result, as_of)


def purge_staging(
    spark: SparkSession, target: str, settings: Settings = DEFAULTS
) -> None:
    """Truncate the staging tables, regardless of which run populated them."""
    store, staging = _open_stores(spark, target, settings)
    with store.reporting("purging the staging tables"):
        run_concurrently(spark, StagingTable.truncate, staging)
