"""Jobs that publish cleaned copies of tables without modifying their inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liveboard.maintenance import corrections, layout, repair, retention, validation
from liveboard.maintenance.manifest import publish_with_manifest
from liveboard.operators.ranges import compute_key_ranges, build_range_predicate
from liveboard.settings import DEFAULTS, EXTRACT_TIME, Settings
from liveboard.sources.scratch import output_folder
from liveboard.sources.snapshots import SnapshotStore, publish_table
from liveboard.sources.tables import read_sources, read_table, read_tables


def validate_sources(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine source rows with missing keys or invalid times or flags, and count the verdicts.

    A row's verdict is its first failed check (``missing_key``, ``bad_time``, ``bad_flag``), or
    ``ok``. Valid rows are published unchanged and can be used as the source folder of any other job.
    """
    store = SnapshotStore(output_folder(spark, target))
    return validation.publish_validated(read_sources(spark, source_dir), store)


def purge_closed_events(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the sources, excluding events that closed before the retention cutoff.

    An event is purged only if all of its calls have a valid closing time before the cutoff, and is
    then removed from all four tables together. Returns purged and retained row counts per table.
    """
    store = SnapshotStore(output_folder(spark, target))
    sources = read_sources(spark, source_dir)
    return retention.publish_purged(sources, store, as_of - settings.retention)


def cluster_sources(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the sources, clustered so that cycles can skip historical data, and return a manifest.

    Run this on a fresh extract, and use the published folder as the source folder for cycles and
    backfills. The manifest should match that of the extract.
    """
    store = SnapshotStore(output_folder(spark, target))
    return publish_with_manifest(
        store, layout.clustered(read_sources(spark, source_dir))
    )


def repair_board_keys(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate a legacy board to one row per call, and publish it along with the removed rows.

    For each key, the most recently updated row is kept intact; ``rows_dropped`` counts the others.
    Rows with an incomplete key are removed, since no cycle can ever match them.
    """
    board = read_table(spark, source_dir, "board")
    with SnapshotStore(output_folder(spark, target)).publishing() as snapshot:
        repaired = snapshot.write("board", repair.deduplicate_board(board))
        snapshot.write("removed", repair.find_removed_rows(board, repaired))
    return repaired


def evict_finished(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Publish the board without the calls that have closed in the sources.

    Cycles copy only open versions, so most closures never propagate to the board.
    """
    board, events = read_tables(spark, source_dir, "board", "agency_events")
    return publish_table(
        "board", corrections.drop_closed_calls(board, events, as_of), target
    )


def scrub_board_comments(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the board with new digests replacing comments that may contain dispatcher-only text.

    Run this on a legacy board or after tightening the deny list, since rows that cycles no longer
    update keep their old text.
    """
    board, lines = read_tables(spark, source_dir, "board", "comment_lines")
    lines = lines.filter(build_range_predicate("eid", compute_key_ranges(board, "eid")))
    return publish_table(
        "board", corrections.rewrite_leaked_comments(board, lines, settings), target
    )
