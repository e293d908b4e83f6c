"""Batch jobs that build curated tables from the full history of the source logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liveboard.history import addresses, archive, calls, chronology, units
from liveboard.history.advance import apply_feed, summarize_feed_changes
from liveboard.history.feed import CallTable
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import keeping, output_folder
from liveboard.sources.snapshots import SnapshotStore, publish_table
from liveboard.sources.tables import read_sources, read_table, read_tables


def latest_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each call, with parsed timestamps.

    Versions are ranked by update time, then arrival time. Current flags are ignored because they
    are unreliable. Rows with an incomplete key are dropped, and invalid timestamps become null.
    Most reports are built on this table.
    """
    return calls.get_latest_versions(read_table(spark, source_dir, "agency_events"))


def call_version_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each call's numbered versions with their validity intervals (SCD Type 2).

    A version is valid from its update time until that of the next; the latest is open-ended. Rows
    that differ only in their flag or arrival time are deduplicated, and rows without a valid update
    time are dropped.
    """
    return calls.build_version_intervals(read_table(spark, source_dir, "agency_events"))


def call_type_changes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count call reclassifications, and how many came after the board froze the call's details.

    Returns one row per old and new type, with change and call counts. ``after_freeze`` counts the
    changes made after the call lookback window, which never appeared on the board.
    """
    events_df = read_table(spark, source_dir, "agency_events")
    return calls.count_type_changes(events_df, settings.call_lookback)


def call_summaries(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive a board-style row for every call, partitioned by call date.

    Unlike the board, the archive includes old calls, closed calls and calls without an address.
    Calls without a valid timestamp go to the ``undated`` partition. A rerun overwrites only the
    partitions it covers.
    """
    summaries_df = archive.summarize_calls(read_sources(spark, source_dir), settings)
    return archive.archive_by_date(summaries_df, output_folder(spark, target))


def apply_change_feed(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored calls table.

    The first run bootstraps the table from the historical extract. Each call's latest record by
    arrival replaces its stored row, and ``change_type`` is ``inserted``, ``updated`` or ``kept``.
    Records with an incomplete key are quarantined.
    """
    table = CallTable(SnapshotStore(output_folder(spark, target)))
    if not table.exists():
        table.create(read_table(spark, source_dir, "agency_events"))
    return table.apply(read_table(spark, source_dir, "change_feed"))


def advance_sources(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the four source tables, so that cycles need no new extract.

    The first run starts from the extract, and later runs from the snapshot in ``target``. New
    records are appended, and superseded versions have their current flag cleared. The published
    directory can be the ``source_dir`` of any job. Returns a summary per table and event.
    """
    store = SnapshotStore(output_folder(spark, target))
    return summarize_feed_changes(
        apply_feed(store, source_dir, read_table(spark, source_dir, "change_feed"))
    )


def event_chronology(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each event's full timeline as chronologically numbered entries, for later review.

    An entry's ``kind`` is ``call``, ``address``, ``comment`` or ``unit``. Entries use their own
    timestamp if it is valid and fall back to arrival time. Only publishable comment lines are
    included, and rows with the same content and timestamp are deduplicated.
    """
    with keeping(spark) as materialize:
        entries_df = chronology.build_timeline_entries(
            read_sources(spark, source_dir), settings
        )
        return publish_table(
            "chronology",
            chronology.number_timeline_entries(entries_df, materialize),
            target,
        )


def unit_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the units that arrived at each call, in order of arrival.

    ``units`` is a comma-separated list of distinct unit IDs; those without a valid timestamp sort
    last. An arrival with no unit ID can still set ``first_on_scene_at``.
    """
    return units.build_rosters(read_table(spark, source_dir, "unit_history"))


def unit_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dispatched, en route, on-scene and cleared times for each unit and call.

    Repeated statuses use the earliest timestamp, except for ``cleared_at``, which uses the latest.
    ``travel_seconds`` is the time from dispatch to arrival, or null if that would be negative.
    """
    return units.build_trips(read_table(spark, source_dir, "unit_history"))


def address_at_dispatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the address each unit was dispatched to, and whether it was later corrected.

    Uses the event's latest address received as of the dispatch, regardless of its current flag.
    ``corrected`` compares it with the event's final address. Both are null if no address had been
    received yet.
    """
    return addresses.get_addresses_at_dispatch(
        *read_tables(spark, source_dir, "unit_history", "locations")
    )
