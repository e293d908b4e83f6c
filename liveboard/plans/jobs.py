"""Job entry points that run a full board refresh or an individual step.

``source_dir`` contains the input tables as ``<name>.parquet``. Results are published under
``target``, or in a new scratch folder if it is omitted, then read back and returned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liveboard.functions.times import to_ntz_timestamp
from liveboard.operators import mutations
from liveboard.operators.filters import empty_to_null
from liveboard.plans import collect, cycle, feed, merge, notifications, subscriptions
from liveboard.plans.boards import BoardStore, empty_board
from liveboard.plans.staged import run_staged_cycle, staging_tables
from liveboard.schemas import CALL_KEY, CONFLICTS
from liveboard.settings import DEFAULTS, EXTRACT_TIME, FEED_END, Settings
from liveboard.sources.scratch import Materializer, keeping, materialize, output_folder
from liveboard.sources.snapshots import SnapshotStore, publish_table, publish_tables
from liveboard.sources.tables import (
    Sources,
    read_sources,
    read_table,
    read_tables,
    create_small_table,
)

_OPEN_SOURCES_STEP = "opening the sources"


def _read_board(spark: SparkSession, source_dir: str) -> DataFrame:
    return empty_to_null(read_table(spark, source_dir, "board"))


def _open_inputs(
    spark: SparkSession, source_dir: str, store: BoardStore, as_of: datetime
) -> tuple[DataFrame, Sources]:
    """Read the previous board and the source tables. A read error fails the cycle."""
    with store.reporting(_OPEN_SOURCES_STEP):
        board = (
            store.board(as_of)
            if store.last_time(as_of)
            else _read_board(spark, source_dir)
        )
        return board, read_sources(spark, source_dir)


def _collect_recent_calls(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime,
    settings: Settings,
    materializer: Materializer,
) -> DataFrame:
    tables = read_tables(spark, source_dir, "agency_events", "locations")
    recent = collect.filter_to_recent_calls(
        tables, as_of, settings.call_lookback, materializer
    )
    return collect.recent_calls(*recent, as_of, settings)


def _digests(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime,
    settings: Settings,
    materializer: Materializer,
) -> DataFrame:
    tables = read_tables(spark, source_dir, "agency_events", "comment_lines")
    recent = collect.filter_to_recent_calls(
        tables, as_of, settings.comment_lookback, materializer
    )
    return collect.comment_digests(*recent, as_of, settings)


def _collect_unit_counts(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime,
    settings: Settings,
    materializer: Materializer,
) -> DataFrame:
    tables = read_tables(spark, source_dir, "agency_events", "unit_history")
    recent = collect.filter_to_recent_calls(
        tables, as_of, settings.unit_lookback, materializer
    )
    return collect.arrived_unit_counts(*recent, as_of, settings)


def refresh_board(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run one refresh cycle and publish the new board along with any quarantined call rows.

    Upserts recent open calls, updates their comments and unit counts, and deletes closed or
    expired rows. Any failure raises a ``CycleError`` and leaves the previously published board
    in place.

    The cycle starts from the version stored in ``target`` for ``as_of``, falling back to the
    ``board`` table in ``source_dir`` if there is none.
    """
    store = BoardStore(output_folder(spark, target), settings)
    return store.refresh(*_open_inputs(spark, source_dir, store, as_of), as_of)


def run_cycle(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the board that a refresh would produce, without publishing it.

    Only the recent open calls are materialized to scratch storage. The rest is a single lazy plan.
    """
    recent = collect.prune_sources(
        read_sources(spark, source_dir), as_of, settings, materialize
    )
    return cycle.run_cycle(
        read_table(spark, source_dir, "board"), recent, as_of, settings
    ).board


def staged_refresh_log(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the board step by step through staging tables and return per-step row counts.

    Publishes the same board as ``refresh_board``. Each of the eleven log rows gives the number of
    rows a step inserted, updated and deleted in its table, and the resulting row count. Every
    matched row counts as an update, even if no value changed.
    """
    store = BoardStore(output_folder(spark, target), settings)
    return run_staged_cycle(
        store, *_open_inputs(spark, source_dir, store, as_of), as_of, settings
    )


def rebuild_board(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild and publish the full board from the sources, to recover from data loss or downtime.

    Runs one cycle on an empty board with the lookback set to the full retention period.
    """
    store = BoardStore(
        output_folder(spark, target), settings.with_lookback(settings.retention)
    )
    with store.reporting(_OPEN_SOURCES_STEP):
        sources = read_sources(spark, source_dir)
    return store.refresh(empty_board(spark), sources, as_of)


def replay_cycles(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the board for every logged tick, using only the rows that had arrived by then.

    The replay starts from an empty board. Gaps in the tick log are preserved, so calls missed
    during a gap are also missing here. Each tick is stored as a separate version, which a rerun
    overwrites. Returns the rows of all versions with their ``as_of``.
    """
    store = BoardStore(output_folder(spark, target), settings)
    with store.reporting(_OPEN_SOURCES_STEP):
        ticks = read_table(spark, source_dir, "refresh_ticks")
        sources = read_sources(spark, source_dir)
    return store.history(store.catch_up(empty_board(spark), sources, ticks))


def publish_board(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Publish an existing board table as the starting version for later cycles."""
    initial = cycle.CycleResult(
        _read_board(spark, source_dir), create_small_table(spark, [], CONFLICTS)
    )
    return BoardStore(output_folder(spark, target)).publish(initial, as_of)


def board_changes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the inserts, updates and deletes of one cycle for the downstream consumer.

    ``change_type`` is ``inserted``, ``updated``, ``closed`` or ``expired``, and an update lists its
    ``changed_columns``. Changes with no net effect are omitted: no-op updates, and calls that are
    inserted and deleted within the same cycle.
    """
    board = read_table(spark, source_dir, "board")
    sources = read_sources(spark, source_dir)
    with keeping(spark) as materializer:
        recent = collect.prune_sources(sources, as_of, settings, materializer)
        changes = cycle.cycle_changes(board, recent, as_of, settings, materializer)
        return publish_table("board_changes", changes, target)


def board_history(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    since: datetime = EXTRACT_TIME,
    until: datetime = FEED_END,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the history of every board row (SCD Type 2) from the change feed.

    Cycles run at every refresh interval from ``since`` to ``until``, starting from an empty board.
    Each row version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_to`` is null if the version is still current at the end of the range.
    """
    records = read_table(spark, source_dir, "change_feed")
    tick_times = feed.regular_ticks(since, until, settings.refresh_interval)
    with keeping(spark) as materializer:
        versions = materializer(
            feed.get_visible_versions(records, since, until, settings.refresh_interval)
        )
        history = feed.build_row_history(
            empty_board(spark), records, versions, tick_times, settings, materializer
        )
        return publish_table("board_history", history, target)


def evaluate_board(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the alert rules against a board and return the calls that need a new notification.

    A call qualifies if it has an urgent type, is urgent and overdue for a unit, involves many units
    or agencies, or contains an urgent phrase; see ``AlertRules``. Notified reasons are tracked in
    ``target`` until the call expires, so a call is returned again only for a new reason.
    ``source_dir`` may be the folder of any published version.
    """
    board = read_table(spark, source_dir, "board").withColumn(
        "as_of", to_ntz_timestamp(as_of)
    )
    calls = notifications.calls_to_notify(board, settings)
    store = SnapshotStore(output_folder(spark, target), key="cycle")
    return notifications.publish_notifications(store, calls, as_of, settings)


def recipient_alerts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish per-recipient alerts by matching alert rules against successive published boards.

    An open, unexpired board row matches a rule if it satisfies every condition the rule sets: zone,
    type, comment phrase and minimum unit count. A recipient is alerted once per call, for the first
    board on which it matches one of their rules, even if the call later changes or reappears.
    """
    boards, rules = read_tables(spark, source_dir, "published_boards", "alert_rules")
    return publish_table(
        "alerts", subscriptions.first_alerts(boards, rules, settings), target
    )


def backtest_alert_rules(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the logged ticks to report the notifications and latency that ``settings`` produce.

    Returns one row per call and matched rule, with the first tick at which the rule matched.
    """
    boards = replay_cycles(spark, source_dir, settings=settings)
    return notifications.first_notifications(
        notifications.calls_to_notify(boards, settings)
    )


def recent_calls(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the recent open calls with their current address.

    Calls without a current address are dropped and exact duplicates are removed. A call with two
    open versions or two addresses still produces multiple rows, which the merge quarantines.
    """
    staging = staging_tables(output_folder(spark, target), settings).calls
    with keeping(spark) as materializer:
        return staging.refill(
            _collect_recent_calls(spark, source_dir, as_of, settings, materializer)
        )


def comment_digests(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage one publishable comment digest for each recent open call.

    A digest is the event's lines that pass the deny list, concatenated in the order they were
    written and truncated to the consumer's field length. A call with no allowed lines produces no
    row, so its existing comments on the board are preserved.
    """
    staging = staging_tables(output_folder(spark, target), settings).digests
    with keeping(spark) as materializer:
        return staging.refill(
            _digests(spark, source_dir, as_of, settings, materializer)
        )


def arrived_unit_counts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the number of distinct units that have arrived at each recent open call.

    Only units from the call's own agency are counted, including those that have since left. A call
    with no arrivals produces no row.
    """
    staging = staging_tables(output_folder(spark, target), settings).unit_counts
    with keeping(spark) as materializer:
        return staging.refill(
            _collect_unit_counts(spark, source_dir, as_of, settings, materializer)
        )


def merge_calls(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the recent calls and publish the board along with any quarantined call rows.

    Matched rows have every call column overwritten, even with nulls, but keep their comments and
    unit count. Inserted rows start with both set to null. No rows are deleted.
    """
    with keeping(spark) as materializer:
        calls = materializer(
            _collect_recent_calls(spark, source_dir, as_of, settings, materializer)
        )
        mergeable, conflicts = mutations.split_conflicts(
            mutations.mark_conflicts(calls, CALL_KEY)
        )
        board = merge.merge_calls(_read_board(spark, source_dir), mergeable)
        return publish_tables({"board": board, "conflicts": conflicts}, target)["board"]


def merge_comments(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the comments of recent calls and publish the board.

    A digest overwrites the existing text. Unmatched rows are unchanged, and no rows are inserted.
    """
    with keeping(spark) as materializer:
        digests = _digests(spark, source_dir, as_of, settings, materializer)
        board = merge.merge_comments(_read_board(spark, source_dir), digests)
        return publish_table("board", board, target)


def merge_unit_counts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the unit counts of recent calls and publish the board.

    A count applies only to rows with a matching agency and may be lower than the value it replaces.
    No rows are inserted.
    """
    with keeping(spark) as materializer:
        counts = _collect_unit_counts(spark, source_dir, as_of, settings, materializer)
        board = merge.merge_unit_counts(_read_board(spark, source_dir), counts)
        return publish_table("board", board, target)


def merge_conflicts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine the recent call rows that cannot be merged safely, with the reason.

    A ``null_key`` row would be reinserted on every cycle. All ``duplicate_key`` rows are reported,
    because there is no way to tell which one is correct.
    """
    with keeping(spark) as materializer:
        calls = materializer(
            _collect_recent_calls(spark, source_dir, as_of, settings, materializer)
        )
        return publish_table(
            "conflicts", mutations.merge_conflicts(calls, CALL_KEY), target
        )


def evict_closed(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Delete closed calls and publish the board.

    Only the closing time stored on the board is checked, and it need not be a valid timestamp. To
    evict based on the source tables instead, use ``evict_finished``.
    """
    return publish_table(
        "board", merge.evict_closed(_read_board(spark, source_dir)), target
    )


def evict_expired(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete calls older than the retention period and publish the board.

    Timestamps are compared as strings. Calls exactly at the cutoff or without a timestamp are kept.
    """
    board = merge.evict_expired(_read_board(spark, source_dir), as_of, settings)
    return publish_table("board", board, target)
