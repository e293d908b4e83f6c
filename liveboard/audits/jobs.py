"""Read-only jobs that audit the refresh cycle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from liveboard.audits import losses, windows
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.tables import read_sources, read_table, read_tables


def missed_calls(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find calls that no logged refresh cycle could have collected in time, with the reason.

    ``reason`` is ``no_tick`` if no tick fired during the call's lookback window, ``late_call`` or
    ``late_address`` if that row arrived after the last eligible tick, and ``no_address`` if no
    address ever arrived. Only calls within the time range of the tick log are evaluated.
    """
    tables = read_tables(
        spark, source_dir, "refresh_ticks", "agency_events", "locations"
    )
    return losses.find_missed_calls(*tables, settings.call_lookback)


def stale_board_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find board rows that are missing a closure, an update or later unit arrivals.

    Each row gets the first applicable ``finding``: ``unknown_call``, ``closed``, ``details``
    (agency, type or zone) or ``unit_count``. ``source_units`` is the expected unit count.
    """
    tables = read_tables(spark, source_dir, "board", "agency_events", "unit_history")
    return losses.find_stale_rows(*tables)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count addresses, comment lines and unit rows that match no call and are silently dropped.

    Returns counts per table and event, with the first and last arrival times. Unit rows must also
    match on call number and agency. Any version of a call counts as a match, open or closed.
    """
    return losses.orphans(read_sources(spark, source_dir))


def current_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find open calls whose flags would cause a refresh cycle to drop or quarantine them.

    A call must have exactly one open version and one current address. Returns both counts for every
    call that violates this, regardless of age. Exact duplicates are harmless and count once.
    """
    return losses.find_misflagged_calls(
        *read_tables(spark, source_dir, "agency_events", "locations")
    )


def lookback_coverage(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    lookback_minutes: Sequence[int] = (2, 4, 8, 20, 60, 120),
) -> DataFrame:
    """Compute the fraction of comment lines and unit arrivals that each lookback would cover.

    A line or arrival is covered if it became visible within the lookback, measured from the call
    time. A line counts once per call of its event. Returns one row per row kind and lookback.
    """
    tables = read_tables(
        spark, source_dir, "agency_events", "comment_lines", "unit_history"
    )
    return windows.compute_lookback_coverage(*tables, lookback_minutes, settings)


def cycle_load(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count calls in the three standard windows at each historical tick, for capacity planning.

    Calls are counted by call time only, whether open or closed. Ticks with no calls in the longest
    window are omitted.
    """
    window_durations = {
        "calls_8_min": timedelta(minutes=8),
        "calls_20_min": timedelta(minutes=20),
        "calls_2_hours": timedelta(hours=2),
    }
    events_df = read_table(spark, source_dir, "agency_events")
    return windows.count_calls_in_windows(
        events_df, window_durations, settings.refresh_interval
    )


def approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate source ingestion delay quantiles, which indicate how long streams must wait.

    The delay is the difference between a row's event time and its arrival time. Per table, p50,
    p95 and p99 are approximated with a sketch; the row count and maximum delay are exact.
    """
    event_time_cols = {
        "agency_events": "udts",
        "comment_lines": "cdts",
        "unit_history": "cdts",
    }
    tables = {name: read_table(spark, source_dir, name) for name in event_time_cols}
    return windows.compute_delay_quantiles(tables, event_time_cols)
