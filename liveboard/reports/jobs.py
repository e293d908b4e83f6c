"""Reporting jobs over the full history or the board."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from liveboard.reports import incidents, units, volumes
from liveboard.settings import DEFAULTS, EXTRACT_TIME, Settings
from liveboard.sources.tables import read_table, read_tables


def major_incidents(spark: SparkSession, source_dir: str, count: int = 20) -> DataFrame:
    """Return the board's top ``count`` events by arrived units, for a wall display.

    Units are summed over an event's open calls across all agencies. Duplicate calls on the board
    are counted once, using their highest unit count.
    """
    return volumes.largest_incidents(read_table(spark, source_dir, "board"), count)


def call_volume_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count calls and events by day, agency and type, with subtotals.

    ``detail_level`` ranges from 3 (grouped by all three columns) to 0 (grand total), which
    distinguishes a subtotal from a null agency or type. Event counts are not additive, because
    agencies share events.
    """
    return volumes.volume_rollup(read_table(spark, source_dir, "agency_events"))


def open_call_load(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = EXTRACT_TIME,
    days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each agency's concurrent open calls at every tick of the last ``days`` days.

    A call is open from its call time until it closes, or indefinitely if it never does. Calls with
    an unparseable close time are excluded, as are ticks at which an agency has no open calls.
    """
    events = read_table(spark, source_dir, "agency_events")
    since = as_of - timedelta(days=days)
    return volumes.open_calls_per_tick(events, since, as_of, settings.refresh_interval)


def zone_surges(
    spark: SparkSession,
    source_dir: str,
    min_events: int = 5,
    factor: int = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find the hours in which a service zone's event count spiked above its rolling baseline.

    A surge needs at least ``min_events`` events and more than ``factor`` times the ``baseline``:
    the zone's hourly mean over the preceding ``baseline_hours``, including hours with no events.
    """
    events = read_table(spark, source_dir, "agency_events")
    return volumes.detect_surges(events, min_events, factor, baseline_hours)


def repeat_addresses(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the addresses that each agency is called to most often.

    Current addresses are uppercased and trimmed before comparison, and must have a house number
    and a street. Each agency's top ``count`` addresses are ranked by event count.
    """
    events, locations = read_tables(spark, source_dir, "agency_events", "locations")
    return volumes.busiest_addresses(events, locations, count)


def shared_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the events shared by each pair of agencies.

    An event's agencies come from the latest version of each of its calls. ``overlap`` is the
    Jaccard index: shared events divided by the events handled by either agency.
    """
    return volumes.agency_overlap(read_table(spark, source_dir, "agency_events"))


def response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize time from call to first arrival per agency and call type, with exact percentiles.

    Arrivals timestamped before their call are ignored. Calls with no arrival count in ``calls``,
    but not in ``answered``, the mean or the percentiles.
    """
    return units.response_summary(
        *read_tables(spark, source_dir, "agency_events", "unit_history")
    )


def units_on_scene(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the units still on scene at each call, alongside all units that ever arrived.

    A unit is on scene if its latest status across all calls is ``ARRIVED``. Calls with no units on
    scene are excluded.
    """
    return units.still_on_scene(read_table(spark, source_dir, "unit_history"))


def unit_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the time each unit spent in each status, across all its calls.

    A status lasts until the unit reports the next one, so the latest status has zero duration. The
    result has the interval count, total duration and maximum duration per unit and status.
    """
    return units.time_in_status(read_table(spark, source_dir, "unit_history"))


def approx_distinct_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct arrived units and the events they reached, per agency and day.

    An extra row per agency, with a null date, covers all days. The arrival count is exact; the
    distinct counts are typically within 1%.
    """
    return units.estimate_distinct_arrivals(
        read_table(spark, source_dir, "unit_history")
    )


def linked_incidents(
    spark: SparkSession, source_dir: str, minutes: int = 8
) -> DataFrame:
    """Cluster events into incidents by transitively matching on time and location.

    Several callers often report the same incident. Two events are linked if they began within
    ``minutes`` of each other on the same street, at the same house number or between the same
    cross streets. Each event is labeled with its incident's smallest event ID and size.
    """
    events, locations = read_tables(spark, source_dir, "agency_events", "locations")
    return incidents.cluster_incidents(events, locations, timedelta(minutes=minutes))


def diversion_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace chains in which each event diverts a busy unit from an earlier event.

    A unit is diverted when it is dispatched without having been released from an event that
    started earlier. The result has each event's parent (the event it first diverted a unit from),
    the root of its chain, and its depth.
    """
    return incidents.trace_diversions(read_table(spark, source_dir, "unit_history"))
