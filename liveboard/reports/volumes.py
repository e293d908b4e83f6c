"""Call volume reports by time, location and agency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveboard.functions.text import normalize_name
from liveboard.functions.times import ceil_period_index, period_index, period_start
from liveboard.history.calls import get_dated_calls, get_latest_versions
from liveboard.operators.aggregates import count_distinct_by, top_n_per_group
from liveboard.operators.filters import empty_to_null, filter_complete, filter_current
from liveboard.operators.joins import lookup_join
from liveboard.schemas import CALL_KEY, STREET_ADDRESS

_HOUR = timedelta(hours=1)


def largest_incidents(board: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` events by total arrived units across their open calls."""
    open_calls = empty_to_null(filter_complete(board, CALL_KEY)).filter("xdts IS NULL")
    call_units = open_calls.groupBy(*CALL_KEY).agg(
        F.coalesce(F.max("unit_count"), F.lit(0)).alias("units")
    )
    event_totals = call_units.groupBy("eid").agg(
        F.count("*").alias("calls"), F.sum("units").alias("total_units")
    )
    agency_counts = count_distinct_by(open_calls, ["eid"], "ag_id", "agencies")
    top_events = (
        event_totals.join(agency_counts, "eid")
        .orderBy(F.desc("total_units"), "eid")
        .limit(count)
    )
    sort_struct = F.struct(
        -F.col("total_units"), "eid", "calls", "agencies", "total_units"
    )
    ranking = top_events.agg(F.sort_array(F.collect_list(sort_struct)).alias("ranking"))
    return ranking.select(F.posexplode("ranking").alias("place", "event")).selectExpr(
        "event.eid",
        "place + 1 AS rank_no",
        "event.calls",
        "event.agencies",
        "event.total_units",
    )


def volume_rollup(events: DataFrame) -> DataFrame:
    """Roll up call and event counts by day, agency and type.

    ``detail_level`` is the number of columns that a row is grouped by.
    """
    dimensions = ["call_date", "ag_id", "tycod"]
    calls = get_dated_calls(events).withColumn(
        "call_date", F.col("called_at").cast("date")
    )
    num_rolled_up = sum(F.grouping(name).cast("int") for name in dimensions)
    return (
        calls.rollup(dimensions)
        .agg(
            (len(dimensions) - num_rolled_up).alias("detail_level"),
            F.count("*").alias("calls"),
            F.count("xdts").alias("closed_calls"),
            F.count_distinct("eid").alias("events"),
        )
        .select("detail_level", *dimensions, "calls", "closed_calls", "events")
    )


def open_calls_per_tick(
    events: DataFrame, since: datetime, until: datetime, interval: timedelta
) -> DataFrame:
    """Count each agency's open calls at every tick between ``since`` and ``until``.

    Each call contributes +1 at its first tick and -1 after its last. The deltas are pre-aggregated
    per tick, so the running total's window holds one row per tick rather than one per call.
    """
    start_tick = ceil_period_index(since, interval)
    end_tick = period_index(until, interval) + 1
    spans = (
        get_dated_calls(events)
        .filter("ag_id IS NOT NULL AND (xdts IS NULL OR closed_at IS NOT NULL)")
        .select(
            "ag_id",
            F.greatest(ceil_period_index("called_at", interval), start_tick).alias(
                "opens"
            ),
            F.least(ceil_period_index("closed_at", interval), end_tick).alias("closes"),
        )
        .filter("opens < closes")
    )
    deltas = (
        spans.selectExpr("ag_id", "stack(2, opens, 1, closes, -1) AS (tick, step)")
        .groupBy("ag_id", "tick")
        .agg(F.sum("step").alias("step"))
    )
    agency_window = Window.partitionBy("ag_id").orderBy("tick")
    running_totals = deltas.withColumns(
        {
            "open_calls": F.sum("step").over(agency_window),
            "next_step": F.lead("tick").over(agency_window),
        }
    )
    return (
        running_totals.filter("open_calls > 0")
        .withColumn("tick", F.explode(F.sequence("tick", F.col("next_step") - 1)))
        .select(
            "ag_id", period_start(F.col("tick"), interval).alias("as_of"), "open_calls"
        )
    )


def detect_surges(
    events: DataFrame, min_events: int, factor: int, baseline_hours: int
) -> DataFrame:
    """Find the hours in which a zone's event count exceeds ``factor`` times its trailing mean."""
    calls = get_dated_calls(events).filter("esz IS NOT NULL")
    hourly_counts = count_distinct_by(
        calls.withColumn("hour", period_index("called_at", _HOUR)),
        ["esz", "hour"],
        "eid",
        "events",
    )
    baseline_window = (
        Window.partitionBy("esz").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    event_count = F.col("events")
    baseline_total = F.col("before")
    return (
        hourly_counts.withColumn(
            "before", F.coalesce(F.sum("events").over(baseline_window), F.lit(0))
        )
        .filter(event_count >= min_events)
        .filter(event_count * baseline_hours > baseline_total * factor)
        .select(
            "esz",
            period_start(F.col("hour"), _HOUR).alias("hour_start"),
            "events",
            (baseline_total / baseline_hours).alias("baseline"),
        )
    )


def busiest_addresses(events: DataFrame, locations: DataFrame, count: int) -> DataFrame:
    """Return each agency's top ``count`` addresses by event count, ignoring case and padding."""
    normalized_cols = (normalize_name(name).alias(name) for name in STREET_ADDRESS)
    addresses = (
        filter_current(locations, "curent")
        .select("eid", *normalized_cols)
        .dropna(subset=["estnum", "efeanme"])
        .select("eid", F.concat_ws(" ", *STREET_ADDRESS).alias("address"))
        .distinct()
    )
    agency_addresses = lookup_join(
        addresses, _get_event_agencies(events).distinct(), ["eid"], "inner"
    )
    event_counts = agency_addresses.groupBy("ag_id", "address").agg(
        F.count("*").alias("events")
    )
    ranked = top_n_per_group(
        event_counts, ["ag_id"], [F.desc("events"), "address"], count
    )
    return ranked.select("ag_id", "address", "rank_no", "events")


def agency_overlap(events: DataFrame) -> DataFrame:
    """Compute the shared event count and Jaccard index for each pair of agencies.

    Events are pre-aggregated by their set of agencies (``team``). The number of sets is bounded by
    the possible agency combinations, so pairs are generated per set rather than per event.
    """
    agency_sets = (
        _get_event_agencies(events)
        .groupBy("eid")
        .agg(F.sort_array(F.collect_set("ag_id")).alias("team"))
        .groupBy("team")
        .count()
    )
    members = agency_sets.select("*", F.posexplode("team").alias("place", "agency_a"))
    subsequent_members = F.explode(F.slice("team", F.col("place") + 2, F.size("team")))
    pair_counts = (
        members.withColumn("agency_b", subsequent_members)
        .groupBy("agency_a", "agency_b")
        .agg(F.sum("count").alias("events_shared"))
    )
    agency_totals = members.groupBy("agency_a").agg(F.sum("count"))
    union_size = F.col("events_a") + F.col("events_b") - F.col("events_shared")
    return (
        pair_counts.join(agency_totals.toDF("agency_a", "events_a"), "agency_a")
        .join(agency_totals.toDF("agency_b", "events_b"), "agency_b")
        .select(
            "agency_a",
            "agency_b",
            "events_shared",
            (F.col("events_shared") / union_size).alias("overlap"),
        )
    )


def _get_event_agencies(events: DataFrame) -> DataFrame:
    return (
        get_latest_versions(events).filter("ag_id IS NOT NULL").select("eid", "ag_id")
    )
