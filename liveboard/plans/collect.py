"""The first half of a cycle: extract the current state of recent open calls from the sources.

Addresses, comment lines and unit rows have no call timestamp, so they are filtered by a semi join
with the recent calls and reduced to one row per event or call before being joined back. Calls are
never joined to individual comment lines or status rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.comments.digests import (
    build_digest_text,
    collect_leading_lines,
    repeat_texts,
)
from liveboard.comments.lines import allowed_lines
from liveboard.history.addresses import current_addresses
from liveboard.history.units import arrivals, count_arrived_units
from liveboard.operators.aggregates import drop_exact_duplicates
from liveboard.operators.filters import (
    empty_to_null,
    filter_current,
    filter_recent,
    project_columns,
)
from liveboard.operators.joins import semi_join, lookup_join, splittable_join
from liveboard.operators.ranges import compute_key_ranges, build_range_predicate
from liveboard.schemas import (
    ADDRESS,
    CALL_DETAILS,
    CALL_KEY,
    CALLS,
    UNIT_CALL_KEY,
    UNIT_COUNTS,
)
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import Materializer
from liveboard.sources.tables import Sources


def open_calls(events: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    """Return the current versions of open calls that began within ``lookback`` of ``as_of``."""
    current_events = filter_current(events, "open_and_curent")
    return empty_to_null(filter_recent(current_events, "ad_ts", as_of, lookback))


def filter_to_recent_calls(
    tables: Sequence[DataFrame],
    as_of: datetime,
    lookback: timedelta,
    materializer: Materializer,
) -> list[DataFrame]:
    """Filter the first table to recent open calls, and the others to those calls' ``eid`` ranges.

    The open calls are materialized so that every step sees the same snapshot of a changing table.
    The range predicate on the other sources lets their scans skip historical files.
    """
    events = materializer(open_calls(tables[0], as_of, lookback))
    range_predicate = build_range_predicate("eid", compute_key_ranges(events, "eid"))
    return [events, *(table.filter(range_predicate) for table in tables[1:])]


def prune_sources(
    sources: Sources, as_of: datetime, settings: Settings, materializer: Materializer
) -> Sources:
    """Cheaply prune the sources to a superset of the rows that cycles from ``as_of`` on can use."""
    return Sources(
        *filter_to_recent_calls(sources, as_of, settings.longest_lookback, materializer)
    )


def join_locations(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Join each call to its event's addresses. Calls without an address are dropped."""
    return splittable_join(events, locations, ["eid"])


def join_comments(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each call to its event's comments, which are shared by all agencies on the event."""
    return lookup_join(events, lines, ["eid"], "inner")


def join_units(events: DataFrame, unit_history: DataFrame) -> DataFrame:
    """Join each call to the unit rows of its own agency only."""
    return splittable_join(events, unit_history, UNIT_CALL_KEY)


def recent_calls(
    events: DataFrame,
    locations: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the distinct recent open calls, each joined to every current address of its event."""
    calls = open_calls(events, as_of, settings.call_lookback).select(
        *CALL_KEY, *CALL_DETAILS
    )
    addresses = semi_join(
        current_addresses(locations).select("eid", *ADDRESS), calls, ["eid"]
    )
    return project_columns(
        join_locations(drop_exact_duplicates(calls), drop_exact_duplicates(addresses)),
        CALLS,
    )


def comment_digests(
    events: DataFrame, lines: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the comment digest for each recent open call that has an allowed line.

    No address is required. If a call has several open rows, each line is repeated once per row.
    """
    calls = open_calls(events, as_of, settings.comment_lookback)
    matched_lines = semi_join(allowed_lines(lines, settings), calls, ["eid"])
    texts = repeat_texts(F.col("opening"), F.col("count"), settings)
    return join_comments(
        calls.groupBy(*CALL_KEY).count(),
        collect_leading_lines(matched_lines, ["eid"], settings),
    ).select(*CALL_KEY, build_digest_text(texts, settings).alias("comments"))


def arrived_unit_counts(
    events: DataFrame,
    unit_history: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the distinct units that ever arrived at each recent open call that has an arrival."""
    calls = open_calls(events, as_of, settings.unit_lookback).select(
        *UNIT_CALL_KEY, "ad_ts"
    )
    counts = count_arrived_units(
        semi_join(arrivals(unit_history), calls, UNIT_CALL_KEY)
    )
    return project_columns(
        join_units(drop_exact_duplicates(calls), counts), UNIT_COUNTS
    )
