"""Replay multiple cycles in a single pass over the sources.

Running cycles sequentially would scan the sources once per tick. However, the rows a tick collects
do not depend on the board, and their effect on a call depends only on that call's own history. The
rows for all ticks are therefore computed together as an update log, and a window partitioned by
call key reduces that log to the successive states of each board row.

Ticks are identified by their index in the pass. Each source row has ``seen_from``, the first tick
at which it is visible. Call and address versions also have ``seen_until``, the exclusive end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveboard.comments.digests import (
    build_digest_text,
    select_leading_lines,
    repeat_texts,
)
from liveboard.comments.lines import allowed_lines, line_sort_order
from liveboard.functions.times import (
    bisect_times,
    bisect_conditions,
    time_literal,
    to_ntz_timestamp,
)
from liveboard.history.addresses import current_addresses
from liveboard.history.units import arrivals
from liveboard.operators.aggregates import collect_sorted_list
from liveboard.operators.filters import empty_to_null, filter_complete
from liveboard.operators.joins import (
    disable_broadcast_if_large,
    semi_join,
    lookup_join,
    disable_broadcast,
    union_all,
)
from liveboard.operators.mutations import mark_conflicts, split_conflicts
from liveboard.plans import collect
from liveboard.schemas import (
    ADDRESS,
    BOARD,
    CALL_DETAILS,
    CALL_KEY,
    CALLS,
    UNIT_CALL_KEY,
)
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import Materializer, materialize_all, recompute
from liveboard.sources.tables import Sources

# Maximum ticks per pass. Bounds the size of every per-call window and per-event array below.
TICKS_PER_PASS = 120

# Order in which a call's updates are applied within one tick.
_INHERITED, _CALL, _DIGEST, _COUNT = range(4)
_DETAIL_COLUMNS = (*CALL_DETAILS, *ADDRESS)


@dataclass(frozen=True)
class Ticks:
    """The tick times of one pass, in ascending order. Index ``len(ticks)`` means "never"."""

    times: Sequence[datetime]

    @classmethod
    def in_passes(cls, times: Iterable[datetime]) -> Iterator[Ticks]:
        sorted_times = sorted(set(times))
        for start in range(0, len(sorted_times), TICKS_PER_PASS):
            yield cls(sorted_times[start : start + TICKS_PER_PASS])

    def __len__(self) -> int:
        return len(self.times)

    def time_at(self, index_col: str) -> Column:
        return F.expr(
            f"get(array({', '.join(map(time_literal, self.times))}), {index_col})"
        )

    def first_seeing(self) -> Column:
        """Return the first tick at or after a row's arrival time."""
        return bisect_times("arrived_at", self.times)

    def first_past(self, lookback: timedelta) -> Column:
        """Return the first tick at which a call falls outside the ``lookback`` window."""
        return bisect_conditions(
            [f"ad_ts <= {cutoff}" for cutoff in self._cutoffs(lookback)]
        )

    def first_expiring(self, retention: timedelta) -> Column:
        """Return the first tick at which a call has expired, ignoring any ``ad_ts`` suffix."""
        return bisect_conditions(
            [f"ad_ts < {cutoff}" for cutoff in self._cutoffs(retention)]
        )

    def _cutoffs(self, duration: timedelta) -> list[str]:
        return [f"'{time - duration:%Y%m%d%H%M%S}'" for time in self.times]


class ReplayResult(NamedTuple):
    """Board rows, each valid for the tick range ``[shown_from, shown_until)``, and the call rows
    quarantined at each ``tick``. Adjacent spans of a call may have identical values."""

    spans: DataFrame
    conflicts: DataFrame

    def boards(self) -> DataFrame:
        """Return the board rows after each ``tick``."""
        return _explode_ticks(self.spans, "shown_from", "shown_until").select(
            "tick", *BOARD.names
        )


def filter_arrived_by(sources: Sources, cutoff: datetime) -> Sources:
    """Filter each source to the rows that arrived at or before ``cutoff``."""
    return sources.map(
        lambda df: df.filter(F.col("arrived_at") <= to_ntz_timestamp(cutoff))
    )


def to_replay_sources(sources: Sources, ticks: Ticks) -> Sources:
    """Prepare stored sources for replay. Rows are visible from arrival, with their stored flags."""
    visibility = {"seen_from": ticks.first_seeing(), "seen_until": F.lit(len(ticks))}
    return filter_arrived_by(sources, ticks.times[-1]).map(
        lambda df: df.withColumns(visibility)
    )


def replay(
    board: DataFrame,
    sources: Sources,
    ticks: Ticks,
    settings: Settings = DEFAULTS,
    materializer: Materializer = recompute,
) -> ReplayResult:
    """Apply one cycle per tick to ``board``, which must have at most one row per key."""
    events, locations, lines, history = collect.prune_sources(
        sources, ticks.times[0], settings, materializer
    )

    def events_per_tick(lookback: timedelta) -> DataFrame:
        bounded = events.withColumn(
            "seen_until", F.least("seen_until", ticks.first_past(lookback))
        )
        return disable_broadcast(_explode_ticks(bounded, "seen_from", "seen_until"))

    recent_events = disable_broadcast_if_large(events)
    calls, digests, counts = materialize_all(
        materializer,
        _calls_per_tick(
            events_per_tick(settings.call_lookback), recent_events, locations
        ),
        _digests(
            events_per_tick(settings.comment_lookback), recent_events, lines, settings
        ),
        _unit_counts_per_tick(
            events_per_tick(settings.unit_lookback), recent_events, history
        ),
    )
    marked_calls = mark_conflicts(
        disable_broadcast_if_large(calls), ["tick", *CALL_KEY]
    )
    mergeable, conflicts = split_conflicts(marked_calls)

    def to_updates(step: int, df: DataFrame, *columns: Column | str) -> DataFrame:
        return df.select(*CALL_KEY, "tick", F.lit(step).alias("step"), *columns)

    details = F.struct(*_DETAIL_COLUMNS).alias("details")
    initial_board = empty_to_null(board).withColumn("tick", F.lit(0))
    updates = [
        to_updates(_INHERITED, initial_board, details, "comments", "unit_count"),
        to_updates(_CALL, mergeable, details),
        # Drop null keys: a window would group them together, but they never match in a merge.
        to_updates(_DIGEST, filter_complete(digests, CALL_KEY), "comments"),
        to_updates(_COUNT, counts, "unit_count", F.col("ag_id").alias("counted_by")),
    ]
    return ReplayResult(_fold_updates(union_all(updates), ticks, settings), conflicts)


def _explode_ticks(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    ticks = F.expr(
        f"IF({start_col} < {end_col}, sequence({start_col}, {end_col} - 1), NULL)"
    )
    return df.withColumn("tick", F.explode(ticks)).drop(start_col, end_col)


def _calls_per_tick(
    tick_events: DataFrame, events: DataFrame, locations: DataFrame
) -> DataFrame:
    addresses = (
        semi_join(current_addresses(locations), events, ["eid"])
        .select("eid", *ADDRESS, "seen_from", "seen_until")
        .distinct()
    )
    return (
        collect.join_locations(tick_events, addresses)
        .filter("seen_from <= tick AND tick < seen_until")
        .select("tick", *CALLS.names)
        .distinct()
    )


def _digests(
    tick_events: DataFrame, events: DataFrame, lines: DataFrame, settings: Settings
) -> DataFrame:
    """Build the comment digest per call and tick. Only each tick's leading new lines can appear.

    Calls of the same event share a digest, so it is built once and then joined back to the calls.
    """
    event_lines = semi_join(allowed_lines(lines, settings), events, ["eid"])
    line_number = F.row_number().over(
        Window.partitionBy("eid").orderBy(*line_sort_order())
    )
    candidate_lines = (
        select_leading_lines(event_lines, ["eid", "seen_from"], settings)
        .withColumn("place", line_number)
        .groupBy("eid")
        .agg(collect_sorted_list(F.struct("seen_from", "comm"), "place").alias("lines"))
    )
    visible_texts = F.filter("lines", lambda line: line["seen_from"] <= F.col("tick"))[
        "comm"
    ]
    comments = build_digest_text(
        repeat_texts(visible_texts, F.col("count"), settings), settings
    )
    calls = tick_events.groupBy("tick", *CALL_KEY).count()
    digest_key = ["eid", "tick", "count"]
    digests = (
        collect.join_comments(calls.select(digest_key).distinct(), candidate_lines)
        .filter(F.array_min("lines.seen_from") <= F.col("tick"))
        .select(*digest_key, comments.alias("comments"))
    )
    return lookup_join(calls, digests, digest_key, "inner")


def _unit_counts_per_tick(
    tick_events: DataFrame, events: DataFrame, history: DataFrame
) -> DataFrame:
    """Count distinct units per call and tick as a running total of first arrivals."""
    first_arrivals = (
        semi_join(arrivals(history), events, UNIT_CALL_KEY)
        .groupBy(*UNIT_CALL_KEY, "unid")
        .agg(F.min("seen_from").alias("seen_from"))
        .groupBy(*UNIT_CALL_KEY, "seen_from")
        .agg(F.count("unid").alias("units"))
        .groupBy(*UNIT_CALL_KEY)
        .agg(F.collect_list(F.struct("seen_from", "units")).alias("newcomers"))
    )
    running_total = "aggregate(newcomers, 0L, (n, new) -> n + IF(new.seen_from <= tick, new.units, 0))"
    return (
        collect.join_units(
            tick_events.select("tick", *CALL_KEY, "ag_id").distinct(), first_arrivals
        )
        .filter(F.array_min("newcomers.seen_from") <= F.col("tick"))
        .select("tick", *CALL_KEY, "ag_id", F.expr(running_total).alias("unit_count"))
    )


def _fold_updates(updates: DataFrame, ticks: Ticks, settings: Settings) -> DataFrame:
    """Apply each call's updates in order and return the states left at the end of each tick."""
    call_window = Window.partitionBy(*CALL_KEY).orderBy("tick", "step")

    def last_non_null(value: Column, frame_end: int = Window.currentRow) -> Column:
        frame = call_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.last(value, ignorenulls=True).over(frame)

    # An upsert inserts unless the call is on the board. Closed rows are evicted as their tick ends.
    call_write = F.when(F.col("details").isNotNull(), F.struct("tick", "details.xdts"))
    is_insert = F.expr(
        f"step = {_CALL} AND (prior IS NULL OR (prior.xdts IS NOT NULL AND prior.tick < tick))"
    )
    updates = updates.withColumns(
        {
            "prior": last_non_null(call_write, -1),
            "shown": last_non_null(F.col("details")),
        }
    )

    def forward_fill(col_name: str, is_update: Column) -> Column:
        """Forward-fill a column, wrapped in a struct so an insert's null resets earlier values."""
        return last_non_null(
            F.when(
                is_insert | (F.col("step") == _INHERITED) | is_update,
                F.struct(col_name),
            )
        )

    next_update_tick = F.lead("tick", default=len(ticks)).over(call_window)
    states = updates.select(
        *CALL_KEY,
        "shown.*",
        forward_fill("comments", F.col("step") == _DIGEST).alias("digest"),
        forward_fill("unit_count", F.col("counted_by") == F.col("shown.ag_id")).alias(
            "units"
        ),
        F.col("tick").alias("shown_from"),
        F.least(next_update_tick, ticks.first_expiring(settings.retention)).alias(
            "shown_until"
        ),
        F.col("shown").isNotNull().alias("inserted"),
    )
    return states.filter(
        "inserted AND xdts IS NULL AND shown_from < shown_until"
    ).select(
        *CALLS.names, "digest.comments", "units.unit_count", "shown_from", "shown_until"
    )
