"""Build the board from an append-only change feed, where later records supersede earlier ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveboard.comments.lines import LINE_COLUMNS
from liveboard.functions.times import (
    bisect_times,
    ceil_periods_between,
    to_ntz_timestamp,
)
from liveboard.history.feed import RECENCY_COLUMNS, select_records_by_kind
from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import empty_to_null
from liveboard.operators.joins import anti_join, disable_broadcast, union_all
from liveboard.plans.replay import Ticks, replay
from liveboard.schemas import BOARD, CALL_KEY, FEED_KINDS, SOURCES
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import Materializer, materialize, recompute
from liveboard.sources.tables import Sources

UPSERT, DELETE = "upsert", "delete"


def regular_ticks(
    after: datetime, until: datetime, interval: timedelta
) -> list[datetime]:
    """Return a tick every ``interval`` from ``after`` (exclusive) to ``until`` (inclusive)."""
    return [after + interval * i for i in range(1, (until - after) // interval + 1)]


def get_visible_versions(
    feed: DataFrame, after: datetime, until: datetime, interval: timedelta
) -> DataFrame:
    """Return the latest version of each call and address at each of the ``regular_ticks``.

    ``replaced_at`` is the arrival time of the next visible version, or null for the version that
    is current at ``until``.
    """
    arrived = feed.filter(F.col("arrived_at") <= to_ntz_timestamp(until))
    records = empty_to_null(
        union_all(
            select_records_by_kind(arrived, kind) for kind in ("agency", "location")
        )
    )
    # Addresses have no call number or call time, so they are effectively keyed by event.
    keys = ["kind", *CALL_KEY]
    tick = F.greatest(ceil_periods_between(after, "arrived_at", interval), F.lit(1))
    latest_per_tick = max_row_per_group(
        records.withColumn("tick", tick), [*keys, "tick"], RECENCY_COLUMNS
    )
    replaced_at = F.lead("arrived_at").over(Window.partitionBy(*keys).orderBy("tick"))
    return latest_per_tick.withColumn("replaced_at", replaced_at).drop("tick")


def build_row_history(
    board: DataFrame,
    feed: DataFrame,
    versions: DataFrame,
    times: Sequence[datetime],
    settings: Settings = DEFAULTS,
    materializer: Materializer = recompute,
) -> DataFrame:
    """Build the SCD Type 2 history of the board rows, running one cycle at each of ``times``.

    Each state is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). ``valid_from``
    is null for rows of the initial ``board``, and ``valid_to`` is null for rows still current after
    the last tick. ``versions`` is the output of ``get_visible_versions`` for the same ticks.
    """
    batches = list(Ticks.in_passes(times))
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    batch_starts = [
        *(to_ntz_timestamp(ticks.times[0]) for ticks in batches),
        null_timestamp,
    ]
    history_dfs = [
        board.withColumns({"valid_from": null_timestamp, "valid_to": batch_starts[0]})
    ]
    for ticks, next_start in zip(batches, batch_starts[1:]):
        spans = replay(
            board,
            _feed_to_sources(feed, versions, ticks),
            ticks,
            settings,
            materializer,
        ).spans
        if ticks is not batches[-1]:
            spans = materialize(spans)
        board = spans.filter(F.col("shown_until") == len(ticks)).select(BOARD.names)
        history_dfs.append(
            spans.select(
                *BOARD.names,
                ticks.time_at("shown_from").alias("valid_from"),
                F.coalesce(ticks.time_at("shown_until"), next_start).alias("valid_to"),
            )
        )
    return _merge_adjacent_spans(union_all(history_dfs))


def history_to_changes(history: DataFrame) -> DataFrame:
    """Convert a row history into a changelog of upserts and deletes, each with its ``as_of``."""
    replaced_at = F.lead("valid_from").over(
        Window.partitionBy(*CALL_KEY).orderBy("valid_from")
    )
    deleted_at = "nullif(valid_to, replaced_at)"
    change_events = F.expr(
        f"stack(2, '{UPSERT}', valid_from, '{DELETE}', {deleted_at})"
    )
    return (
        history.withColumn("replaced_at", replaced_at)
        .select(change_events.alias("change", "as_of"), *BOARD.names)
        .filter("as_of IS NOT NULL")
    )


def apply_row_changes(board: DataFrame, changes: DataFrame) -> DataFrame:
    latest_changes = max_row_per_group(changes, CALL_KEY, ["as_of"])
    upserts = latest_changes.filter(F.col("change") == UPSERT).select(BOARD.names)
    return anti_join(board, disable_broadcast(changes), CALL_KEY).unionByName(upserts)


def _feed_to_sources(feed: DataFrame, versions: DataFrame, ticks: Ticks) -> Sources:
    feed = feed.filter(F.col("arrived_at") <= to_ntz_timestamp(ticks.times[-1]))
    span_columns = {
        "seen_from": ticks.first_seeing(),
        "seen_until": bisect_times("replaced_at", ticks.times),
    }
    visible_versions = versions.withColumns(span_columns).filter(
        "seen_from < seen_until"
    )

    def get_records(kind: str) -> DataFrame:
        return select_records_by_kind(feed, kind).withColumn(
            "seen_from", ticks.first_seeing()
        )

    def get_versions(kind: str) -> DataFrame:
        return visible_versions.filter(F.col("kind") == kind).select(
            *SOURCES[FEED_KINDS[kind]].names, *span_columns
        )

    lines = get_records("comment").select(
        "seq", "eid", "comm_key", *LINE_COLUMNS, "seen_from"
    )
    return Sources(
        get_versions("agency"),
        get_versions("location"),
        lines.distinct(),
        get_records("unit"),
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*CALL_KEY).orderBy("valid_from")
    values = F.struct(*BOARD.names)
    span_end = F.struct(F.col("valid_to").alias("at"), values.alias("values"))
    span_start = F.struct(F.col("valid_from").alias("at"), values.alias("values"))
    flagged_spans = spans.withColumns(
        {
            "opens": ~F.lag(span_end).over(window).eqNullSafe(span_start),
            "closes": ~F.lead(span_start).over(window).eqNullSafe(span_end),
        }
    )
    merged_valid_from = F.max(F.when(F.col("opens"), F.col("valid_from"))).over(window)
    return (
        flagged_spans.withColumn("valid_from", merged_valid_from)
        .filter("closes")
        .select(spans.columns)
    )
