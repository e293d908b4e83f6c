"""Per-call results emitted when the lookback expires: digests, unit counts and unanswered alerts.

A row counts towards a call if it arrives within the call's *window*, which runs from one retention
period before the call to its deadline. Rows are buffered while any window could still include them,
so all of a call's rows are processed in one micro-batch and each result is final when written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liveboard.comments.digests import merge_partial_digests, build_partial_digests
from liveboard.comments.lines import LINE_COLUMNS, filter_event_lines
from liveboard.functions.times import (
    to_interval,
    parse_compact,
    time_cutoff,
    to_ntz_timestamp,
)
from liveboard.history.units import arrivals
from liveboard.operators.aggregates import count_distinct_by
from liveboard.operators.filters import empty_to_null, filter_code, filter_complete
from liveboard.operators.joins import anti_join, lookup_join
from liveboard.operators.ranges import join_trailing_window
from liveboard.schemas import ARRIVED, CALL_KEY, UNIT_CALL_KEY, UNIT_COUNTS
from liveboard.settings import DEFAULTS, Settings
from liveboard.streaming.holding import MicroBatch, start_buffered_stream
from liveboard.streaming.landing import Landing
from liveboard.streaming.output import StreamOutput

_CALL_KEY_SCHEMA = "eid bigint, num_1 string, ad_ts string"
_DIGESTS_SCHEMA = f"{_CALL_KEY_SCHEMA}, comments string, line_count bigint"
_UNANSWERED_SCHEMA = (
    f"{_CALL_KEY_SCHEMA}, first_seen_at timestamp_ntz, deadline timestamp_ntz"
)


def start_digests(
    landing: Landing, output: StreamOutput, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Write each call's digest as of the end of the comment lookback."""
    window = _CallWindow(CALL_KEY, settings.retention, settings.comment_lookback)
    lines = filter_event_lines(landing.stream("comment_lines"), settings)

    def process_batch(batch: MicroBatch) -> None:
        calls = window.due_calls(batch)
        digest_key = ["eid", "deadline"]
        partial_digests = window.join(
            calls.select(digest_key).distinct(),
            batch.rows["evidence"],
            ["eid"],
            lambda df, group_keys: build_partial_digests(df, group_keys, settings),
        )
        merged = merge_partial_digests(partial_digests, digest_key, settings)
        digests = lookup_join(calls, merged, digest_key, "inner")
        batch.snapshot.write(
            "digests", digests.select(*CALL_KEY, "comments", "line_count")
        )

    return window.start(
        lines.select("eid", *LINE_COLUMNS, "arrived_at"), landing, output, process_batch
    )


def read_digests(output: StreamOutput) -> DataFrame:
    return output.read("digests", _DIGESTS_SCHEMA)


def start_unit_counts(
    landing: Landing, output: StreamOutput, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Write each call's count of distinct arrived units as of the end of the unit lookback."""
    call_key = [*UNIT_CALL_KEY, "ad_ts"]
    window = _CallWindow(call_key, settings.retention, settings.unit_lookback)
    unit_arrivals = arrivals(landing.stream("unit_history"))

    def process_batch(batch: MicroBatch) -> None:
        units = window.join(
            window.due_calls(batch),
            batch.rows["evidence"],
            UNIT_CALL_KEY,
            _deduplicate_rows,
        )
        batch.snapshot.write(
            "unit_counts", count_distinct_by(units, call_key, "unid", "unit_count")
        )

    return window.start(
        unit_arrivals.select(*UNIT_CALL_KEY, "unid", "arrived_at"),
        landing,
        output,
        process_batch,
    )


def read_unit_counts(output: StreamOutput) -> DataFrame:
    return output.read("unit_counts", UNIT_COUNTS)


def start_unanswered(
    landing: Landing, output: StreamOutput, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Emit an alert for each call still open with no unit arrival when the unit lookback ends."""
    window = _CallWindow(CALL_KEY, settings.retention, settings.unit_lookback)
    # The join key omits the agency, because a unit from any agency can answer a call.
    join_keys = ["eid", "num_1"]
    unit_arrivals = filter_code(landing.stream("unit_history"), "unit_status", ARRIVED)

    def process_batch(batch: MicroBatch) -> None:
        open_calls = window.due_calls(batch).filter("NOT closed").drop("closed")
        answered = window.join(
            open_calls, batch.rows["evidence"], join_keys, _deduplicate_rows
        )
        batch.snapshot.write("unanswered", anti_join(open_calls, answered, CALL_KEY))

    return window.start(
        unit_arrivals.select(*join_keys, "arrived_at"), landing, output, process_batch
    )


def read_unanswered(output: StreamOutput) -> DataFrame:
    return output.read("unanswered", _UNANSWERED_SCHEMA)


def _deduplicate_rows(rows: DataFrame, _by: Sequence[str]) -> DataFrame:
    return rows.drop("arrived_at").distinct()


class _CallWindow:
    """Time window from ``lead`` before to ``lookback`` after each call identified by ``key``."""

    def __init__(self, key: Sequence[str], lead: timedelta, lookback: timedelta):
        self._key = key
        self._lookback = lookback
        self._length = lead + lookback

    def start(
        self,
        activity_df: DataFrame,
        landing: Landing,
        output: StreamOutput,
        process_batch: Callable[[MicroBatch], None],
    ) -> StreamingQuery:
        """Start a stream that buffers call versions and ``activity_df`` for the window length."""
        versions = (
            empty_to_null(filter_complete(landing.stream("agency_events"), self._key))
            .withColumn(
                "deadline", parse_compact("ad_ts") + to_interval(self._lookback)
            )
            .selectExpr(
                *self._key, "deadline", "xdts IS NOT NULL AS closed", "arrived_at"
            )
        )
        feeds = {"versions": versions, "evidence": activity_df}
        return start_buffered_stream(
            feeds, landing, output, process_batch, hold=self._length
        )

    def due_calls(self, batch: MicroBatch) -> DataFrame:
        """Return one row per call that is due in this batch and has a version within its window."""
        deadline = F.col("deadline")
        is_due = (deadline > to_ntz_timestamp(batch.after)) & (
            deadline <= to_ntz_timestamp(batch.until)
        )
        in_window = F.col("arrived_at").between(
            time_cutoff(deadline, self._length), deadline
        )
        calls = (
            batch.rows["versions"]
            .filter(is_due & in_window)
            .groupBy(*self._key, "deadline")
        )
        first_seen = F.min("arrived_at")
        closed = F.bool_or("closed")
        return batch.keep(
            calls.agg(first_seen.alias("first_seen_at"), closed.alias("closed"))
        )

    def join(
        self,
        calls: DataFrame,
        rows: DataFrame,
        join_keys: Sequence[str],
        summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> DataFrame:
        """Join each call on ``join_keys`` to summaries of the rows that arrived in its window."""
        return join_trailing_window(
            calls, rows, join_keys, "deadline", "arrived_at", self._length, summarize
        )
