"""Maintain the board directly from the change feed, without storing the source tables.

The state is a compacted copy of the feed, limited to records that can still affect the board. Even
a long-running event retains only enough comment lines to fill a digest. Late records are not
dropped; they take effect at the next tick.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liveboard.comments.digests import select_leading_lines
from liveboard.comments.lines import allowed_lines
from liveboard.functions.times import to_ntz_timestamp
from liveboard.history.feed import RECENCY_COLUMNS, select_records_by_kind
from liveboard.history.units import arrivals
from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import filter_recent
from liveboard.operators.joins import semi_join, disable_broadcast, union_all
from liveboard.plans.feed import (
    apply_row_changes,
    regular_ticks,
    history_to_changes,
    build_row_history,
    get_visible_versions,
)
from liveboard.schemas import BOARD, UNIT_CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.streaming.holding import MicroBatch, start_buffered_stream
from liveboard.streaming.landing import Landing
from liveboard.streaming.output import StreamOutput

# An event's state is evicted once it has been inactive for the retention period plus this long.
_GRACE_PERIOD = timedelta(hours=1)
# Record kind for state rows that only track when an event was last seen.
_LAST_SEEN = "last_heard"


def start_board_state(
    landing: Landing,
    output: StreamOutput,
    since: datetime,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Refresh the board at each refresh interval after ``since``, once the watermark reaches it.

    Each batch publishes its upserts and deletes as ``changes``, along with the resulting ``board``.
    """
    interval = settings.refresh_interval

    def floor_to_tick(timestamp: datetime) -> datetime:
        return since + interval * max((timestamp - since) // interval, 0)

    def get_records(batch: MicroBatch) -> DataFrame:
        return batch.rows["records"].filter("eid IS NOT NULL")

    def build_shared_tables(batch: MicroBatch) -> dict[str, DataFrame]:
        after = floor_to_tick(batch.after)
        until = floor_to_tick(batch.until)
        return {
            "versions": get_visible_versions(get_records(batch), after, until, interval)
        }

    def process_batch(batch: MicroBatch) -> None:
        previous_labels = [batch.previous.label] if batch.previous else []
        board = output.batches.read_all("board", BOARD, previous_labels)
        ticks = regular_ticks(floor_to_tick(batch.after), batch.until, interval)
        versions = batch.rows["versions"]
        history = build_row_history(
            board, get_records(batch), versions, ticks, settings, batch.keep
        )
        changes = batch.snapshot.write("changes", history_to_changes(history))
        batch.snapshot.write("board", apply_row_changes(board, changes))

    def select_rows_to_buffer(batch: MicroBatch) -> dict[str, DataFrame]:
        versions = batch.rows["versions"]
        now = floor_to_tick(batch.until)
        return {"records": _prune_state(get_records(batch), versions, now, settings)}

    feeds = {"records": landing.stream("change_feed")}
    return start_buffered_stream(
        feeds,
        landing,
        output,
        process_batch,
        select_rows_to_buffer,
        build_shared_tables,
    )


def read_board(output: StreamOutput) -> DataFrame:
    """Read the board as of the latest committed batch."""
    snapshot = output.batches.latest()
    return output.batches.read_all("board", BOARD, [snapshot.label] if snapshot else [])


def _prune_state(
    records: DataFrame, versions: DataFrame, now: datetime, settings: Settings
) -> DataFrame:
    """Keep only the records needed for ticks after ``now`` to match results from the full feed."""
    last_seen = records.groupBy("eid").agg(F.max("arrived_at").alias("arrived_at"))
    active_events = filter_recent(
        last_seen, "arrived_at", now, settings.retention + _GRACE_PERIOD
    )
    is_visible = F.col("arrived_at") <= to_ntz_timestamp(now)
    visible = records.filter(is_visible)

    latest_versions = versions.filter("replaced_at IS NULL")
    lines = allowed_lines(
        select_records_by_kind(visible, "comment"), settings
    ).distinct()
    compacted = [
        filter_recent(
            select_records_by_kind(latest_versions, "agency"),
            "ad_ts",
            now,
            settings.longest_lookback,
        ),
        select_records_by_kind(latest_versions, "location"),
        select_leading_lines(lines, ["eid"], settings).drop("place"),
        max_row_per_group(
            arrivals(select_records_by_kind(visible, "unit")),
            [*UNIT_CALL_KEY, "unid"],
            RECENCY_COLUMNS,
        ),
    ]
    return union_all(
        [
            records.filter(~is_visible),
            semi_join(union_all(compacted), disable_broadcast(active_events), ["eid"]),
            active_events.withColumn("kind", F.lit(_LAST_SEEN)),
        ]
    )
