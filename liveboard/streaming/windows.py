"""Sliding-window counts of new calls per agency, as of the end of each window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liveboard.functions.times import parse_compact, to_ntz_timestamp
from liveboard.operators.filters import filter_complete
from liveboard.schemas import CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.streaming.holding import MicroBatch, start_buffered_stream
from liveboard.streaming.landing import Landing
from liveboard.streaming.output import StreamOutput

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, ag_id string"
_COUNTS_SCHEMA = f"{_WINDOW_SCHEMA}, calls bigint"
_LATE_ROWS_SCHEMA = f"{_WINDOW_SCHEMA}, eid bigint, num_1 string, ad_ts string, arrived_at timestamp_ntz"


def start_call_windows(
    landing: Landing, output: StreamOutput, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Write exact call counts for windows of one call lookback that slide by the refresh interval.

    A count is final once written. Late rows are written to a separate table.
    """
    call_columns = [*CALL_KEY, "ag_id"]
    window_duration, slide_duration = (
        f"{period.total_seconds()} seconds"
        for period in (settings.call_lookback, settings.refresh_interval)
    )
    windowed_calls = (
        filter_complete(landing.stream("agency_events"), call_columns)
        .withColumn("called_at", parse_compact("ad_ts"))
        .withColumn("window", F.window("called_at", window_duration, slide_duration))
        .selectExpr(
            *call_columns,
            "arrived_at",
            "window.start AS window_start",
            "window.end AS window_end",
        )
        .filter("arrived_at < window_end")
    )
    window_key = ["window_start", "window_end", "ag_id"]

    def write_closed_windows(batch: MicroBatch) -> None:
        closed = batch.rows["calls"].filter(
            F.col("window_end") <= to_ntz_timestamp(batch.until)
        )
        is_newly_closed = F.col("window_end") > to_ntz_timestamp(batch.after)
        counts = (
            closed.filter(is_newly_closed)
            .groupBy(window_key)
            .agg(F.count_distinct(*CALL_KEY).alias("calls"))
        )
        batch.snapshot.write_all(
            {"call_windows": counts, "too_late": closed.filter(~is_newly_closed)}
        )

    def buffer_open_windows(batch: MicroBatch) -> dict[str, DataFrame]:
        pending = batch.rows["calls"].filter(
            F.col("window_end") > to_ntz_timestamp(batch.until)
        )
        first_seen = F.min("arrived_at").alias("arrived_at")
        return {"calls": pending.groupBy(*window_key, *CALL_KEY).agg(first_seen)}

    return start_buffered_stream(
        {"calls": windowed_calls},
        landing,
        output,
        write_closed_windows,
        buffer_open_windows,
    )


def read_call_windows(output: StreamOutput) -> DataFrame:
    return output.read("call_windows", _COUNTS_SCHEMA)


def read_late_rows(output: StreamOutput) -> DataFrame:
    """Read rows delivered after their window was finalized, with one row per missed window."""
    return output.read("too_late", _LATE_ROWS_SCHEMA)
