"""Backfill jobs that replay stored tables through each stream in arrival order.

``deliveries`` is the number of batches the input is split into; it does not affect the result.
Rerunning a job with the same ``target`` resumes where it stopped, and rerunning a completed job
writes nothing new. To stream from a live landing folder instead, see ``live``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from liveboard.comments.lines import candidate_lines
from liveboard.operators.filters import filter_code
from liveboard.plans.boards import BoardStore
from liveboard.schemas import ARRIVED, CALL_KEY
from liveboard.settings import DEFAULTS, EXTRACT_TIME, FEED_END, Settings
from liveboard.sources.scratch import output_folder
from liveboard.sources.tables import read_sources, read_table
from liveboard.streaming import alerts, board_state, deadlines, ingest, windows
from liveboard.streaming.landing import Landing, play_back
from liveboard.streaming.output import StreamOutput, run_to_end
from liveboard.streaming.refresh import start_refresh


def _read_feed(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {"change_feed": read_table(spark, source_dir, "change_feed")}


def _read_pruned_sources(
    spark: SparkSession, source_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read source tables, pruning rows and columns that no stream uses to avoid copying them."""
    pruners = {
        "agency_events": lambda df: df.select(*CALL_KEY, "ag_id", "xdts", "arrived_at"),
        "comment_lines": candidate_lines,
        "unit_history": lambda df: filter_code(df, "unit_status", ARRIVED).drop("cdts"),
    }
    return {name: pruners[name](read_table(spark, source_dir, name)) for name in names}


def _backfill(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    start_query: Callable[[Landing, StreamOutput], StreamingQuery],
    target: str | None,
    deliveries: int | None,
    until: datetime = datetime.max,
) -> StreamOutput:
    output = StreamOutput(output_folder(spark, target))
    landing = Landing(output.folder / "landing")
    play_back(tables, landing, partial(start_query, landing, output), until, deliveries)
    return output


def refresh_at_ticks(
    ticks: DataFrame,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> BoardStore:
    """Send ticks to the refresh stream at ``target`` and run it until all are processed.

    Calling it again with the same target resumes that stream.
    """
    spark = ticks.sparkSession
    output = StreamOutput(output_folder(spark, target))
    landing = Landing(output.folder / "landing")
    landing.deliver({"refresh_ticks": ticks})
    load_sources = partial(read_sources, spark, source_dir)
    run_to_end(
        start_refresh(landing.stream("refresh_ticks"), load_sources, output, settings)
    )
    return BoardStore(output.folder, settings)


def stream_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a board for every unprocessed tick in the log and return the latest board.

    Each cycle runs as of its tick's timestamp and reads the rows that had arrived by then. With an
    existing ``target``, it resumes from the last complete version and ignores partial writes.
    """
    ticks = read_table(spark, source_dir, "refresh_ticks")
    return refresh_at_ticks(ticks, source_dir, target, settings).board()


def stream_board_state(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    since: datetime = EXTRACT_TIME,
    until: datetime = FEED_END,
    settings: Settings = DEFAULTS,
    deliveries: int | None = None,
) -> DataFrame:
    """Maintain the board incrementally from the change feed and return its final state.

    A cycle runs at every refresh interval from ``since`` to ``until``. It uses the latest record of
    each call and address, plus all comment lines and unit rows so far. The history is never read,
    so the cost of a cycle does not grow with it.
    """
    start_query = partial(board_state.start_board_state, since=since, settings=settings)
    output = _backfill(
        spark, _read_feed(spark, source_dir), start_query, target, deliveries, until
    )
    return board_state.read_board(output)


def stream_ingest_feed(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Ingest the change feed into the source tables exactly once and return a summary.

    Redelivered records are deduplicated. Records with an unknown kind or no event are quarantined
    unchanged. The summary has record and event counts per destination.
    """
    output = _backfill(
        spark, _read_feed(spark, source_dir), ingest.start_ingest, target, deliveries
    )
    return ingest.ingest_summary(output)


def stream_comment_digests(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int | None = None,
) -> DataFrame:
    """Return each call's comment digest, finalized at the end of the comment lookback.

    Lines are included if they arrived between one retention period before the call and that
    deadline. The call itself must have arrived in the same range. Flags are ignored.
    ``line_count`` includes lines truncated from the digest.
    """
    start_query = partial(deadlines.start_digests, settings=settings)
    tables = _read_pruned_sources(spark, source_dir, "agency_events", "comment_lines")
    return deadlines.read_digests(
        _backfill(spark, tables, start_query, target, deliveries)
    )


def stream_unit_counts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int | None = None,
) -> DataFrame:
    """Return each call's count of arrived units, finalized at the end of the unit lookback.

    Arrivals are counted from one retention period before the call up to that deadline, including
    those received before the call record. Counts are exact. Calls with no arrivals are omitted.
    """
    start_query = partial(deadlines.start_unit_counts, settings=settings)
    tables = _read_pruned_sources(spark, source_dir, "agency_events", "unit_history")
    output = _backfill(spark, tables, start_query, target, deliveries)
    return deadlines.read_unit_counts(output)


def stream_unanswered_calls(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    until: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
    deliveries: int | None = None,
) -> DataFrame:
    """Return calls that were still open with no unit arrival at the end of the unit lookback.

    The alert fires on timeout and is not retracted if a unit arrives later.
    Calls whose deadline is after ``until`` are not evaluated.
    """
    start_query = partial(deadlines.start_unanswered, settings=settings)
    tables = _read_pruned_sources(spark, source_dir, "agency_events", "unit_history")
    output = _backfill(spark, tables, start_query, target, deliveries, until)
    return deadlines.read_unanswered(output)


def stream_call_windows(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    deliveries: int | None = None,
) -> DataFrame:
    """Count new calls per agency over sliding windows, as of the end of each window.

    Windows are one call lookback long and slide by the refresh interval. A call is counted once in
    each window that contains its event time and was still open when the call arrived.
    """
    start_query = partial(windows.start_call_windows, settings=settings)
    tables = _read_pruned_sources(spark, source_dir, "agency_events")
    return windows.read_call_windows(
        _backfill(spark, tables, start_query, target, deliveries)
    )


def stream_major_call_alerts(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Return one alert for each call at which a third distinct unit arrived.

    The alert identifies that unit and records when the first and third arrivals were received.
    Repeated arrivals of a unit are deduplicated, and later units do not trigger another alert.
    """
    start_query = alerts.start_major_call_alerts
    tables = _read_pruned_sources(spark, source_dir, "unit_history")
    return alerts.read_major_call_alerts(
        _backfill(spark, tables, start_query, target, deliveries)
    )
