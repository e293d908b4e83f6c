"""Tests for streaming jobs across micro-batch boundaries, restarts, retries and idle periods."""

import time
from itertools import repeat

import pytest
from pyspark.sql import functions as F

from liveboard.catalog import JOBS
from liveboard.functions.times import to_ntz_timestamp
from liveboard.plans.boards import BoardStore
from liveboard.sources.tables import read_table
from liveboard.streaming import alerts
from liveboard.streaming.jobs import refresh_at_ticks
from tests.support import assert_tables_equal, at, compact, run_reference_sql, table

CALL = {
    "eid": 1,
    "num_1": "N1",
    "ag_id": "POL",
    "ad_ts": compact("12:01"),
    "open_and_curent": "T",
}
PLAYBACK_JOBS = [
    "stream_board_state",
    "stream_ingest_feed",
    "stream_comment_digests",
    "stream_unit_counts",
    "stream_unanswered_calls",
    "stream_call_windows",
    "stream_major_call_alerts",
]


def test_refresh_resumes_after_partially_written_snapshot(spark, messy_dir, folder):
    ticks_df = read_table(spark, messy_dir, "refresh_ticks")
    store = refresh_at_ticks(
        ticks_df.filter(F.col("as_of") < to_ntz_timestamp(at("11:52"))),
        messy_dir,
        folder.url,
    )
    label = store.label(at("11:52"))
    with pytest.raises(InterruptedError), store.versions.publishing(
        label
    ) as uncommitted_snapshot:
        uncommitted_snapshot.write("board", read_table(spark, messy_dir, "board"))
        raise InterruptedError
    snapshots_before = store.versions.snapshots()
    assert store.last_time() == at("11:50")

    refresh_at_ticks(ticks_df, messy_dir, folder.url)
    snapshots_after = store.versions.snapshots()
    assert snapshots_after[: len(snapshots_before)] == snapshots_before
    assert_tables_equal(store.history(), run_reference_sql("replay_cycles", messy_dir))
    assert_tables_equal(
        store.summary(), run_reference_sql("board_version_sizes", messy_dir)
    )
    assert (
        refresh_at_ticks(ticks_df, messy_dir, folder.url).versions.snapshots()
        == snapshots_after
    )


def run_until_board_published(query, folder):
    deadline = time.monotonic() + 120
    try:
        while not BoardStore(folder).times():
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()


def complete_and_crash(marker):
    marker.write_text("")
    raise InterruptedError


def test_backfill_rejects_landing_directory_populated_by_another_writer(
    spark, messy_dir, folder
):
    (folder / "landing" / "agency_events.parquet").make_folder()
    with pytest.raises(FileExistsError):
        JOBS["stream_call_windows"](spark, messy_dir, folder.url)
