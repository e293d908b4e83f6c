"""Tests for the tables that jobs write to their target and how reruns affect them."""

from liveboard.catalog import JOBS
from liveboard.history.archive import open_archive_store
from liveboard.history.feed import CallTable
from liveboard.schemas import AGENCY_EVENTS, BOARD, CALL_KEY, FEED_KINDS, SOURCES
from liveboard.sources.ranged import FILE_ROWS_CONF
from liveboard.sources.snapshots import SnapshotStore
from liveboard.sources.staging import StagingTable
from liveboard.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    compact,
    run_reference_sql,
    write_tables,
)


def test_digests_ingest_overlapping_feeds_exactly_once(
    spark, configure, messy, messy_dir, tmp_path, folder
):
    configure({FILE_ROWS_CONF: "40"})
    partial_feed_dir = write_tables(
        tmp_path / "part", messy | {"change_feed": messy["change_feed"][:900]}
    )
    JOBS["incremental_digests"](spark, partial_feed_dir, folder.url)
    JOBS["incremental_digests"](spark, messy_dir, folder.url)
    rerun_df = JOBS["incremental_digests"](spark, messy_dir, folder.url)
    columns = ("eid", "comments", "line_count")
    assert to_multiset(rerun_df, *columns) == to_multiset(
        run_reference_sql("incremental_digests", messy_dir), *columns
    )
    assert set(to_multiset(rerun_df, "change_type")) == {("kept",)}
    assert SnapshotStore(folder).latest().read("digests", "eid bigint").isEmpty()


def test_advance_sources_incremental_runs_match_single_run(
    spark, messy, messy_dir, tmp_path, folder
):
    partial_feed_dir = write_tables(
        tmp_path / "part", messy | {"change_feed": messy["change_feed"][:900]}
    )
    JOBS["advance_sources"](spark, partial_feed_dir, folder.url)
    for _ in range(2):
        summary = JOBS["advance_sources"](spark, messy_dir, folder.url)
        assert_tables_equal(summary, run_reference_sql("advance_sources", messy_dir))
    snapshot = SnapshotStore(folder).get()
    assert not JOBS["recent_calls"](
        spark, snapshot.folder.url, as_of=at("14:00")
    ).isEmpty()
    invalid_records = (
        r
        for r in messy["change_feed"]
        if r["eid"] is None or r["kind"] not in FEED_KINDS
    )
    assert to_multiset(snapshot.read("set_aside", "seq bigint")) == {
        (r["seq"],): 1 for r in invalid_records
    }


def test_truncate_clears_rows_staged_by_previous_run(spark, messy_dir, folder):
    JOBS["stage_append"](spark, messy_dir, folder.url)
    JOBS["stage_truncate"](spark, messy_dir, folder.url)
    staged_df = StagingTable(folder, "versions", AGENCY_EVENTS).read()
    assert_tables_equal(staged_df, run_reference_sql("stage_truncate", messy_dir))
    assert folder.names() == ["versions"]


def test_apply_change_feed_is_idempotent(spark, messy, messy_dir, folder):
    store = SnapshotStore(folder)
    JOBS["apply_change_feed"](spark, messy_dir, folder.url)
    first_run_calls = to_multiset(CallTable(store).read())
    JOBS["apply_change_feed"](spark, messy_dir, folder.url)
    assert to_multiset(CallTable(store).read()) == first_run_calls
    versions = (row for row in messy["change_feed"] if row["kind"] == "agency")
    missing_key_seqs = {
        (row["seq"],): 1 for row in versions if not all(row[name] for name in CALL_KEY)
    }
    assert to_multiset(store.get().read("set_aside", "seq bigint")) == missing_key_seqs


def test_archive_overwrites_only_affected_date_partitions(spark, tmp_path, folder):
    def run_archive(name, timestamps):
        calls = [
            {"eid": 1, "num_1": name, "ad_ts": ts, "arrived_at": at("12:00")}
            for ts in timestamps
        ]
        return JOBS["call_summaries"](
            spark, write_tables(tmp_path / name, {"agency_events": calls}), folder.url
        )

    run_archive("first", ["20231231235959", compact("00:00"), "UNKNOWN"])
    assert run_archive("second", [compact("08:00")]).count() == 1
    assert open_archive_store(folder).labels() == [
        "2023-12-31",
        "2024-01-01",
        "undated",
    ]
    archived_df = open_archive_store(folder).read_all("calls", "num_1 string")
    assert to_multiset(archived_df) == {("first",): 2, ("second",): 1}


def test_union_of_valid_and_quarantined_rows_equals_source(spark, messy_dir, folder):
    JOBS["validate_sources"](spark, messy_dir, folder.url)
    snapshot = SnapshotStore(folder).get()
    for name, schema in SOURCES.items():
        quarantined_df = snapshot.read(f"{name}_quarantine", schema).drop("verdict")
        valid_df = snapshot.read(name, schema)
        assert to_multiset(valid_df) + to_multiset(quarantined_df) == to_multiset(
            read_table(spark, messy_dir, name)
        )
    assert set(
        to_multiset(JOBS["validate_sources"](spark, snapshot.folder.url), "verdict")
    ) == {("ok",)}


def test_purge_is_idempotent(spark, data_dir, folder):
    first_run = JOBS["purge_closed_events"](
        spark, str(data_dir / "sf0.001"), folder.url
    ).toArrow()
    second_run = JOBS["purge_closed_events"](
        spark, SnapshotStore(folder).get().folder.url
    ).toArrow()
    assert (0,) not in to_multiset(first_run, "rows_deleted")
    assert to_multiset(second_run, "rows_deleted") == {(0,): 4}
    assert to_multiset(second_run, "source_table", "rows_kept") == to_multiset(
        first_run, "source_table", "rows_kept"
    )


def test_key_repair_accounts_for_every_row(spark, messy_dir, folder):
    row_counts = to_multiset(
        JOBS["repair_board_keys"](spark, messy_dir, folder.url), *BOARD.names
    )
    removed_rows = spark.read.parquet(
        SnapshotStore(folder).get().path("removed").url
    ).collect()
    for row in removed_rows:
        row_counts[row[: len(BOARD)]] += row.copies
    assert row_counts == to_multiset(run_reference_sql("board_rows", messy_dir))
    assert {row.reason for row in removed_rows} == {
        "null_key",
        "duplicate_key",
        "repeated_row",
    }
