"""Tests for the physical plan properties that jobs need in order to scale."""

import json
import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from liveboard.catalog import JOBS
from liveboard.comments import digests
from liveboard.comments.incremental import DigestTable
from liveboard.comments.lines import candidate_lines
from liveboard.operators import joins, sequences
from liveboard.plans.collect import prune_sources
from liveboard.settings import DEFAULTS, EXTRACT_TIME
from liveboard.sources.scratch import keeping
from liveboard.sources.snapshots import SnapshotStore
from liveboard.sources.tables import Sources, read_sources
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    get_executed_plan,
    run_reference_sql,
    write_tables,
)


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        "recent_calls",
        "comment_digests",
        "arrived_unit_counts",
        "merge_calls",
        "merge_comments",
        "merge_unit_counts",
        "merge_conflicts",
        "run_cycle",
        "staged_refresh_log",
    ],
)
def test_step_scans_calls_once_and_pushes_down_eid_ranges(
    spark, messy_dir, written_plans, job
):
    plan = "\n".join([get_executed_plan(JOBS[job](spark, messy_dir)), *written_plans])
    (events_scan,) = find_file_scans(plan, "agency_events")
    assert "EqualTo(open_and_curent,T)" in events_scan
    assert re.search(r"GreaterThan\(ad_ts,2024010111(52|40)00\)", events_scan)
    other_scans = [
        scan for table in Sources._fields[1:] for scan in find_file_scans(plan, table)
    ]
    assert other_scans and all(
        "GreaterThanOrEqual(eid," in scan for scan in other_scans
    )


def test_cycle_pushes_down_filters_and_prunes_columns(spark, messy_dir):
    plan = get_executed_plan(JOBS["run_cycle"](spark, messy_dir))
    (lines_scan,), (units_scan,) = find_file_scans(
        plan, "comment_lines"
    ), find_file_scans(plan, "unit_history")
    assert "EqualTo(comm_key,0)" in lines_scan and "arrived_at" not in lines_scan
    assert "EqualTo(unit_status,AR)" in units_scan and "cdts" not in units_scan


def test_cycle_skips_historical_data_in_clustered_sources(
    spark, configure, data_dir, folder
):
    def count_scanned_lines(source_dir):
        with keeping(spark) as materialize:
            pruned_sources = prune_sources(
                read_sources(spark, source_dir), EXTRACT_TIME, DEFAULTS, materialize
            )
        lines_df = candidate_lines(pruned_sources.comment_lines)
        assert lines_df.collect()
        scan = lines_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # Write many small files to simulate the file count of a large table.
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    original_dir = str(data_dir / "sf0.01")
    JOBS["cluster_sources"](spark, original_dir, folder.url)
    clustered_dir = SnapshotStore(folder).get().folder.url
    assert count_scanned_lines(clustered_dir) < count_scanned_lines(original_dir) / 3
    assert_tables_equal(
        JOBS["rebuild_board"](spark, clustered_dir),
        run_reference_sql("rebuild_board", original_dir),
    )


@pytest.mark.parametrize(
    "job", ["run_cycle", "join_comments", "latest_calls", "review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, messy_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(JOBS[job](spark, messy_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        "run_cycle",
        "digest_pages",
        "missed_calls",
        "lookback_coverage",
        "cycle_load",
        "open_call_load",
        "shared_events",
        "response_times",
        "frequent_comment_forms",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, configure, messy_dir, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Python|Pandas|Cartesian|Broadcast",
        get_executed_plan(JOBS[job](spark, messy_dir)),
    )


def test_chronology_shuffles_entries_once(spark, messy_dir, written_plans):
    JOBS["event_chronology"](spark, messy_dir)
    plan = "\n".join(written_plans)
    assert all(len(find_file_scans(plan, table)) == 1 for table in Sources._fields)
    assert plan.count("Exchange hashpartitioning(eid") == 1


def test_chronology_pushes_down_hot_key_filter(
    spark, configure, messy_dir, written_plans
):
    expected = run_reference_sql("event_chronology", messy_dir)
    [((hot_eid,), row_count)] = to_multiset(expected, "eid").most_common(1)
    configure({sequences.HOT_KEY_ROWS_CONF: str(row_count - 1)})
    assert_tables_equal(JOBS["event_chronology"](spark, messy_dir), expected)
    (segments_plan,) = (plan for plan in written_plans if "rangepartitioning" in plan)
    assert f"LessThanOrEqual(eid,{hot_eid})" in segments_plan


def test_initial_digest_load_writes_disjoint_key_ranges_in_one_pass(
    spark, configure, messy_dir, folder, written_plans
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = SnapshotStore(folder)
    DigestTable(store).create(read_sources(spark, messy_dir).comment_lines)
    (plan,) = written_plans
    assert plan.count("Exchange") == 2
    manifest = json.loads((store.latest().folder / "digests.json").read_text())
    ranges = sorted((low, high) for _, low, high, _ in manifest)
    assert len(ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(ranges)
    )


def test_changed_digests_are_recomputed_once_and_not_broadcast(
    spark, messy_dir, written_plans
):
    JOBS["incremental_digests"](spark, messy_dir)
    assert "\n".join(written_plans).count("Generate inline(opening") == 1
    (upsert_plan,) = (plan for plan in written_plans if "LeftOuter" in plan)
    assert "Broadcast" not in upsert_plan


@pytest.mark.parametrize(
    ("long_events", "scans", "salted"),
    [([], 1, False), ([1], 2, True), ([1, 2], 1, True)],
)
def test_archive_salts_lines_only_for_skewed_events(
    spark, monkeypatch, tmp_path, written_plans, long_events, scans, salted
):
    monkeypatch.setattr(digests, "_MOST_NAMED", 1)
    # Synthetic calls and comment lines, including nulls, empty strings and duplicates.
    common_fields = {
        "num_1": "N",
        "ad_ts": "UNKNOWN",
        "comm_key": 0,
        "arrived_at": at("12:00"),
    }
    texts = [None, "", "a", "a", "red car", "red car"]
    group_counts = {None: 400, 1: 3, 2: 3, 3: 300, 4: 0} | dict.fromkeys(
        long_events, 600
    )
    tables = {
        "agency_events": [common_fields | {"eid": eid} for eid in group_counts] * 2,
        "comment_lines": [
            common_fields | {"eid": eid, "lin_grp": -group or None, "comm": text}
            for eid, group_count in group_counts.items()
            for group in range(group_count)
            for text in texts
        ],
    }
    source_dir = write_tables(tmp_path, tables)
    assert_tables_equal(
        JOBS["call_summaries"](spark, source_dir),
        run_reference_sql("call_summaries", source_dir),
    )
    (plan,) = written_plans
    assert len(find_file_scans(plan, "comment_lines")) == scans
    assert ("_salt" in plan) == salted
    assert ("EqualTo(eid,1)" in plan) == (long_events == [1])


def test_calls_are_not_broadcast_once_per_tick(spark, messy_dir, written_plans):
    JOBS["board_history"](spark, messy_dir)
    per_tick_plans = "\n".join(
        plan for plan in written_plans if "Generate explode" in plan
    )
    assert set(re.findall(r"(\w+Join) .*, (?:Inner|LeftOuter)", per_tick_plans)) == {
        "SortMergeJoin"
    }


def test_board_stream_does_not_broadcast_above_row_threshold(
    spark, configure, messy_dir, written_plans
):
    configure({joins.BROADCAST_ROWS_CONF: "0"})
    board = JOBS["stream_board_state"](spark, messy_dir)
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)
    assert_tables_equal(board, run_reference_sql("stream_board_state", messy_dir))
