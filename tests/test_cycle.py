"""Tests for the refresh cycle against a hand-computed example, and for publishing guarantees."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from liveboard.plans import handover, jobs
from liveboard.plans.boards import BoardStore
from liveboard.plans.cycle import run_cycle
from liveboard.plans.reporting import CycleError
from liveboard.plans.staged import run_staged_cycle, staging_tables
from liveboard.schemas import SOURCES
from liveboard.settings import EXTRACT_TIME, DenyRule, Settings
from liveboard.sources.tables import read_sources, read_table
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    compact,
    run_reference_sql,
    write_tables,
)

EXPECTED_DIGEST = "caller waiting red car heading north undated"
COMPARED_COLUMNS = ("num_1", "tycod", "efeanme", "comments", "unit_count")
EXPECTED = Counter(
    [
        ("N1", "NEW", "ELM", EXPECTED_DIGEST, 2),
        # A second agency shares the event's comments, but not its units.
        ("N1F", "NEW", "ELM", EXPECTED_DIGEST, None),
        # Timestamp is at the cutoff but has a suffix; its only arrival has a null unit ID.
        ("N2", "NEW", "MAIN", None, 0),
        # Fifteen minutes old, so only the unit count is refreshed.
        ("N4", "OLD", None, "old", 2),
        # Its closing record is flagged "F", so it is filtered out before the merge.
        ("N6", "OLD", None, "old", 99),
        # A null overwrites the old value; the old digest is kept although every line is blocked.
        ("N8", None, "MAIN", "old", 99),
        # Exactly two hours old, so it is still retained.
        ("N9", "OLD", None, "old", 99),
        # A row with a null timestamp never expires.
        ("N11", "OLD", None, "old", 99),
    ]
)


def records(columns, *rows, **common_fields):
    return [
        dict(zip(columns.split(), row), arrived_at=at("11:59"), **common_fields)
        for row in rows
    ]


@pytest.fixture(scope="module")
def worked_example(tmp_path_factory):
    tables = {
        "agency_events": records(
            "eid num_1 ag_id ad_ts open_and_curent tycod xdts",
            (1, "N1", "POL", compact("11:58"), "T", "NEW"),
            (1, "N1F", "FIR", compact("11:58"), "T", "NEW"),
            (2, "N2", "POL", compact("11:52"), "T", "NEW", ""),
            (3, "N3", "POL", compact("11:52", ""), "T", "NEW"),
            (4, "N4", "POL", compact("11:45"), "T", "NEW"),
            (5, "N5", "POL", compact("11:56"), "T", "NEW", compact("11:59")),
            (6, "N6", "POL", compact("11:55"), "F", "NEW", compact("11:59")),
            (7, "N7", "POL", compact("11:57"), "T", "NEW"),
            (8, "N8", "POL", compact("11:54"), "T"),
        ),
        "locations": records(
            "eid efeanme curent",
            *[(1, "ELM", "T"), (1, "ELM", "T"), (1, "OAK", "F"), (7, "MAIN", "F")],
            *((eid, "MAIN", "T") for eid in (2, 3, 4, 5, 6, 8)),
        ),
        "comment_lines": records(
            "eid cdts lin_grp lin_ord comm_key comm",
            (1, compact("11:58:10"), 1, 2, 0, "heading north"),
            (1, compact("11:58:10"), 1, 1, 0, "red car"),
            (1, compact("11:58:05"), 2, 1, 0, "caller waiting"),
            (1, None, 1, 1, 0, "undated"),
            (1, compact("11:58:20"), 1, 1, 0, "unit is 10-23"),
            (1, compact("11:58:30"), 1, 1, 1, "system line"),
            (1, compact("11:58:40"), 1, 1, 0, None),
            (4, compact("11:59"), 1, 1, 0, "too late"),
            (7, compact("11:57:10"), 1, 1, 0, "no address yet"),
            (8, compact("11:55"), 1, 1, 0, "*** alert"),
        ),
        "unit_history": records(
            "eid num_1 ag_id unid unit_status",
            *((1, "N1", "POL", unit, "AR") for unit in ("U1", "U1", "U2")),
            (1, "N1", "POL", "U3", "DP"),
            (2, "N2", "POL", None, "AR"),
            (3, "N3", "POL", "U4", "AR"),
            (4, "N4", "POL", "U5", "AR"),
            (4, "N4", "POL", "U6", "AR"),
            (4, "N4", "FIR", "U7", "AR"),
        ),
        "board": records(
            "eid num_1 ad_ts",
            (4, "N4", compact("11:45")),
            (6, "N6", compact("11:55")),
            (8, "N8", compact("11:54")),
            (9, "N9", compact("10:00")),
            (10, "N10", compact("09:59:59")),
            (11, "N11", None),
            ag_id="POL",
            tycod="OLD",
            comments="old",
            unit_count=99,
        ),
    }
    return write_tables(tmp_path_factory.mktemp("worked_example"), tables)


def with_unreadable_units(sources):
    error_expr = F.raise_error(F.concat(F.lit("unreadable "), "unid")).cast("string")
    return sources._replace(
        unit_history=sources.unit_history.withColumn("unid", error_expr)
    )


def test_refresh_matches_worked_example_and_is_idempotent(
    spark, worked_example, folder
):
    for _ in range(2):
        assert (
            to_multiset(
                jobs.refresh_board(spark, worked_example, folder.url), *COMPARED_COLUMNS
            )
            == EXPECTED
        )
    assert BoardStore(folder).times() == [EXTRACT_TIME]


def test_refresh_continues_from_rebuilt_board(spark, worked_example, folder):
    jobs.rebuild_board(spark, worked_example, folder.url)
    refreshed_df = jobs.refresh_board(
        spark, worked_example, folder.url, as_of=at("13:52")
    )
    assert sorted(row.num_1 for row in refreshed_df.collect()) == [
        "N1",
        "N1F",
        "N2",
        "N3",
        "N8",
    ]
    assert BoardStore(folder).board(at("13:00")).count() == 6


def test_cycle_matches_brute_force_with_custom_settings_and_shuffled_rows(
    spark, messy, messy_dir
):
    settings = Settings(
        call_lookback=timedelta(minutes=5),
        comment_lookback=timedelta(minutes=30),
        unit_lookback=timedelta(minutes=3),
        retention=timedelta(minutes=45),
        deny_rules=(DenyRule("long", "[xy🚑]{9}"),),
        separator=" | ",
        digest_cap=40,
    )
    sources = read_sources(spark, messy_dir).map(lambda df: df.repartition(5))
    cycle = run_cycle(
        read_table(spark, messy_dir, "board"), sources, at("11:57"), settings
    )
    expected = brute_force.cycle(messy["board"], messy, at("11:57"), settings)
    assert to_multiset(cycle.board) == brute_force.board_multiset(expected)


def test_failed_cycle_is_reported_and_preserves_previous_board(
    spark, worked_example, folder, caplog
):
    previous_df = jobs.publish_board(
        spark, worked_example, folder.url, as_of=at("11:58")
    )
    store = BoardStore(folder)
    with pytest.raises(CycleError):
        store.refresh(
            previous_df,
            with_unreadable_units(read_sources(spark, worked_example)),
            EXTRACT_TIME,
        )
    assert "the cycle of 2024-01-01 12:00:00 failed" in caplog.text
    failures_df = store.journal().filter("error IS NOT NULL AND started_at IS NOT NULL")
    assert to_multiset(failures_df, "work") == {
        ("the cycle of 2024-01-01 12:00:00",): 1
    }
    assert store.times() == [at("11:58")]
    assert to_multiset(store.board()) == to_multiset(previous_df)


@pytest.mark.parametrize(
    "job",
    [
        jobs.refresh_board,
        jobs.staged_refresh_log,
        jobs.rebuild_board,
        jobs.replay_cycles,
    ],
)
def test_missing_column_is_reported_as_cycle_error(
    spark, tmp_path, folder, caplog, job
):
    source_dir = write_tables(tmp_path / "tables", {"board": [{"eid": 1}]})
    jobs.publish_board(spark, source_dir, folder.url, as_of=at("11:58"))
    locations_path = f"{source_dir}/locations.parquet"
    pq.write_table(pq.read_table(locations_path).drop_columns("curent"), locations_path)
    with pytest.raises(CycleError):
        job(spark, source_dir, folder.url)
    store = BoardStore(folder)
    assert "ERROR" in caplog.text and to_multiset(store.journal(), "error") == {
        ("SchemaError",): 1
    }
    assert to_multiset(store.board(), "eid") == {(1,): 1}


def test_staged_cycle_reports_failed_step_and_next_run_recovers(
    spark, messy_dir, folder
):
    store = BoardStore(folder)
    sources = with_unreadable_units(read_sources(spark, messy_dir))
    with pytest.raises(CycleError, match=r"step 3 \(collect_counts\)"):
        run_staged_cycle(
            store, read_table(spark, messy_dir, "board"), sources, at("11:00")
        )
    assert store.times() == []

    jobs.staged_refresh_log(spark, messy_dir, folder.url)
    assert_tables_equal(store.board(), run_reference_sql("refresh_board", messy_dir))
    assert_tables_equal(
        store.conflicts().drop("as_of"), run_reference_sql("merge_conflicts", messy_dir)
    )


def test_notifications_are_sent_once_per_call_and_reason(spark, tmp_path, folder):
    def get_notifications(time_of_day, unit_count):
        board = records(
            "eid num_1 ag_id tycod unit_count comments xdts",
            (1, "fire", "FIR", "BLDGFIRE", unit_count),
            (1, "fire", "FIR", "BLDGFIRE", unit_count),
            (2, "waiting", "EMS", "chest "),
            (3, "words", "POL", "NOISE", 1, "someone is TRAPPED"),
            (4, "quiet", "POL", "NOISE", 1),
            (5, "closed", "POL", "ROBBERY", 5, None, compact("11:59")),
            (None, "keyless", "POL", "ROBBERY", 5),
            *((6, agency, agency, "CRASH", 1) for agency in ("POL", "FIR", "EMS")),
            ad_ts=compact("11:53"),
        )
        source_dir = write_tables(tmp_path / time_of_day[-2:], {"board": board})
        notifications_df = jobs.evaluate_board(
            spark, source_dir, folder.url, at(time_of_day)
        )
        return sorted(
            to_multiset(notifications_df, "num_1", "reasons", "priority").elements()
        )

    assert get_notifications("12:00", unit_count=1) == [
        *((agency, "many_agencies", 3) for agency in ("EMS", "FIR", "POL")),
        ("fire", "urgent_type", 3),
        ("waiting", "urgent_type", 3),
        ("words", "urgent_wording", 3),
    ]
    assert get_notifications("12:02", unit_count=3) == [
        ("fire", "urgent_type,many_units", 2),
        ("waiting", "urgent_type,no_unit_yet", 2),
    ]
    assert get_notifications("12:04", unit_count=2) == []
    assert get_notifications("12:06", unit_count=3) == []


def test_separate_runs_share_data_through_staging_tables(
    spark, messy, messy_dir, folder
):
    settings = Settings(
        table_names={name: f"site_{name}" for name in [*SOURCES, "calls"]}
    )
    for name in SOURCES:
        read_table(spark, messy_dir, name).createOrReplaceTempView(
            settings.name_of(name)
        )
    jobs.publish_board(spark, messy_dir, folder.url, at("11:50"))
    expected = messy["board"]
    for as_of, num_collect_runs in [(at("11:58"), 1), (at("12:00"), 2)]:
        for _ in range(num_collect_runs):
            handover.collect_to_staging(spark, folder.url, as_of, settings)
        board_df = handover.merge_from_staging(spark, folder.url, as_of, settings)
        handover.purge_staging(spark, folder.url, settings)
        arrived_rows = {
            name: [r for r in messy[name] if r["arrived_at"] <= as_of]
            for name in SOURCES
        }
        expected = brute_force.cycle(expected, arrived_rows, as_of, settings)
        assert to_multiset(board_df) == brute_force.board_multiset(expected)
    assert (
        "site_calls" in folder.names() and not BoardStore(folder).conflicts().isEmpty()
    )
    assert all(
        staging_table.read().isEmpty()
        for staging_table in staging_tables(folder, settings)
    )
