"""Tests that replaying many ticks in one pass matches running one cycle per tick."""

from collections import Counter
from datetime import timedelta
from functools import partial

from liveboard.plans import jobs, replay
from liveboard.plans.boards import BoardStore
from liveboard.plans.feed import regular_ticks
from liveboard.schemas import CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.tables import read_sources
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    at,
    to_multiset,
    compact,
    run_reference_sql,
    table,
    write_tables,
)

CUSTOM_SETTINGS = Settings(
    call_lookback=timedelta(minutes=6),
    comment_lookback=timedelta(minutes=15),
    unit_lookback=timedelta(minutes=4),
    retention=timedelta(minutes=12),
    refresh_interval=timedelta(seconds=45),
    separator="",
    digest_cap=25,
)


def assert_catch_up_matches(
    spark, folder, messy, messy_dir, initial_board, tick_times, settings
):
    store = BoardStore(folder, settings)
    ticks_df = table(spark, "refresh_ticks", [{"as_of": time} for time in tick_times])
    sources = read_sources(spark, messy_dir)
    assert (
        store.catch_up(table(spark, "board", initial_board), sources, ticks_df)
        == tick_times
    )
    expected = brute_force.boards_at(
        tick_times, initial_board, partial(brute_force.arrived_by, messy), settings
    )
    assert to_multiset(store.history()) == expected


def test_replay_resumes_from_board_with_closed_and_null_key_rows(
    spark, folder, messy, messy_dir
):
    deduplicated_board = list(
        {brute_force.values(row, CALL_KEY): row for row in messy["board"]}.values()
    )
    tick_times = regular_ticks(at("11:53"), at("12:12"), timedelta(minutes=1))
    assert_catch_up_matches(
        spark, folder, messy, messy_dir, deduplicated_board, tick_times, CUSTOM_SETTINGS
    )


def test_replay_preserves_rows_with_duplicate_keys(spark, folder, messy, messy_dir):
    tick_times = [at("11:56"), at("12:00")]
    assert_catch_up_matches(
        spark, folder, messy, messy_dir, messy["board"], tick_times, DEFAULTS
    )


def test_backfill_is_idempotent_and_partitioned_by_tick(spark, folder, messy_dir):
    for _ in range(2):
        jobs.replay_cycles(spark, messy_dir, folder.url)
    store = BoardStore(folder)
    assert_tables_equal(store.history(), run_reference_sql("replay_cycles", messy_dir))
    assert all(
        store.label(at("11:50")) in file
        for file in store.board(at("11:50")).inputFiles()
    )
    assert set(to_multiset(store.conflicts([at("12:00")]), "reason")) == {
        ("null_key",),
        ("duplicate_key",),
    }


def test_history_merges_validity_intervals_across_passes(spark, messy, messy_dir):
    since, until = at("11:00"), at("13:00")
    tick_times = regular_ticks(since, until, CUSTOM_SETTINGS.refresh_interval)
    assert len(tick_times) > replay.TICKS_PER_PASS
    history = jobs.board_history(
        spark, messy_dir, None, since, until, CUSTOM_SETTINGS
    ).collect()
    actual = Counter(
        (time, *row[:-2])
        for row in history
        for time in tick_times
        if row.valid_from <= time and (row.valid_to is None or time < row.valid_to)
    )
    assert actual == brute_force.boards_at(
        tick_times, [], partial(brute_force.fed_by, messy), CUSTOM_SETTINGS
    )
    starts, ends = (
        {(*row[:-2], row[boundary_col]) for row in history}
        for boundary_col in ("valid_from", "valid_to")
    )
    assert not starts & ends


def test_reopened_call_resets_state(spark, tmp_path):
    call = {
        "eid": 1,
        "num_1": "N1",
        "ag_id": "POL",
        "ad_ts": compact("12:01"),
        "open_and_curent": "T",
    }
    records = [
        ("12:01", "agency", {}),
        ("12:01", "location", {"curent": "T"}),
        ("12:01", "unit", {"unid": "U1", "unit_status": "AR"}),
        ("12:03", "agency", {"xdts": compact("12:03")}),
        ("12:05", "agency", {"ag_id": "FIR"}),
    ]
    feed = [
        call | {"seq": seq, "arrived_at": at(arrival_time), "kind": kind} | overrides
        for seq, (arrival_time, kind, overrides) in enumerate(records)
    ]
    history = jobs.board_history(spark, write_tables(tmp_path, {"change_feed": feed}))
    assert set(
        to_multiset(history, "ag_id", "unit_count", "valid_from", "valid_to")
    ) == {
        ("POL", 1, at("12:02"), at("12:04")),
        ("FIR", None, at("12:06"), at("14:02")),
    }
