"""Job tests on small synthetic inputs, checked against hand-computed results, not reference SQL."""

from collections import Counter
from datetime import timedelta

import pytest

from liveboard.catalog import JOBS
from tests.support import at, to_multiset, compact, write_tables

RECENT = compact("11:55")
OLD = compact("10:00", suffix="")
EXPIRED = compact("09:59:59")


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    defaults = {"arrived_at": at("11:00"), **common_fields}
    return [defaults | dict(zip(columns.split(), row)) for row in values]


@pytest.fixture
def result(spark, tmp_path):
    def run_job(job: str, *columns: str, **tables: list[dict]) -> Counter:
        return to_multiset(JOBS[job](spark, write_tables(tmp_path, tables)), *columns)

    return run_job


def test_board_changes(result):
    board = rows(
        "eid ad_ts tycod xdts",
        *[(1, RECENT, "NOISE")] * 2,
        (2, RECENT, ""),
        (3, OLD),
        (4, EXPIRED),
        (5, EXPIRED, None, "x"),
        (None, None),
        num_1="N",
    )
    calls = rows(
        "eid tycod esz xdts",
        (1, "FIRE", 9),
        (2, None),
        (6, "NEW"),
        (7, "COMES AND GOES", None, "x"),
        num_1="N",
        ad_ts=RECENT,
        open_and_curent="T",
        curent="T",
    )
    columns = ("eid", "change_type", "changed_columns")
    assert result(
        "board_changes", *columns, board=board, agency_events=calls, locations=calls
    ) == {
        (1, "updated", "tycod,esz"): 2,
        (4, "expired", None): 1,
        (5, "closed", None): 1,
        (6, "inserted", None): 1,
    }


def test_stale_board_rows(result):
    call = {"num_1": "N", "ad_ts": OLD, "ag_id": "POL"}
    board = rows(
        "eid tycod unit_count",
        (None,),
        (1,),
        (2, "A"),
        (3, "A"),
        (4, "", 1),
        (5,),
        **call,
    )
    events = rows(
        "eid tycod xdts", (None,), (2, "B", "x"), (3, None), (4, None), (5,), **call
    )
    units = rows(
        "eid unid ag_id",
        *[(4, "U1"), (4, "U1"), (4, "U2"), (4, ""), (4, "U3", "FIR"), (5, None)],
        **call,
        unit_status="AR",
    )
    columns = ("eid", "finding", "unit_count", "source_units")
    assert result(
        "stale_board_rows",
        *columns,
        board=board,
        agency_events=events,
        unit_history=units,
    ) == {
        (None, "unknown_call", None, 0): 1,
        (1, "unknown_call", None, 0): 1,
        (2, "closed", None, 0): 1,
        (3, "details", None, 0): 1,
        (4, "unit_count", 1, 2): 1,
    }


def test_orphan_rows(result):
    keys = [(1, "N", "POL"), (1, "", "POL"), (None, "N", "POL")]
    assert result(
        "orphan_rows",
        agency_events=rows("eid num_1 ag_id", *keys, open_and_curent="F"),
        locations=rows("eid arrived_at", (1,), (2,), (2,), (2, at("11:30"))),
        comment_lines=rows("eid", (1,), (None,)),
        unit_history=rows("eid num_1 ag_id", *keys, (1, "N", "pol")),
    ) == {
        ("locations", 2, 3, at("11:00"), at("11:30")): 1,
        ("comment_lines", None, 1, at("11:00"), at("11:00")): 1,
        ("unit_history", 1, 2, at("11:00"), at("11:00")): 1,
        ("unit_history", None, 1, at("11:00"), at("11:00")): 1,
    }


def test_current_flag_audit(result):
    events = rows(
        "eid tycod open_and_curent num_1",
        *[
            (1, ""),
            (1, None),
            (1, "A", "t"),
            (2, "A"),
            (2, "A "),
            (3,),
            (4,),
            (5, "A", "T", ""),
        ],
        num_1="N",
        ad_ts="UNKNOWN",
        open_and_curent="T",
    )
    locations = rows(
        "eid estnum curent",
        (1, ""),
        (1, None),
        (2,),
        (3, "1", "F"),
        (4, "1"),
        (4, "2"),
        curent="T",
    )
    columns = ("eid", "open_versions", "current_addresses")
    actual = result(
        "current_flag_audit", *columns, agency_events=events, locations=locations
    )
    assert actual == {(2, 2, 1): 1, (3, 1, 0): 1, (4, 1, 2): 1}


def test_deny_rule_change_impact(result):
    lines = rows(
        "eid comm lin_grp comm_key",
        *[(1, "flat 101/102")] * 2,
        *[(2, "x" * 4000, 1), (2, "License: none", 2)],
        *[(3, "x" * 3999, 1), (3, "License: none", 2)],
        *[
            (4, "ABC/"),
            (4, "LICENSE: 101/"),
            (4, "101/102", 1, 1),
            (4, None),
            (None, "101/102"),
        ],
        comm_key=0,
    )
    actual = result("deny_rule_change_impact", comment_lines=lines)
    assert actual == {(1, 2, 0, True): 1, (2, 0, 1, False): 1, (3, 0, 1, True): 1}


def test_unit_trips(result):
    first_ts, second_ts, third_ts = (
        compact(time_str) for time_str in ("11:00", "11:01", "11:02")
    )
    history = rows(
        "unid unit_status cdts",
        *[
            ("A", "DP", second_ts),
            ("A", "DP", first_ts),
            ("A", "AR", third_ts),
            ("A", "AR", "2024"),
        ],
        *[
            ("A", "AV", first_ts),
            ("A", "AV", third_ts),
            ("B", "DP", second_ts),
            ("B", "AR", first_ts),
        ],
        *[
            ("C", "DP", first_ts),
            ("C", "AR", first_ts),
            ("D", "ar", first_ts),
            ("", "DP", first_ts),
        ],
        eid=1,
        num_1="N",
        ag_id="POL",
    )
    columns = ("unid", "dispatched_at", "on_scene_at", "cleared_at", "travel_seconds")
    assert result("unit_trips", *columns, unit_history=history) == {
        ("A", at("11:00"), at("11:02"), at("11:02"), 120): 1,
        ("B", at("11:01"), at("11:00"), None, None): 1,
        ("C", at("11:00"), at("11:00"), None, 0): 1,
        ("D", None, None, None, None): 1,
    }


def test_units_on_scene(result):
    history = rows(
        "eid unid unit_status cdts ag_id",
        *[
            (1, "stays", "AR", OLD),
            (1, "stays", "AV", "UNKNOWN"),
            (1, "stays", None, RECENT),
        ],
        *[
            (1, "moves", "AR", OLD),
            (2, "moves", "DP", RECENT),
            (2, "stays", "AV", RECENT, "FIR"),
        ],
        *[(1, "tied", "AR", OLD), (3, "tied", "AR", OLD), (4, "left", "AR", OLD)],
        (4, "left", "AV", OLD),
        num_1="N",
        ag_id="POL",
    )
    actual = result(
        "units_on_scene", "eid", "on_scene", "ever_arrived", unit_history=history
    )
    assert actual == {(1, 1, 3): 1, (3, 1, 1): 1}


def test_zone_surges(result):
    def make_calls(zone, hours_ago, event_count):
        timestamp = f"{at('10:59:59') - timedelta(hours=hours_ago):%Y%m%d%H%M%S}"
        agency_calls = [
            (eid, f"{zone} {agency}") for eid in range(event_count) for agency in "AB"
        ]
        return rows("eid num_1", *agency_calls, esz=zone, ad_ts=timestamp)

    events = (
        make_calls(1, 0, 5)
        + make_calls(1, 24, 40)
        + make_calls(2, 0, 5)
        + make_calls(2, 25, 4)
        + make_calls(2, 1, 3)
    )
    assert result("zone_surges", agency_events=events + make_calls(None, 0, 9)) == {
        (1, at("10:00") - timedelta(days=1), 40, 0.0): 1,
        (2, at("10:00"), 5, 3 / 24): 1,
    }


def test_linked_incidents(result):
    event_times = ["11:00", "11:08", "11:16", "11:24:01", "11:00", "11:00", "11:00"]
    events = rows(
        "eid ad_ts",
        *enumerate(map(compact, event_times), 1),
        (1, RECENT),
        (8, "UNKNOWN"),
    )
    locations = rows(
        "eid efeanme estnum xstreet1 xstreet2 curent",
        (1, "Élm", "5"),
        (2, " éLM", "5", "OAK", "ASH"),
        (3, "ÉLM", None, "ash", "oak"),
        (4, "ÉLM", None, "ASH", "OAK"),
        (5, "ÉLM", "", "OAK", None),
        (6, "ÉLM", "", "OAK", None),
        (7, "ÉLM", "5", None, None, "F"),
        (8, "ÉLM", "5"),
        curent="T",
    )
    actual = result("linked_incidents", agency_events=events, locations=locations)
    assert actual == Counter(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), *((n, n, 1) for n in range(4, 8))]
    )


def test_evict_finished(result):
    call = {"num_1": "N", "ad_ts": OLD}
    events = rows(
        "eid udts xdts arrived_at",
        *[(1, OLD), (1, RECENT, "x", at("12:00")), (2, OLD, "x"), (2, RECENT, "")],
        *[(3, RECENT, "x", at("12:00:01")), (None, OLD, "x")],
        **call,
    )
    board = rows("eid", (1,), (2,), (3,), (4,), (None,), **call)
    actual = result("evict_finished", "eid", board=board, agency_events=events)
    assert actual == Counter(zip([2, 3, 4, None]))


def test_scrub_board_comments(result):
    board = rows(
        "eid comments",
        (1, "red car SMITH,JOHN: warrant"),
        (1, None),
        (2, "as it was"),
        (3, "***"),
    )
    lines = rows(
        "eid comm", (1, "red car"), (1, "SMITH,JOHN: warrant"), (2, "new"), comm_key=0
    )
    actual = result(
        "scrub_board_comments", "eid", "comments", board=board, comment_lines=lines
    )
    assert actual == Counter([(1, "red car"), (1, None), (2, "as it was"), (3, None)])


def test_event_chronology(result):
    assert result(
        "event_chronology",
        agency_events=rows(
            "eid udts num_1 ag_id tycod", *[(1, OLD, "N", "", " X")] * 2, (None,)
        ),
        locations=rows("eid", (1,)),
        comment_lines=rows(
            "lin_grp comm", (None, "a"), (2, "b"), (1, "---"), eid=1, comm_key=0
        ),
        unit_history=rows("eid cdts unid", (2, "20241301000000", "U1")),
    ) == {
        (1, 1, at("10:00"), "call", None, None, "N  X"): 1,
        (1, 2, at("11:00"), "address", None, None, None): 1,
        (1, 3, at("11:00"), "comment", 2, None, "b"): 1,
        (1, 4, at("11:00"), "comment", None, None, "a"): 1,
        (2, 1, at("11:00"), "unit", None, None, "U1"): 1,
    }


def test_incremental_digests(result):
    max_length_text = "x" * 4000
    lines = rows(
        "eid lin_ord comm",
        *[
            (1, 2, "b"),
            (1, None, "z"),
            (2, 1, max_length_text),
            (3, 1, "same"),
            (3, 1, "same"),
        ],
        *[(None, 1, "stray"), (4, 1, ""), (4, 2, None)],
        comm_key=0,
    )
    feed = rows(
        "seq eid lin_ord comm",
        *[
            (1, 1, 1, "a"),
            (1, 1, 1, "a"),
            (2, 1, 1, "a"),
            (3, 2, 2, "beyond"),
            (4, 3, 2, ""),
        ],
        *[(5, 4, None, "new"), (6, None, 1, "stray"), (7, 5, 1, None)],
        kind="comment",
        comm_key=0,
    )
    assert result("incremental_digests", comment_lines=lines, change_feed=feed) == {
        (1, "a a b z", 4, "updated"): 1,
        (2, max_length_text, 2, "kept"): 1,
        (3, "same same", 2, "kept"): 1,
        (4, "new", 1, "inserted"): 1,
    }


def test_advance_sources(result):
    call = {"eid": 1, "ad_ts": OLD, "open_and_curent": "T", "curent": "T"}
    feed = rows(
        "seq kind num_1 arrived_at curent",
        *[(1, "agency", "N", at("12:30")), *[(2, "agency", "N", at("12:10"))] * 2],
        *[(3, "agency", "", at("12:10")), (4, "location", "N", at("12:10"))],
        *[(5, "location", "N", at("12:10"), "F"), (6, "comment"), (7, "heartbeat")],
        **call,
    )
    existing_rows = rows("num_1 open_and_curent", ("N",), ("N", "t"), ("",), **call)
    assert result(
        "advance_sources",
        change_feed=feed,
        agency_events=existing_rows,
        locations=existing_rows[:1],
    ) == {
        ("agency_events", 1, 6, 3, 2, 3, at("12:30")): 1,
        ("locations", 1, 3, 2, 2, 0, None): 1,
        ("comment_lines", 1, 1, 1, None, None, None): 1,
    }


def test_recipient_alerts(result):
    boards = rows(
        "as_of eid unit_count comments xdts",
        *[
            (at("11:56"), 1, 2),
            (at("11:58"), 1, 3, "A (gas) leak"),
            (at("12:00"), 1, 2),
        ],
        *[(at("12:02"), 1, 3), (at("11:56"), 2, 9, "(gas", "x")],
        num_1="N",
        ad_ts=RECENT,
        esz=7,
        tycod="FIRE",
    )
    rules = rows(
        "rule_id recipient esz tycod phrase min_units",
        *[
            (1, "chief", None, " fire", None, 3),
            (2, "press", 7, "", "(GAS"),
            (3, "press", 8),
        ],
        *[
            (4, "desk", 7),
            (5, "desk", 7),
            (6, "sets nothing", None, "", " "),
            (7, "", 7),
        ],
    )
    columns = ("recipient", "eid", "as_of", "rule_id")
    assert result(
        "recipient_alerts", *columns, published_boards=boards, alert_rules=rules
    ) == {
        ("chief", 1, at("11:58"), 1): 1,
        ("press", 1, at("11:58"), 2): 1,
        ("desk", 1, at("11:56"), 4): 1,
    }
