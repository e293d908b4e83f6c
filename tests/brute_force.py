"""Brute-force reference implementation of the refresh cycle, using lists of dictionaries."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from liveboard.schemas import (
    ADDRESS,
    BOARD,
    CALL_KEY,
    CALLS,
    FEED_KINDS,
    SOURCES,
    UNIT_CALL_KEY,
)
from liveboard.settings import Settings

Tables = dict[str, list[dict]]


def values(row: dict, columns: Iterable[str]) -> tuple:
    return tuple(None if row.get(name) == "" else row.get(name) for name in columns)


def _keys_match(a: dict, b: dict, columns: Iterable[str]) -> bool:
    return all(
        a.get(name) == b.get(name) and a.get(name) not in (None, "") for name in columns
    )


def board_multiset(board: list[dict]) -> Counter:
    return Counter(values(row, BOARD.names) for row in board)


def cycle(
    board: list[dict], sources: Tables, as_of: datetime, settings: Settings
) -> list[dict]:
    def format_cutoff(duration: timedelta) -> str:
        return f"{as_of - duration:%Y%m%d%H%M%S}"

    def join_open_calls(
        lookback: timedelta, table_name: str, on: Iterable[str]
    ) -> list[tuple[dict, dict]]:
        return [
            (call, row)
            for call in sources["agency_events"]
            if call["open_and_curent"] == "T"
            and (call["ad_ts"] or "") > format_cutoff(lookback)
            for row in sources[table_name]
            if call["eid"] == row["eid"] and _keys_match(call, row, on)
        ]

    board = [dict(zip(BOARD.names, values(row, BOARD.names))) for row in board]

    variants_by_call = defaultdict(set)
    for call, location in join_open_calls(settings.call_lookback, "locations", ["eid"]):
        if location["curent"] == "T":
            call_with_address = call | {name: location[name] for name in ADDRESS}
            variants_by_call[values(call, CALL_KEY)].add(
                values(call_with_address, CALLS.names)
            )
    for key, variants in variants_by_call.items():
        if None not in key and len(variants) == 1:
            call = dict(zip(CALLS.names, *variants))
            matches = [row for row in board if _keys_match(row, call, CALL_KEY)]
            for row in matches:
                row.update(call)
            if not matches:
                board.append(call)

    comments_by_call = defaultdict(list)
    for call, line in join_open_calls(
        settings.comment_lookback, "comment_lines", ["eid"]
    ):
        text = line["comm"]
        if line["comm_key"] == 0 and text:
            if not any(
                re.search(rule.pattern, text, re.ASCII) for rule in settings.deny_rules
            ):
                comments_by_call[values(call, CALL_KEY)].append(
                    values(line, ["cdts", "lin_grp", "lin_ord", "comm"])
                )

    arrived_units = defaultdict(set)
    for call, status in join_open_calls(
        settings.unit_lookback, "unit_history", UNIT_CALL_KEY
    ):
        if status["unit_status"] == "AR":
            arrived_units[values(call, [*CALL_KEY, "ag_id"])].add(status["unid"])

    for row in board:
        key = values(row, CALL_KEY)
        if key in comments_by_call and None not in key:
            lines = sorted(
                comments_by_call[key],
                key=lambda line: [(field is None, field) for field in line],
            )
            text = settings.separator.join(line[-1] for line in lines)
            row["comments"] = text[: settings.digest_cap]
        if (*key, row["ag_id"]) in arrived_units:
            row["unit_count"] = len(arrived_units[(*key, row["ag_id"])] - {None, ""})

    return [
        row
        for row in board
        if row["xdts"] is None
        and (
            row["ad_ts"] is None
            or row["ad_ts"][:14] >= format_cutoff(settings.retention)
        )
    ]


def arrived_by(tables: Tables, as_of: datetime) -> Tables:
    return {
        name: [row for row in tables[name] if row["arrived_at"] <= as_of]
        for name in SOURCES
    }


def fed_by(tables: Tables, as_of: datetime) -> Tables:
    """Rebuild the source tables by replaying the change feed up to ``as_of``."""
    records = {
        row["seq"]: row for row in tables["change_feed"] if row["arrived_at"] <= as_of
    }
    ordered = sorted(records.values(), key=lambda row: (row["arrived_at"], row["seq"]))
    sources = {
        name: [row for row in ordered if row["kind"] == kind]
        for kind, name in FEED_KINDS.items()
    }
    for name, key in [("agency_events", CALL_KEY), ("locations", ["eid"])]:
        sources[name] = list({values(row, key): row for row in sources[name]}.values())
    return sources


def boards_at(
    tick_times: Iterable[datetime],
    board: list[dict],
    load_sources: Callable[[datetime], Tables],
    settings: Settings,
) -> Counter:
    """Return a multiset of the board rows after each tick, prefixed with the tick's timestamp."""
    rows = Counter()
    for as_of in sorted(set(tick_times)):
        board = cycle(board, load_sources(as_of), as_of, settings)
        rows.update((as_of, *values(row, BOARD.names)) for row in board)
    return rows
