"""Generate a small synthetic dispatch history with a high density of edge cases.

Values are drawn from small pools, so ties, duplicates, conflicts and boundary timestamps are common.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from liveboard.schemas import FEED_KINDS
from tests.support import at

_BAD_TIMES = [
    None,
    "",
    " ",
    "UNKNOWN",
    "202401011159",
    "20240101116100CS",
    "20240101115960",
    "20230229120000",
    "00000101000000",
    "2024-01-01 11:58",
    "２０２４0101115800",
    "20230312023000CS",
    "19691231235959",
]
_TEXTS = [
    None,
    "",
    " ",
    "a",
    "b",
    "red car",
    "Red Car 7",
    " padded ",
    "café 🚒",
    "two\nlines",
    "\uffff",
    "🚑" * 2100,
    "x" * 3999,
    "y" * 4000,
    "NAME\vCHECK: clear",
    "ok\nNOTE: late label",
    "apt 101/102",
    "tag ABC/ok",
    "license: valid",
    "🚒 unit is 10-23",
    "*** a ---",
    "Field Event",
    "END OF DOR RESPONSE",
]


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, common_values: list, *edge_cases):
        """Return a random common value or, occasionally, one of the edge cases."""
        return self.random.choice(
            edge_cases if edge_cases and self.random.random() < 0.12 else common_values
        )

    def text_time(self, time: datetime) -> str | None:
        return self.pick(
            [f"{time:%Y%m%d%H%M%S}{suffix}" for suffix in ("CS", "CS", "")], *_BAD_TIMES
        )

    def later(self, time: datetime) -> datetime:
        seconds = self.pick(
            [0, 0, 1, 60, 120, 240, 480], -7201, -7200, -60, 480.000001, 1200, 1201
        )
        return time + timedelta(seconds=seconds)

    def several(self, max_rows: int, make_row) -> list[dict]:
        rows = [
            make_row()
            for _ in range(self.random.randint(0, max_rows) or self.pick([1], 0))
        ]
        return rows + [row for row in rows if self.random.random() < 0.15]

    def event(
        self, eid: int | None, start: datetime, flags: list[str]
    ) -> dict[str, list[dict]]:
        calls = [
            {
                "eid": eid,
                "num_1": self.pick(["N1", "N2"], None, ""),
                "ad_ts": self.text_time(start),
            }
            for _ in range(self.random.randint(1, 3))
        ]

        def pick_agency() -> str | None:
            return self.pick(["POL", "POL", "FIR"], "EMS", "pol", "POL ", "", None)

        def make_agency_event() -> dict:
            return self.pick(calls) | {
                "ag_id": pick_agency(),
                "tycod": self.pick(["CRASH", "ROBBERY"], None, ""),
                "sub_tycod": self.pick([None, "INJURY"]),
                "udts": self.text_time(self.later(start)),
                "xdts": self.pick(
                    [None, None, None, "", self.text_time(self.later(start))]
                ),
                "esz": self.pick([1, 2], None),
                "open_and_curent": self.pick(flags, "t", "T ", "", None),
                "arrived_at": self.later(start),
            }

        def make_location() -> dict:
            return {
                "eid": eid,
                "estnum": self.pick(["1", "2", "3", "12A", "12a "], None, "", " "),
                "edirpre": self.pick([None, "N"], ""),
                "efeanme": self.pick(["ELM", " elm", "Straße", "STRASSE"], None, ""),
                "efeatyp": self.pick(["ST"], None),
                "xstreet1": self.pick(["OAK", "ASH", "FIR"], None, "1"),
                "xstreet2": self.pick(["oak", "ASH"], None, ""),
                "curent": self.pick(flags, "T ", "Y", None),
                "arrived_at": self.later(start),
            }

        def make_comment_line() -> dict:
            return {
                "eid": eid,
                "cdts": self.text_time(self.pick([start, start, self.later(start)])),
                "lin_grp": self.pick([1, 2], None),
                "lin_ord": self.pick([1, 2, 10], None),
                "comm_key": self.pick([0], 1, None),
                "comm": self.pick(_TEXTS),
                "arrived_at": self.later(start),
            }

        def make_unit_status() -> dict:
            return {
                "eid": eid,
                "num_1": self.pick(calls)["num_1"],
                "ag_id": pick_agency(),
                "unid": self.pick(["U1", "U2", "U3", "U4", "u1"], None, ""),
                "unit_status": self.pick(
                    ["DP", "ER", "AR", "AR", "AR", "AV"], "AR ", "ar", "", None
                ),
                "cdts": self.text_time(self.later(start)),
                "arrived_at": self.later(start),
            }

        return {
            "agency_events": self.several(5, make_agency_event),
            "locations": self.several(2, make_location),
            "comment_lines": self.several(9, make_comment_line),
            "unit_history": self.several(16, make_unit_status),
        }

    def history(
        self, base_time: datetime, minute_offsets: list[int], flags: list[str]
    ) -> dict[str, list[dict]]:
        start_times = (
            base_time + timedelta(minutes=m, seconds=self.pick([0], 1, 59))
            for m in minute_offsets
        )
        events = [
            self.event(self.pick([2**40 + n], None, 7), start, flags)
            for n, start in enumerate(start_times)
        ]
        return {
            name: [row for event in events for row in event[name]] for name in events[0]
        }


def make_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    minute_offsets = [*range(0, 130, 5), *range(120, 143), *range(128, 141)] * 2
    tables = generator.history(at("09:40"), minute_offsets, ["T", "T", "F"])

    stale_overrides = [
        {},
        {"comments": "old", "unit_count": 4},
        {"comments": "🚒 LICENSE: --- ***"},
        {"comments": ""},
    ]
    tables["board"] = [
        version | generator.pick(stale_overrides)
        for version in tables["agency_events"]
        if generator.random.random() < 0.4
    ]
    tables["board"] += tables["board"][::9]

    regular_times = [f"11:{minute}" for minute in range(48, 60, 2)]
    tick_times = [
        "09:50",
        "09:52",
        "09:54:17.5",
        "10:00",
        "11:44",
        *regular_times,
        "12:00",
    ]
    ticks = [
        {"tick_id": tick_id, "as_of": at(clock)}
        for tick_id, clock in enumerate(tick_times)
    ]
    tables["refresh_ticks"] = [*ticks, ticks[3]]

    feed_tables = generator.history(
        at("11:56"), [*range(0, 160, 4), *range(28, 42)] * 2, ["T", "T", "T", "F"]
    )
    records = [
        row | {"kind": kind}
        for kind, name in FEED_KINDS.items()
        for row in feed_tables[name]
    ]
    records += [
        {"kind": kind, "eid": 7, "arrived_at": at("13:00")}
        for kind in ("heartbeat", "Agency")
    ]
    generator.random.shuffle(records)
    feed = [record | {"seq": seq} for seq, record in enumerate(records)]
    tables["change_feed"] = feed + generator.random.sample(feed, len(feed) // 10)

    reviews = (
        {"comm": generator.pick(_TEXTS), "is_internal": generator.pick([0, 1], None, 2)}
        for _ in range(60)
    )
    tables["reviewed_lines"] = [
        review
        | {
            "review_id": review_id,
            "reviewed_at": at("12:00") - timedelta(hours=2 * review_id),
        }
        for review_id, review in enumerate(reviews)
    ]

    tables["published_boards"] = [
        row | generator.pick(stale_overrides) | {"as_of": at(clock)}
        for clock in ("11:52", "11:54", "11:56")
        for row in tables["board"]
        if generator.random.random() < 0.8
    ]
    tables["alert_rules"] = [
        {
            "rule_id": rule_id,
            "recipient": generator.pick(["desk", "chief", "press"], "", None),
            "esz": generator.pick([row["esz"] for row in tables["board"][:3]] + [None]),
            "tycod": generator.pick(
                [row["tycod"] for row in tables["board"][:2]] + [None, " "]
            ),
            "phrase": generator.pick([None, None, " OLD", "***"], "", "%"),
            "min_units": generator.pick([None, None, 4], 0, 5),
        }
        for rule_id in range(30)
    ]
    return tables
