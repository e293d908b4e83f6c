"""Schemas of the dispatch tables, and column groups shared across jobs.

An *event* (``eid``) is one incident. Each responding agency opens a *call*. The columns
``ad_ts``, ``udts``, ``xdts`` and ``cdts`` are timestamp strings: 14 digits and an optional suffix.
``arrived_at`` is when a row became visible.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A column has the same type in every table. Unlisted columns are strings.
_TYPES = {
    **dict.fromkeys(
        ["eid", "unit_count", "seq", "tick_id", "review_id", "rule_id"], LongType()
    ),
    **dict.fromkeys(
        ["esz", "lin_grp", "lin_ord", "comm_key", "is_internal", "min_units"],
        IntegerType(),
    ),
    **dict.fromkeys(["arrived_at", "as_of", "reviewed_at"], TimestampNTZType()),
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in names]
    )


CALL_KEY = ("eid", "num_1", "ad_ts")
# Join key for the unit history, which identifies a call by agency instead of by timestamp.
UNIT_CALL_KEY = ("eid", "num_1", "ag_id")
UNIT_KEY = ("ag_id", "unid")
CALL_DETAILS = ("ag_id", "tycod", "sub_tycod", "udts", "xdts", "esz")
STREET_ADDRESS = ("estnum", "edirpre", "efeanme", "efeatyp")
ADDRESS = (*STREET_ADDRESS, "xstreet1", "xstreet2")

AGENCY_EVENTS = _build_schema(
    "eid",
    "num_1",
    "ag_id",
    "tycod",
    "sub_tycod",
    "ad_ts",
    "udts",
    "xdts",
    "esz",
    "open_and_curent",
    "arrived_at",
)
LOCATIONS = _build_schema("eid", *ADDRESS, "curent", "arrived_at")
COMMENT_LINES = _build_schema(
    "eid", "cdts", "lin_grp", "lin_ord", "comm_key", "comm", "arrived_at"
)
UNIT_HISTORY = _build_schema(
    *UNIT_CALL_KEY, "unid", "unit_status", "cdts", "arrived_at"
)
SOURCES = {
    "agency_events": AGENCY_EVENTS,
    "locations": LOCATIONS,
    "comment_lines": COMMENT_LINES,
    "unit_history": UNIT_HISTORY,
}

CALLS = _build_schema(
    "eid",
    "ag_id",
    "tycod",
    "sub_tycod",
    "ad_ts",
    "udts",
    "xdts",
    "num_1",
    *ADDRESS,
    "esz"
)
CONFLICTS = _build_schema(*CALLS.names, "reason")
DIGESTS = _build_schema(*CALL_KEY, "comments")
UNIT_COUNTS = _build_schema(*UNIT_CALL_KEY, "ad_ts", "unit_count")
BOARD = _build_schema(*CALLS.names, "comments", "unit_count")

# Maps a change feed record's ``kind`` to the source table whose columns it uses.
FEED_KINDS = {
    "agency": "agency_events",
    "location": "locations",
    "comment": "comment_lines",
    "unit": "unit_history",
}
CHANGE_FEED = _build_schema(
    "seq",
    "kind",
    *dict.fromkeys(name for source in SOURCES.values() for name in source.names)
)
REFRESH_TICKS = _build_schema("tick_id", "as_of")
HEARTBEATS = _build_schema("as_of")
REVIEWED_LINES = _build_schema("review_id", "comm", "is_internal", "reviewed_at")
PUBLISHED_BOARDS = _build_schema(*BOARD.names, "as_of")
ALERT_RULES = _build_schema(
    "rule_id", "recipient", "esz", "tycod", "phrase", "min_units"
)

TABLES = {
    **SOURCES,
    "board": BOARD,
    "change_feed": CHANGE_FEED,
    "refresh_ticks": REFRESH_TICKS,
    "heartbeats": HEARTBEATS,
    "reviewed_lines": REVIEWED_LINES,
    "published_boards": PUBLISHED_BOARDS,
    "alert_rules": ALERT_RULES,
}

# Dispatch system codes.
CURRENT, SUPERSEDED = "T", "F"
COMMENT = 0
DISPATCHED = "DP"
EN_ROUTE = "ER"
ARRIVED = "AR"
AVAILABLE = "AV"
