"""Corrections for board rows that cycles no longer update, being outside the lookback window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.comments.digests import build_event_digests
from liveboard.comments.lines import candidate_lines
from liveboard.functions.text import matches_any_rule
from liveboard.functions.times import to_ntz_timestamp
from liveboard.history.calls import get_latest_versions
from liveboard.operators.filters import empty_to_null
from liveboard.operators.joins import anti_join, semi_join, lookup_join
from liveboard.schemas import CALL_KEY
from liveboard.settings import DEFAULTS, Settings


def drop_closed_calls(
    board: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Drop board rows for calls whose latest version, of those arrived by ``as_of``, is closed."""
    arrived_events = events.filter(F.col("arrived_at") <= to_ntz_timestamp(as_of))
    closed_calls = get_latest_versions(
        semi_join(arrived_events, board, ["eid"])
    ).filter("xdts IS NOT NULL")
    return anti_join(empty_to_null(board), closed_calls, CALL_KEY)


def rewrite_leaked_comments(
    board: DataFrame, lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replace board comments that may contain blocked text with a rebuilt digest, or null.

    Comments are replaced if they match a deny rule. Rules anchored to the start of a line cannot be
    detected once lines are concatenated, so comments are also replaced if their event has any
    blocked line.
    """
    board = empty_to_null(board)
    lines = semi_join(
        candidate_lines(lines), board.filter("comments IS NOT NULL"), ["eid"]
    )
    is_blocked = matches_any_rule(F.col("comm"), settings.deny_rules)
    event_flags = lines.groupBy("eid").agg(F.bool_or(is_blocked).alias("has_blocked"))
    digests = event_flags.join(
        build_event_digests(lines, settings).toDF("eid", "fresh"), "eid", "left"
    )
    matches_deny_rule = matches_any_rule(F.col("comments"), settings.deny_rules)
    needs_rewrite = F.col("comments").isNotNull() & (
        matches_deny_rule | F.col("has_blocked")
    )
    return (
        lookup_join(board, digests, ["eid"])
        .withColumn(
            "comments",
            F.when(needs_rewrite, F.col("fresh")).otherwise(F.col("comments")),
        )
        .select(board.columns)
    )
