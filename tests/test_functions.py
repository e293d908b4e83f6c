import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from liveboard.functions import text, times
from liveboard.settings import DENY_RULES, PROPOSED_DENY_RULES
from liveboard.sources.tables import create_small_table

# This time falls in a DST gap in the session time zone, but is a valid local time elsewhere.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_small_table(spark, zip(values), f"value {data_type}")
    return dict(df.select("value", expression).collect())


def test_parse_compact_accepts_only_valid_timestamps(spark):
    expected = {
        "20240101115200": datetime(2024, 1, 1, 11, 52),
        "20240229235959CS": datetime(2024, 2, 29, 23, 59, 59),
        "20230312023000": DST_GAP_TIME,
        "00010101000000": datetime.min,
        **dict.fromkeys(
            ["20230229000000", "20240101240000", "20240101115960", "00000101000000"]
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "UNKNOWN",
                "202401011152",
                " 20240101115200",
                "２０２４0101115200",
            ]
        ),
    }
    assert (
        evaluate_expression(spark, times.parse_compact("value"), expected) == expected
    )


def test_cutoffs_are_formatted_without_time_zone(spark):
    cutoff = times.format_compact(times.time_cutoff("value", timedelta(minutes=8)))
    expected = {
        DST_GAP_TIME: "20230312022200",
        datetime(2024, 1, 1, 0, 3, 7, 999999): "20231231235507",
        None: None,
    }
    assert evaluate_expression(spark, cutoff, expected, "timestamp_ntz") == expected


def test_periods_are_start_inclusive_and_support_pre_epoch_times(spark):
    period_length = timedelta(minutes=2)
    period_starts = F.array(
        times.period_start(times.period_index("value", period_length), period_length),
        times.period_start(
            times.ceil_period_index("value", period_length), period_length
        ),
    )
    expected = {
        DST_GAP_TIME: [DST_GAP_TIME, DST_GAP_TIME],
        DST_GAP_TIME
        + timedelta.resolution: [DST_GAP_TIME, DST_GAP_TIME + period_length],
        datetime(1969, 12, 31, 23, 59): [
            datetime(1969, 12, 31, 23, 58),
            datetime(1970, 1, 1),
        ],
    }
    assert (
        evaluate_expression(spark, period_starts, expected, "timestamp_ntz") == expected
    )


def test_seconds_between_rounds_down(spark):
    half_second = timedelta(seconds=0.5)
    expected = {
        DST_GAP_TIME + 3 * half_second: 1,
        DST_GAP_TIME - half_second: -1,
        DST_GAP_TIME + timedelta(hours=1): 3600,
    }
    seconds = times.seconds_between(DST_GAP_TIME, "value")
    assert evaluate_expression(spark, seconds, expected, "timestamp_ntz") == expected


def test_deny_rules_match_blocked_lines_but_not_near_misses(spark):
    blocked = {
        "NAME CHECK: clear": ["R1"],
        "NAME\vCHECK: clear": ["R1"],
        "tag ABC/ok": ["R2"],
        "a ^^^/ b": ["R2"],
        "END OF KDOR RESPONSE": ["R3"],
        "a --- b": ["R4"],
        "seen 2013-10-15": ["R5"],
        "her LICENSE: valid": ["R6"],
        "*** alert": ["R7"],
        "Field Event opened": ["R8"],
        "LICENSE: 10-23": ["R1", "R5", "R6"],
    }
    near_misses = [
        "ID: 7",
        "ok\nNOTE: dog",
        "N/B on Elm",
        "end of dor response",
        "a -- b",
        "10-4 thanks",
        "license: valid",
        "** note",
        "field event",
        None,
    ]
    expected = blocked | dict.fromkeys(near_misses, [])
    assert (
        evaluate_expression(
            spark, text.matching_rules(F.col("value"), DENY_RULES), expected
        )
        == expected
    )


@pytest.mark.parametrize("rule", list(dict.fromkeys(DENY_RULES + PROPOSED_DENY_RULES)))
@given(data=st.data())
def test_every_rule_match_contains_rule_literal(rule, data):
    assert rule.literal in data.draw(st.from_regex(re.compile(rule.pattern, re.ASCII)))


def test_match_start_and_truncate_text_count_code_points(spark):
    position_and_prefix = F.struct(
        text.match_start(F.col("value"), DENY_RULES[3]), text.truncate_text("value", 2)
    )
    assert evaluate_expression(spark, position_and_prefix, ["🚒🚑é---", "---"]) == {
        "🚒🚑é---": (4, "🚒🚑"),
        "---": (1, "--"),
    }
