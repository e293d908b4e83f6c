"""Tests that ordered operators return the same results with and without hot key splitting."""

import re
from collections import Counter
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from liveboard.catalog import JOBS
from liveboard.comments.digests import build_digests_with_stats
from liveboard.comments.lines import filter_event_lines
from liveboard.operators import sequences
from liveboard.operators.aggregates import select_leading_rows
from liveboard.settings import DEFAULTS
from liveboard.sources.tables import read_table, create_small_table
from tests.support import (
    assert_tables_equal,
    to_multiset,
    get_executed_plan,
    run_reference_sql,
)

FORCE_SPLIT_CONF = {
    sequences.HOT_KEY_ROWS_CONF: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["plain", "segmented"])
def either_way(request, configure):
    configure(FORCE_SPLIT_CONF if request.param == "segmented" else {})


def make_skewed_rows(seed):
    """Generate rows where half share one hot key, and half of those are exact duplicates."""
    rng = Random(seed)
    keys = ["hot"] * 100 + [None] * 50 + [f"k{n // 2}" for n in range(150)]
    rows = [(key, rng.randrange(40), rng.choice([None, 1, 5, 9])) for key in keys]
    return rows + [("hot", 20, 3)] * 100


def test_window_columns_match_row_by_row_reference(spark, either_way):
    rows = make_skewed_rows(1)
    expected = Counter()
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", -row[1], row[2] or 0))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        total, last_value = 0, None
        for row, next_row in pairwise([*group, None]):
            expected[*row, total, last_value, next_row and next_row[1]] += 1
            total = total + (row[2] or 0)
            last_value = row[2] or last_value

    df = create_small_table(spark, rows, "key string, time int, value int").repartition(
        8
    )
    window_columns = {
        "total": sequences.sum_preceding(F.col("value")),
        "last": sequences.last_preceding(F.col("value")),
        "next_time": sequences.next_value(F.col("time")),
    }
    assert (
        to_multiset(
            sequences.with_window_columns(
                df, ["key"], [F.desc("time"), "value"], window_columns
            )
        )
        == expected
    )


@pytest.mark.parametrize("hot", [None, 0, -(2**63), 2**63 - 1])
def test_distinct_deduplicates_before_numbering_for_any_hot_key(spark, either_way, hot):
    other_keys = [key for key in (None, 0, 7, -(2**63), 2**63 - 1) if key != hot]
    expected = [(hot, time, n) for n, time in enumerate([None, *range(20)])]
    expected += [
        (key, time, n) for key in other_keys for n, time in enumerate([None, 3])
    ]
    duplicated_df = create_small_table(
        spark, [row[:2] for row in expected] * 2, "key bigint, time int"
    )
    window_columns = {"n": sequences.sum_preceding(F.lit(1))}
    numbered_df = sequences.with_window_columns(
        duplicated_df, ["key"], ["time"], window_columns, distinct=True
    )
    assert to_multiset(numbered_df) == Counter(expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, either_way, forward):
    versions = make_skewed_rows(2)
    probes = [(key, time) for key, time, _ in make_skewed_rows(3)] + [
        ("hot", None),
        ("absent", 1),
    ]
    direction = -1 if forward else 1

    def find_as_of_value(key, time):
        candidates = [
            (direction * version_time, value)
            for version_key, version_time, value in versions
            if None not in (key, time, value) and version_key == key
            if direction * version_time <= direction * time
        ]
        return max(candidates)[1] if candidates else None

    joined_df = sequences.as_of_join(
        create_small_table(spark, probes, "key string, time int"),
        create_small_table(spark, versions, "key string, time int, value int"),
        ["key"],
        "time",
        "value",
        forward,
    )
    assert to_multiset(joined_df) == Counter(
        (*probe, find_as_of_value(*probe)) for probe in probes
    )


def test_identical_rows_are_split_across_segments(spark, configure):
    configure(FORCE_SPLIT_CONF)
    duplicates_df = spark.range(0, 4000, 1, 8).selectExpr(
        "id * 0 AS key", "id * 0 AS time"
    )
    window_columns = {"n": sequences.sum_preceding(F.lit(1))}
    numbered_df = sequences.with_window_columns(
        duplicates_df, ["key"], ["time"], window_columns
    )
    assert to_multiset(numbered_df, "n") == Counter(zip(range(4000)))
    assert len(numbered_df.inputFiles()) >= 4


@pytest.mark.parametrize(
    "job",
    [
        "digest_pages",
        "call_version_spans",
        "call_type_changes",
        "address_at_dispatch",
        "lookback_coverage",
        "response_times",
        "unit_workload",
        "diversion_chains",
        "event_chronology",
    ],
)
def test_job_matches_reference_sql_when_most_keys_are_hot(
    spark, configure, messy_dir, job
):
    configure(FORCE_SPLIT_CONF)
    assert_tables_equal(JOBS[job](spark, messy_dir), run_reference_sql(job, messy_dir))


def test_all_hot_keys_are_split_regardless_of_count(spark, configure):
    configure(FORCE_SPLIT_CONF)
    df = spark.range(1500 * 5).selectExpr("id % 1500 AS key", "id AS time")
    assert sequences._detect_hot_keys(df, ["key"]).hashes.count() == 1500
    window_columns = {"n": sequences.sum_preceding(F.lit(1))}
    numbered_df = sequences.with_window_columns(df, ["key"], ["time"], window_columns)
    assert to_multiset(numbered_df.selectExpr("n = time div 1500")) == {
        (True,): 1500 * 5
    }


def test_digests_use_salted_aggregation_and_single_scan_with_default_conf(
    spark, configure, messy_dir
):
    threshold_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    configure({threshold_key: "1000"})
    lines_df = filter_event_lines(
        read_table(spark, messy_dir, "comment_lines").repartition(5)
    )
    digests_df = build_digests_with_stats(lines_df, ["eid"], DEFAULTS)
    assert re.search(r"hashpartitioning\(eid#\w+, _salt", get_executed_plan(digests_df))
    assert (
        get_executed_plan(digests_df).count("FileScan") == 1
        and spark.conf.get(threshold_key) == "1000"
    )
    assert_tables_equal(digests_df, run_reference_sql("event_digests", messy_dir))


@pytest.mark.parametrize("separator", ["", " ", " | "])
def test_map_side_limit_drops_only_rows_beyond_cap_with_default_conf(
    spark, configure, separator
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "1000"})
    rng, rows, expected = Random(4), [], Counter()
    for key, lengths in enumerate([[1], [3], [4], [5], [1, 4], [1, 2, 3, 4, 5, 40]]):
        offset = -len(separator)
        for time in range(4500):
            rows.append((key, time, "x" * rng.choice(lengths)))
            if offset < 4000:
                expected[*rows[-1], time + 1] = 1
            offset += len(rows[-1][2]) + len(separator)

    df = create_small_table(spark, rows, "key int, time int, text string")
    colocated_df = df.repartition(2, F.expr("key % 2"))
    leading_df = select_leading_rows(
        colocated_df, ["key"], "text", ["time"], 4000, separator
    )
    assert re.search(
        r"WindowGroupLimit .*_salt.*, 1000, Partial", get_executed_plan(leading_df)
    )
    assert to_multiset(leading_df) == expected
