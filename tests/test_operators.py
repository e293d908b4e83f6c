from collections import Counter
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from liveboard.operators import aggregates, filters, mutations
from liveboard.operators.joins import anti_join, semi_join, lookup_join
from liveboard.sources.tables import create_small_table
from tests.support import at, to_multiset, get_executed_plan


@pytest.fixture
def target(spark):
    rows = [
        (1, "old", "note"),
        (1, "twin", None),
        (2, "old", "note"),
        (None, "keyless", None),
    ]
    return create_small_table(spark, rows, "id int, value string, extra string")


def make_source_df(spark, *rows):
    return create_small_table(spark, rows, "id int, value string")


def test_filter_recent_keeps_string_at_cutoff_only_with_suffix(spark):
    time_strings = [
        "20240101115200",
        "20240101115200CS",
        "20240101115159CS",
        "20990101000000",
        "UNKNOWN",
        None,
    ]
    df = create_small_table(spark, zip(time_strings), "time string")
    recent_df = filters.filter_recent(df, "time", at("12:00"), timedelta(minutes=8))
    assert set(to_multiset(recent_df)) == {
        ("20240101115200CS",),
        ("20990101000000",),
        ("UNKNOWN",),
    }


def test_filter_recent_keeps_timestamps_strictly_after_cutoff(spark):
    df = create_small_table(
        spark, [[at("11:52")], [at("11:52:00.000001")]], "time timestamp_ntz"
    )
    recent_df = filters.filter_recent(df, "time", at("12:00"), timedelta(minutes=8))
    assert set(to_multiset(recent_df)) == {(at("11:52:00.000001"),)}


def test_empty_string_is_treated_as_null_but_whitespace_is_not(spark):
    df = make_source_df(spark, (1, ""), (2, " "), (None, "x"))
    assert set(to_multiset(filters.empty_to_null(df))) == {
        (1, None),
        (2, " "),
        (None, "x"),
    }
    assert set(to_multiset(filters.filter_complete(df, ["id", "value"]))) == {(2, " ")}


def test_upsert_overwrites_with_nulls_and_preserves_target_only_columns(spark, target):
    source_df = make_source_df(spark, (1, None), (1, None), (3, "new"), (None, "stray"))
    assert to_multiset(
        mutations.upsert(target, source_df, ["id"], action="action")
    ) == Counter(
        [
            (1, None, "note", "updated"),
            (1, None, None, "updated"),
            (2, "old", "note", "kept"),
            (None, "keyless", None, "kept"),
            (3, "new", None, "inserted"),
            (None, "stray", None, "inserted"),
        ]
    )


def test_update_matched_does_not_insert(spark, target):
    source_df = make_source_df(spark, (2, "new"), (3, "new"), (None, "stray"))
    updated_df = mutations.update_matched(target, source_df, ["id"], ["value"])
    assert to_multiset(updated_df, "value") == Counter(
        [("old",), ("twin",), ("new",), ("keyless",)]
    )


def test_upsert_raises_on_conflicting_source_rows_even_for_count(spark, target):
    with pytest.raises(SparkRuntimeException, match='share the key {"id":9}'):
        mutations.upsert(
            target, make_source_df(spark, (9, "a"), (9, None)), ["id"]
        ).count()


def test_exact_duplicates_are_not_merge_conflicts(spark):
    df = make_source_df(
        spark, (1, "a"), (1, "a"), (2, "a"), (2, None), (None, "a"), (None, "a")
    )
    assert to_multiset(mutations.merge_conflicts(df, ["id"])) == Counter(
        [(2, "a", "duplicate_key"), (2, None, "duplicate_key"), (None, "a", "null_key")]
    )


def test_delete_where_keeps_rows_with_null_predicate(target):
    assert set(to_multiset(mutations.delete_where(target, F.col("id") == 1), "id")) == {
        (2,),
        (None,),
    }


def test_null_join_keys_never_match(target):
    assert to_multiset(semi_join(target, target, ["id"]), "id") == {(1,): 2, (2,): 1}
    assert to_multiset(anti_join(target, target, ["id"]), "id") == {(None,): 1}


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "sha(string(id)) AS load"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max("count"), F.max("load"))
    assert len(aggregated_df.collect()) == 30_001
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_lookup_join_never_broadcasts_skewed_side(spark):
    skewed_df = create_small_table(spark, [[1], [1], [-1], [None]], "id long")
    lookup_df = spark.range(10**6).selectExpr("id", "string(id) AS load", "'' AS more")
    joined_df = lookup_join(skewed_df, lookup_df, ["id"], "inner")
    assert "BuildLeft" not in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == {(1, "1", ""): 2}


@settings(max_examples=12, deadline=None, derandomize=True)
@given(
    groups=st.lists(
        st.lists(st.text("a🚒 ", min_size=1, max_size=4), min_size=1), min_size=8
    ),
    cap=st.integers(1, 12),
    separator=st.sampled_from(["", " ", " | "]),
)
def test_select_leading_rows_keeps_minimum_rows_to_fill_cap(
    spark, groups, cap, separator
):
    groups = [*groups, ["a"] * 30]
    rows = [
        (key, n, value)
        for key, group in enumerate(groups)
        for n, value in enumerate(group)
    ]
    df = create_small_table(spark, rows, "key int, n int, value string").repartition(3)
    row_counts = to_multiset(
        aggregates.select_leading_rows(df, ["key"], "value", ["n"], cap, separator),
        "key",
    )
    for key, group in enumerate(groups):
        digest = separator.join(group)[:cap]
        assert separator.join(group[: row_counts[key,]])[:cap] == digest
        assert separator.join(group[: row_counts[key,] - 1])[:cap] != digest


def test_collect_ordered_splits_large_groups_into_chunks(spark):
    df = make_source_df(spark, *((1, value) for value in "edcbba"), (1, None), (2, "z"))
    chunks_df = aggregates.collect_ordered(
        df, ["id"], "value", [F.asc_nulls_last("value")], 3
    )
    assert sorted(map(tuple, chunks_df.collect())) == [
        (1, 1, ["a", "b", "b"]),
        (1, 2, ["c", "d", "e"]),
        (1, 3, [None]),
        (2, 1, ["z"]),
    ]
