from collections import Counter
from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from liveboard.operators.ranges import (
    join_trailing_window,
    compute_key_ranges,
    build_range_predicate,
)
from liveboard.sources.tables import create_small_table
from tests.support import at, to_multiset

WINDOW_LENGTH = timedelta(seconds=100)


def after_noon(seconds):
    return at("12:00") + timedelta(seconds=seconds)


def run_trailing_join(spark, window_ends, rows, aggregate):
    window_ends = create_small_table(spark, window_ends, "key int, end timestamp_ntz")
    rows = create_small_table(spark, rows, "key int, time timestamp_ntz, id int")
    return join_trailing_window(
        window_ends, rows, ["key"], "end", "time", WINDOW_LENGTH, aggregate
    )


def test_trailing_join_matches_each_row_once_per_window(spark):
    rng = Random(1)
    spans_by_key = {None: 5, 0: 1, 1: 2, 2: 3, 3: 64, 4: 65, 5: 700}
    window_ends = {
        (key, after_noon(second))
        for key, span in spans_by_key.items()
        for second in [0, span - 1, *rng.choices(range(span), k=30)]
    }
    keyed_times = [
        (key, after_noon(rng.randrange(-103, span + 3) + rng.choice([0, 0, 1e-6, 0.5])))
        for key, span in spans_by_key.items()
        for _ in range(300)
    ]
    rows = [(key, time, row_id) for row_id, (key, time) in enumerate(keyed_times)]
    expected = Counter(
        (key, end, row_id)
        for key, end in window_ends
        for row_key, time, row_id in rows
        if key is not None and row_key == key and end - WINDOW_LENGTH <= time <= end
    )
    assert (
        to_multiset(
            run_trailing_join(spark, window_ends, rows, lambda df, _: df),
            "key",
            "end",
            "id",
        )
        == expected
    )


def test_trailing_join_bounds_partial_aggregates_per_window_for_hot_key(spark):
    window_ends = [(1, after_noon(second)) for second in range(1000)]
    rows = [(1, after_noon(second), 0) for second in range(-100, 1000)] * 3
    partials_df = run_trailing_join(
        spark, window_ends, rows, lambda df, keys: df.groupBy(*keys).count()
    )
    totals_df = partials_df.groupBy("end").agg(
        F.sum("count").alias("rows"), F.count("*").alias("parts")
    )
    assert to_multiset(totals_df, "rows") == {(303,): 1000}
    assert max(to_multiset(totals_df, "parts")) <= (7,)


def test_key_ranges_exclude_largest_gaps(spark):
    values = [None, -(2**63), 7, 9, 500, *range(10**6, 10**6 + 300), 2**63 - 1]
    df = create_small_table(spark, zip(values), "key long")
    ranges = compute_key_ranges(df, "key", most=4)
    assert ranges == [
        (-(2**63), -(2**63)),
        (7, 500),
        (10**6, 10**6 + 299),
        (2**63 - 1, 2**63 - 1),
    ]
    assert df.filter(build_range_predicate("key", ranges)).count() == len(values) - 1


def test_key_ranges_cover_any_number_of_sparse_keys(spark):
    df = spark.range(20_000).selectExpr("id * id AS key")
    ranges = compute_key_ranges(df, "key", most=8)
    assert (
        len(ranges) == 8
        and df.filter(build_range_predicate("key", ranges)).count() == 20_000
    )
    assert df.filter(
        build_range_predicate("key", compute_key_ranges(df.limit(0), "key"))
    ).isEmpty()
