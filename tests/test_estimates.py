"""Tests that compare approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from liveboard.catalog import JOBS
from liveboard.comments.deny_list import sample_by_rule
from liveboard.settings import DENY_RULES
from tests.support import to_multiset, run_reference_sql, table


@pytest.fixture(params=["sample", "messy"])
def tables(request, data_dir, messy_dir):
    return messy_dir if request.param == "messy" else str(data_dir / "sf0.1")


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact_counts = {
        row[:2]: row[2:]
        for row in to_multiset(run_reference_sql("exact_distinct_units", tables))
    }
    estimates = JOBS["approx_distinct_units"](spark, tables).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        arrivals, *distinct_counts = exact_counts[row[:2]]
        assert row.arrivals == arrivals
        assert [row.approx_units, row.approx_events] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_quantiles_are_observed_delays_within_rank_tolerance(spark, tables):
    delays = sorted(to_multiset(run_reference_sql("row_delays", tables)).elements())
    estimates = JOBS["approx_delay_quantiles"](spark, tables).collect()
    assert len(estimates) == 3
    for row in estimates:
        sorted_delays = [delay for name, delay in delays if name == row.source_table]
        assert (row.row_count, row.max_seconds) == (
            len(sorted_delays),
            sorted_delays[-1],
        )
        tolerance = 0.001 * len(sorted_delays) + 1
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_seconds"]
            min_rank = bisect_left(sorted_delays, value) + 1
            max_rank = bisect_right(sorted_delays, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(sorted_delays)
                <= max_rank + tolerance
            )


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark):
    texts = [f"note {number}" for number in range(200)] + [
        "a --- b",
        "--- ***",
        "***",
        "",
        None,
    ]

    def draw_sample(texts, seed):
        rows = [{"comm_key": 0, "comm": text} for text in texts] + [
            {"comm_key": 1, "comm": "system"}
        ]
        return to_multiset(
            sample_by_rule(table(spark, "comment_lines", rows), DENY_RULES, 50, seed)
        )

    sample = draw_sample(texts, seed=0)
    assert sorted(
        (stratum, number, size) for stratum, number, _, size in sample.elements()
    ) == [
        ("R4", 1, 2),
        ("R4", 2, 2),
        ("R7", 1, 1),
        *(("allowed", n, 200) for n in range(1, 51)),
    ]
    assert len({row[2] for row in sample} & set(texts)) == 53
    assert draw_sample(texts[::-1] + texts[:9] * 30, seed=0) == sample
    assert draw_sample(texts, seed=1) != sample
