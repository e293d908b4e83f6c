"""Metrics for sizing the refresh cycle's windows: coverage, call volume and ingestion delay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.comments.lines import filter_event_lines
from liveboard.functions.times import (
    ceil_period_index,
    parse_compact,
    period_start,
    seconds_between,
)
from liveboard.history.calls import get_dated_calls, filter_keyed_versions
from liveboard.history.units import arrivals
from liveboard.operators.joins import union_all
from liveboard.operators.sequences import sum_preceding, with_window_columns
from liveboard.schemas import CALL_KEY, UNIT_CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import materialize

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_lookback_coverage(
    events_df: DataFrame,
    lines_df: DataFrame,
    unit_history_df: DataFrame,
    lookback_minutes: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the fraction of calls' comment lines and unit arrivals visible within each lookback."""
    calls_df = materialize(
        get_dated_calls(events_df).select(*UNIT_CALL_KEY, "called_at")
    )
    comment_counts_df = _count_matches_by_lookback(
        calls_df,
        filter_event_lines(lines_df, settings),
        ["eid"],
        lookback_minutes,
        union_all([events_df, lines_df]),
    )
    arrival_counts_df = _count_matches_by_lookback(
        calls_df,
        arrivals(unit_history_df),
        UNIT_CALL_KEY,
        lookback_minutes,
        union_all([events_df, unit_history_df]),
    )
    counts_by_kind = {"comment": comment_counts_df, "arrival": arrival_counts_df}
    totals_df = union_all(
        df.withColumn("row_kind", F.lit(kind)) for kind, df in counts_by_kind.items()
    )
    return totals_df.select(
        "row_kind", "pairs", F.explode("caught").alias("minutes", "hits")
    ).select(
        "row_kind",
        F.col("minutes").alias("lookback_minutes"),
        "pairs",
        F.col("hits").alias("pairs_caught"),
        F.try_divide("hits", "pairs").alias("caught_share"),
    )


def _count_matches_by_lookback(
    calls_df: DataFrame,
    records_df: DataFrame,
    keys: Sequence[str],
    lookback_minutes: Sequence[int],
    size_reference_df: DataFrame,
) -> DataFrame:
    """Count call-record pairs with matching keys, in total and per lookback, without a join.

    A marker row for the end of each lookback is inserted into the key's arrival timeline, and a
    running total gives the number of records before it. A final marker with a null time sorts last
    and counts all records.
    """
    lookbacks = F.explode(F.lit([*lookback_minutes, None]))
    markers_df = calls_df.withColumn("minutes", lookbacks).selectExpr(
        *keys,
        "minutes",
        "called_at + make_dt_interval(0, 0, minutes) AS time",
        "0 AS rows",
    )
    timeline_df = union_all(
        [markers_df, records_df.selectExpr(*keys, "arrived_at AS time", "1 AS rows")]
    )
    order_by = [F.asc_nulls_last("time"), F.desc("rows")]
    counts_df = with_window_columns(
        timeline_df,
        keys,
        order_by,
        {"seen": sum_preceding(F.col("rows"))},
        size_reference_df,
    )

    def sum_matches(minutes: int | None) -> Column:
        match_count = F.when(F.col("minutes").eqNullSafe(minutes), F.col("seen"))
        return F.coalesce(F.sum(match_count), F.lit(0))

    totals = F.array(*map(sum_matches, lookback_minutes))
    matches_by_lookback = F.map_from_arrays(F.lit(list(lookback_minutes)), totals)
    return counts_df.filter("rows = 0").agg(
        sum_matches(None).alias("pairs"), matches_by_lookback.alias("caught")
    )


def count_calls_in_windows(
    events_df: DataFrame, windows: Mapping[str, timedelta], every: timedelta
) -> DataFrame:
    """Count the calls in each named sliding window ending at each tick.

    Calls are pre-aggregated by their first tick, so only the counts are exploded over later ticks.
    """
    if any(duration % every for duration in windows.values()):
        raise ValueError(f"windows must be whole multiples of the interval {every}")
    calls_df = filter_keyed_versions(events_df).select(*CALL_KEY).distinct()
    first_tick = ceil_period_index(parse_compact("ad_ts"), every)
    new_call_counts_df = (
        calls_df.groupBy(first_tick.alias("first_tick")).count().dropna()
    )
    tick_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(max(windows.values()) // every - 1))
    )
    window_counts = (
        F.sum(
            F.when(F.col("age") < duration // every, F.col("count")).otherwise(0)
        ).alias(name)
        for name, duration in windows.items()
    )
    as_of = period_start(F.col("first_tick") + F.col("age"), every)
    return (
        new_call_counts_df.withColumn("age", tick_offsets)
        .groupBy(as_of.alias("as_of"))
        .agg(*window_counts)
    )


def compute_delay_quantiles(
    tables: Mapping[str, DataFrame], event_time_cols: Mapping[str, str]
) -> DataFrame:
    """Compute per-table quantiles of the delay from event time to arrival time, in seconds."""

    def summarize_delays(table_name: str) -> DataFrame:
        delay = seconds_between(
            parse_compact(event_time_cols[table_name]), "arrived_at"
        )
        return (
            tables[table_name]
            .select(delay.alias("delay"))
            .agg(
                F.lit(table_name).alias("source_table"),
                F.count("delay").alias("row_count"),
                F.percentile_approx(
                    "delay", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY
                ).alias("quantiles"),
                F.max("delay").alias("max_seconds"),
            )
        )

    return (
        union_all(map(summarize_delays, tables))
        .filter("row_count > 0")
        .selectExpr(
            "source_table",
            "row_count",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p95_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )
