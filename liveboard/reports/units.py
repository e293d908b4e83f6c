"""Unit activity reports: response times, units on scene, time in status and arrival counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveboard.functions.times import seconds_between
from liveboard.history.calls import get_dated_calls
from liveboard.history.units import filter_timed_statuses
from liveboard.operators.aggregates import count_distinct_by, max_row_per_group
from liveboard.operators.filters import filter_code
from liveboard.operators.joins import union_all
from liveboard.operators.sequences import as_of_join, next_value, with_window_columns
from liveboard.schemas import ARRIVED, UNIT_CALL_KEY, UNIT_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%, with sketches of at most 16 KB.
_SKETCH_PRECISION = 14


def response_summary(events: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize the seconds from call to first arrival, per agency and call type.

    Percentiles are exact. They are computed from a histogram of whole seconds, which keeps even
    the largest group small.
    """
    calls = get_dated_calls(events).filter("ag_id IS NOT NULL")
    arrivals = filter_code(history, "unit_status", ARRIVED)
    responses = as_of_join(
        calls.select(*UNIT_CALL_KEY, "tycod", F.col("called_at").alias("time")),
        filter_timed_statuses(arrivals, UNIT_CALL_KEY).withColumn(
            "time", F.col("status_at")
        ),
        UNIT_CALL_KEY,
        time="time",
        value="status_at",
        forward=True,
        sized_by=union_all([events, arrivals]),
    )
    histogram = (
        responses.withColumn("seconds", seconds_between("time", "status_at"))
        .groupBy("ag_id", "tycod", "seconds")
        .agg(F.count("*").alias("calls"), F.count("seconds").alias("answers"))
    )
    group_window = Window.partitionBy("ag_id", "tycod")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("answers").over(group_window.orderBy("seconds")),
            "total": F.sum("answers").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = F.col("so_far") * 100 >= F.col("total") * percent
        return F.min(F.when(meets_threshold, F.col("seconds"))).alias(
            f"p{percent}_seconds"
        )

    total_seconds = F.sum(F.col("seconds") * F.col("answers"))
    return cumulative.groupBy("ag_id", "tycod").agg(
        F.sum("calls").alias("calls"),
        F.sum("answers").alias("answered"),
        F.try_divide(total_seconds, F.sum("answers")).alias("mean_seconds"),
        percentile(50),
        percentile(90),
    )


def still_on_scene(history: DataFrame) -> DataFrame:
    """Per call, count units whose latest status is an arrival there, and all that ever arrived."""
    statuses = filter_timed_statuses(history, [*UNIT_CALL_KEY, "unid", "unit_status"])
    latest = max_row_per_group(
        statuses, UNIT_KEY, ["status_at", "arrived_at", "eid", "num_1", "unit_status"]
    )
    on_scene_by_call = filter_code(latest, "unit_status", ARRIVED).groupBy(
        *UNIT_CALL_KEY
    )
    arrivals = filter_code(statuses, "unit_status", ARRIVED)
    arrived_counts = count_distinct_by(arrivals, UNIT_CALL_KEY, "unid", "ever_arrived")
    return on_scene_by_call.agg(F.count("*").alias("on_scene")).join(
        arrived_counts, list(UNIT_CALL_KEY)
    )


def time_in_status(history: DataFrame) -> DataFrame:
    """Aggregate durations per unit and status. Each interval ends at the unit's next status."""
    group_cols = [*UNIT_KEY, "unit_status"]
    statuses = (
        filter_timed_statuses(history, group_cols)
        .select(*group_cols, "status_at")
        .distinct()
    )
    window_cols = {"ended_at": next_value(F.col("status_at"))}
    intervals = with_window_columns(
        statuses, UNIT_KEY, ["status_at", "unit_status"], window_cols, sized_by=history
    )
    seconds = F.coalesce(seconds_between("status_at", "ended_at"), F.lit(0))
    return intervals.groupBy(group_cols).agg(
        F.count("*").alias("spells"),
        F.sum(seconds).alias("total_seconds"),
        F.max(seconds).alias("longest_seconds"),
    )


def estimate_distinct_arrivals(history: DataFrame) -> DataFrame:
    """Estimate the distinct arrived units and events per agency and day, using HyperLogLog.

    Each agency's total row, which has a null date, merges the daily sketches to avoid a rescan.
    """
    arrivals = filter_timed_statuses(
        filter_code(history, "unit_status", ARRIVED), ["eid", *UNIT_KEY]
    )
    daily_sketches = arrivals.groupBy(
        "ag_id", F.col("status_at").cast("date").alias("day")
    ).agg(
        F.count("*").alias("arrivals"),
        F.hll_sketch_agg("unid", _SKETCH_PRECISION).alias("units"),
        F.hll_sketch_agg("eid", _SKETCH_PRECISION).alias("events"),
    )
    return (
        daily_sketches.withColumn("status_date", F.explode(F.array("day", F.lit(None))))
        .groupBy("ag_id", "status_date")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.hll_sketch_estimate(F.hll_union_agg("units")).alias("approx_units"),
            F.hll_sketch_estimate(F.hll_union_agg("events")).alias("approx_events"),
        )
    )
