"""Unit arrivals, rosters and trips derived from the status change log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.functions.text import join_texts
from liveboard.functions.times import parse_compact, seconds_between
from liveboard.operators.aggregates import count_distinct_by, collect_sorted_list
from liveboard.operators.filters import (
    empty_to_null,
    filter_code,
    filter_complete,
    filter_valid_time,
)
from liveboard.schemas import ARRIVED, AVAILABLE, DISPATCHED, EN_ROUTE, UNIT_CALL_KEY


def arrivals(unit_history_df: DataFrame) -> DataFrame:
    """Return the arrival records that have a complete call key, with or without a unit ID."""
    arrivals_df = filter_code(unit_history_df, "unit_status", ARRIVED)
    return empty_to_null(filter_complete(arrivals_df, UNIT_CALL_KEY))


def count_arrived_units(arrivals_df: DataFrame) -> DataFrame:
    """Count the distinct units in each call's ``arrivals``; 0 if all unit IDs are null."""
    return count_distinct_by(arrivals_df, UNIT_CALL_KEY, "unid", "unit_count")


def with_status_time(unit_history_df: DataFrame) -> DataFrame:
    return unit_history_df.withColumn("status_at", parse_compact("cdts"))


def filter_timed_statuses(
    unit_history_df: DataFrame, required_cols: Iterable[str]
) -> DataFrame:
    """Return rows with ``required_cols`` populated and a valid time, parsed as ``status_at``."""
    return filter_valid_time(
        filter_complete(unit_history_df, required_cols), "cdts", "status_at"
    )


def build_rosters(unit_history_df: DataFrame) -> DataFrame:
    """List each call's arrived units in arrival order, deduplicating before collecting them."""
    first_arrivals_df = (
        with_status_time(arrivals(unit_history_df))
        .groupBy(*UNIT_CALL_KEY, "unid")
        .agg(F.min("status_at").alias("first_at"))
    )
    unit_ids = join_texts(
        collect_sorted_list("unid", F.col("first_at").isNull(), "first_at"), ","
    )
    return first_arrivals_df.groupBy(*UNIT_CALL_KEY).agg(
        F.count("unid").alias("unit_count"),
        F.when(F.count("unid") > 0, unit_ids).alias("units"),
        F.min("first_at").alias("first_on_scene_at"),
    )


def build_trips(unit_history_df: DataFrame) -> DataFrame:
    """Return one row per unit and call, with its status timestamps and travel time."""

    def get_status_time(status: str) -> Column:
        return F.when(F.col("unit_status") == status, F.col("status_at"))

    trip_key = [*UNIT_CALL_KEY, "unid"]
    travel_seconds = seconds_between("dispatched_at", "on_scene_at")
    return (
        with_status_time(filter_complete(unit_history_df, trip_key))
        .groupBy(trip_key)
        .agg(
            F.min(get_status_time(DISPATCHED)).alias("dispatched_at"),
            F.min(get_status_time(EN_ROUTE)).alias("en_route_at"),
            F.min(get_status_time(ARRIVED)).alias("on_scene_at"),
            F.max(get_status_time(AVAILABLE)).alias("cleared_at"),
        )
        .withColumn("travel_seconds", F.when(travel_seconds >= 0, travel_seconds))
    )
