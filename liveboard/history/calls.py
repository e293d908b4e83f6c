"""Call tables derived from the log of call versions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.functions.times import to_interval, parse_compact
from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import (
    empty_to_null,
    filter_complete,
    filter_valid_time,
)
from liveboard.operators.sequences import (
    last_preceding,
    next_value,
    sum_preceding,
    with_window_columns,
)
from liveboard.schemas import CALL_DETAILS, CALL_KEY

CALL_COLUMNS = (*CALL_KEY, *CALL_DETAILS, "open_and_curent", "arrived_at")
# Columns that identify a distinct version of a call, in sort key order.
_VERSION_COLUMNS = ("valid_from", "xdts", "ag_id", "tycod", "sub_tycod", "esz")


def filter_keyed_versions(events_df: DataFrame) -> DataFrame:
    """Return the rows in which all three call key columns are populated."""
    return empty_to_null(filter_complete(events_df, CALL_KEY))


def get_latest_versions(events_df: DataFrame) -> DataFrame:
    """Return the most recently updated version of each call, open or closed, whatever its flag."""
    versions_df = filter_keyed_versions(events_df).withColumn(
        "updated_at", parse_compact("udts")
    )
    order_cols = ["updated_at", "arrived_at", *CALL_DETAILS, "open_and_curent"]
    return max_row_per_group(versions_df, CALL_KEY, order_cols).select(
        *CALL_COLUMNS,
        parse_compact("ad_ts").alias("called_at"),
        parse_compact("xdts").alias("closed_at"),
    )


def get_dated_calls(events_df: DataFrame) -> DataFrame:
    """Return the latest version of each call, dropping those without a valid call timestamp."""
    return filter_valid_time(get_latest_versions(events_df), "ad_ts", "called_at")


def build_version_intervals(events_df: DataFrame) -> DataFrame:
    """Return each call's numbered versions with their validity intervals (SCD Type 2)."""
    window_exprs = {
        "earlier": sum_preceding(F.lit(1)),
        "valid_to": next_value(F.col("valid_from")),
    }
    return with_window_columns(
        _deduplicate_versions(events_df),
        CALL_KEY,
        _VERSION_COLUMNS,
        window_exprs,
        events_df,
    ).select(
        *CALL_KEY,
        (F.col("earlier") + 1).alias("version_no"),
        *("ag_id", "tycod", "sub_tycod", "esz", "xdts", "valid_from", "valid_to"),
    )


def count_type_changes(events_df: DataFrame, freeze_after: timedelta) -> DataFrame:
    """Count transitions between call types, and how many came after the board froze the call."""
    versions_df = _deduplicate_versions(events_df).filter("tycod IS NOT NULL")
    window_exprs = {"from_type": last_preceding(F.col("tycod"))}
    transitions_df = with_window_columns(
        versions_df, CALL_KEY, _VERSION_COLUMNS, window_exprs, sized_by=events_df
    )
    is_after_freeze = F.col("valid_from") > parse_compact("ad_ts") + to_interval(
        freeze_after
    )
    return (
        transitions_df.filter("from_type != tycod")
        .groupBy("from_type", F.col("tycod").alias("to_type"))
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct(*CALL_KEY).alias("calls"),
            F.count_if(is_after_freeze).alias("after_freeze"),
        )
    )


def _deduplicate_versions(events_df: DataFrame) -> DataFrame:
    versions_df = filter_valid_time(
        filter_keyed_versions(events_df), "udts", "valid_from"
    )
    return versions_df.select(*CALL_KEY, *_VERSION_COLUMNS).distinct()
