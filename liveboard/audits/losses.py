"""Detect rows that never reach the board and board rows that are out of sync with the sources."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.functions.times import (
    format_compact,
    parse_compact,
    period_index,
    time_cutoff,
)
from liveboard.history.addresses import current_addresses
from liveboard.history.calls import filter_keyed_versions, get_latest_versions
from liveboard.history.units import arrivals, count_arrived_units
from liveboard.operators.filters import empty_to_null, filter_complete, filter_current
from liveboard.operators.joins import semi_join, lookup_join, union_all
from liveboard.schemas import ADDRESS, CALL_DETAILS, CALL_KEY, UNIT_CALL_KEY
from liveboard.sources.tables import Sources


def find_missed_calls(
    ticks_df: DataFrame,
    events_df: DataFrame,
    locations_df: DataFrame,
    lookback: timedelta,
) -> DataFrame:
    """Return calls that no tick could collect within ``lookback``, with the reason.

    Time is bucketed into periods of length ``lookback``. A tick covers at most two periods, so each
    call is only compared with the few ticks that cover its period.
    """
    cutoff = time_cutoff("as_of", lookback)
    covered_periods = F.explode(
        F.sequence(period_index(cutoff, lookback), period_index("as_of", lookback))
    )
    tick = F.struct("as_of", format_compact(cutoff).alias("cutoff"))
    ticks_by_period_df = (
        ticks_df.withColumn("period", covered_periods)
        .groupBy("period")
        .agg(F.collect_set(tick).alias("ticks"))
    )
    first_tick, last_tick = (
        ticks_df.select(agg_func("as_of")).scalar() for agg_func in (F.min, F.max)
    )
    calls_df = (
        filter_keyed_versions(events_df)
        .groupBy(*CALL_KEY)
        .agg(F.min("arrived_at").alias("call_seen_at"))
        .withColumn("called_at", parse_compact("ad_ts"))
        .filter(F.col("called_at").between(first_tick, last_tick))
        .withColumn("period", period_index("called_at", lookback))
    )
    addresses_df = locations_df.groupBy("eid").agg(
        F.min("arrived_at").alias("address_seen_at")
    )

    last_eligible_tick = F.expr(
        "array_max(filter(ticks, tick -> tick.as_of >= called_at AND tick.cutoff < ad_ts).as_of)"
    )
    reason = (
        F.when(F.col("last_chance").isNull(), "no_tick")
        .when(F.col("call_seen_at") > F.col("last_chance"), "late_call")
        .when(F.col("address_seen_at").isNull(), "no_address")
        .when(F.col("address_seen_at") > F.col("last_chance"), "late_address")
    )
    call_ticks_df = lookup_join(calls_df, ticks_by_period_df, ["period"]).withColumn(
        "last_chance", last_eligible_tick
    )
    return (
        lookup_join(call_ticks_df, addresses_df, ["eid"])
        .select(*CALL_KEY, "call_seen_at", "address_seen_at", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_stale_rows(
    board_df: DataFrame, events_df: DataFrame, unit_history_df: DataFrame
) -> DataFrame:
    """Return board rows that differ from the sources, each with its first applicable finding."""
    board_df = empty_to_null(board_df)
    details = F.struct("ag_id", "tycod", "sub_tycod", "esz")
    calls_df = get_latest_versions(semi_join(events_df, board_df, ["eid"])).select(
        *CALL_KEY, details.alias("source_details"), F.col("xdts").alias("source_xdts")
    )
    unit_counts_df = count_arrived_units(
        semi_join(arrivals(unit_history_df), board_df, ["eid"])
    )
    joined_df = lookup_join(
        lookup_join(board_df, calls_df, CALL_KEY),
        unit_counts_df.withColumnRenamed("unit_count", "source_units"),
        UNIT_CALL_KEY,
    ).fillna(0, ["source_units"])
    finding = (
        F.when(F.col("source_details").isNull(), "unknown_call")
        .when(F.col("source_xdts").isNotNull() & F.col("xdts").isNull(), "closed")
        .when(F.col("source_details") != details, "details")
        .when(F.coalesce("unit_count", F.lit(0)) != F.col("source_units"), "unit_count")
    )
    findings_df = joined_df.select(
        *CALL_KEY, finding.alias("finding"), "unit_count", "source_units"
    )
    return findings_df.filter("finding IS NOT NULL")


def orphans(sources: Sources) -> DataFrame:
    """Count rows with no matching call per table and event, aggregating before the anti join."""

    def count_unmatched(table_name: str, join_keys: list[str]) -> DataFrame:
        grouped = getattr(sources, table_name).groupBy(join_keys)
        counts_df = grouped.agg(
            F.count("*").alias("rows"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
        call_keys_df = (
            filter_complete(sources.agency_events, join_keys)
            .select(join_keys)
            .distinct()
        )
        return counts_df.join(call_keys_df, join_keys, "left_anti").withColumn(
            "source_table", F.lit(table_name)
        )

    unmatched_dfs = [
        count_unmatched("locations", ["eid"]),
        count_unmatched("comment_lines", ["eid"]),
        count_unmatched("unit_history", list(UNIT_CALL_KEY)),
    ]
    return (
        union_all(unmatched_dfs)
        .groupBy("source_table", "eid")
        .agg(
            F.sum("rows").alias("orphans"),
            F.min("first").alias("first_arrived_at"),
            F.max("last").alias("last_arrived_at"),
        )
    )


def find_misflagged_calls(events_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return open calls that do not have exactly one current version and one current address."""
    version_counts_df = (
        filter_keyed_versions(filter_current(events_df, "open_and_curent"))
        .groupBy(*CALL_KEY)
        .agg(F.count_distinct(F.struct(*CALL_DETAILS)).alias("open_versions"))
    )
    address_counts_df = (
        current_addresses(locations_df)
        .groupBy("eid")
        .agg(F.count_distinct(F.struct(*ADDRESS)).alias("current_addresses"))
    )
    counts_df = lookup_join(version_counts_df, address_counts_df, ["eid"]).fillna(
        0, ["current_addresses"]
    )
    return counts_df.filter("open_versions != 1 OR current_addresses != 1")
