"""Diagnostic jobs that run individual refresh cycle operators on full tables.

Use them to debug unexpected board output: check which rows pass a filter, which rows a join
matches, or what a merge would produce.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.comments.digests import build_event_digests
from liveboard.comments.lines import filter_event_lines, line_sort_order
from liveboard.functions import text, times
from liveboard.history.addresses import current_addresses
from liveboard.history.calls import get_latest_versions
from liveboard.history.feed import select_records_by_kind
from liveboard.history.units import arrivals, count_arrived_units
from liveboard.operators import aggregates, filters, mutations
from liveboard.plans import collect
from liveboard.schemas import (
    ADDRESS,
    AGENCY_EVENTS,
    ARRIVED,
    CALL_DETAILS,
    CALL_KEY,
    CALLS,
    COMMENT,
    UNIT_CALL_KEY,
)
from liveboard.settings import DEFAULTS, EXTRACT_TIME, Settings
from liveboard.sources.scratch import output_folder
from liveboard.sources.staging import StagingTable
from liveboard.sources.tables import read_table, read_tables


def _read_open_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    versions = filters.empty_to_null(filter_current(spark, source_dir))
    return versions.select(*UNIT_CALL_KEY, "ad_ts").distinct()


def _collect_line_chunks(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    lines = read_table(spark, source_dir, "comment_lines")
    allowed_lines = filter_event_lines(lines, settings)
    return aggregates.collect_ordered(
        allowed_lines, ["eid"], "comm", line_sort_order(), sized_by=lines
    )


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the board's call columns, dropping the columns added by refresh cycles."""
    return filters.project_columns(read_table(spark, source_dir, "board"), CALLS)


def filter_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the call versions flagged as open and current, regardless of age."""
    return filters.filter_current(
        read_table(spark, source_dir, "agency_events"), "open_and_curent"
    )


def filter_code(
    spark: SparkSession, source_dir: str, status: str = ARRIVED
) -> DataFrame:
    """Return the unit history rows with the given status."""
    return filters.filter_code(
        read_table(spark, source_dir, "unit_history"), "unit_status", status
    )


def filter_recent(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = EXTRACT_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all versions of the calls within the call lookback window."""
    events = read_table(spark, source_dir, "agency_events")
    return filters.filter_recent(events, "ad_ts", as_of, settings.call_lookback)


def filter_denylist(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lines that match no deny rule, including system-generated lines."""
    lines = read_table(spark, source_dir, "comment_lines")
    return filters.filter_denylist(lines, "comm", settings.deny_rules)


def join_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join every open call, regardless of age, to its event's current address."""
    current_locations = current_addresses(read_table(spark, source_dir, "locations"))
    addresses = current_locations.select("eid", *ADDRESS).distinct()
    return collect.join_locations(_read_open_calls(spark, source_dir), addresses)


def join_comments(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join every open call, regardless of age, to its event's comment digest."""
    digests = build_event_digests(
        read_table(spark, source_dir, "comment_lines"), settings
    )
    return collect.join_comments(_read_open_calls(spark, source_dir), digests)


def join_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join every open call to the status changes of its own agency's units."""
    history = read_table(spark, source_dir, "unit_history").drop("arrived_at")
    return collect.join_units(_read_open_calls(spark, source_dir), history)


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate call versions that were delivered more than once."""
    events = read_table(spark, source_dir, "agency_events")
    return aggregates.drop_exact_duplicates(events.drop("arrived_at"))


def count_distinct_by(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exact distinct unit count per call and status."""
    history = filters.empty_to_null(read_table(spark, source_dir, "unit_history"))
    return aggregates.count_distinct_by(
        history, [*UNIT_CALL_KEY, "unit_status"], "unid", "units"
    )


def collect_ordered(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect each event's publishable lines into ordered chunks, exploded to one row per line."""
    exploded_items = F.posexplode("items").alias("position", "comm")
    return _collect_line_chunks(spark, source_dir, settings).select(
        "eid", "chunk_no", exploded_items
    )


def collection_to_text(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Concatenate each event's publishable lines into one string per chunk."""
    chunk_text = text.join_texts("items", settings.separator)
    return _collect_line_chunks(spark, source_dir, settings).select(
        "eid", "chunk_no", chunk_text.alias("text")
    )


def time_cutoff(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the lookback and retention cutoffs as of each call version's ``arrived_at``."""
    return read_table(spark, source_dir, "agency_events").select(
        *CALL_KEY,
        "arrived_at",
        times.time_cutoff("arrived_at", settings.call_lookback).alias("call_cutoff"),
        times.time_cutoff("arrived_at", settings.unit_lookback).alias("unit_cutoff"),
        times.time_cutoff("arrived_at", settings.retention).alias("retention_cutoff"),
    )


def format_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Format each call version's ``arrived_at`` as a compact timestamp string."""
    events = read_table(spark, source_dir, "agency_events")
    return events.select(
        *CALL_KEY, "udts", times.format_compact("arrived_at").alias("arrived_ts")
    )


def text_prefix(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Strip each line's timestamp suffix and flag lines longer than the digest cap."""
    return read_table(spark, source_dir, "comment_lines").select(
        "eid",
        text.truncate_text("cdts", times.COMPACT_DIGITS).alias("written_ts"),
        "comm",
        (text.truncate_text("comm", settings.digest_cap) != F.col("comm")).alias(
            "overflows"
        ),
    )


def upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the latest version of every call in the history into the board."""
    board, events = read_tables(spark, source_dir, "board", "agency_events")
    calls = get_latest_versions(events).select(*CALL_KEY, *CALL_DETAILS)
    return mutations.upsert(filters.empty_to_null(board), calls, CALL_KEY)


def update_matched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the board's unit counts, regardless of call age."""
    board, history = read_tables(spark, source_dir, "board", "unit_history")
    unit_counts = count_arrived_units(arrivals(history))
    board = filters.empty_to_null(board)
    return mutations.update_matched(board, unit_counts, UNIT_CALL_KEY, ["unit_count"])


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove system-generated comment lines. Lines with a null ``comm_key`` are kept."""
    lines = read_table(spark, source_dir, "comment_lines")
    return mutations.delete_where(lines, F.col("comm_key") != COMMENT)


def scan_table(
    spark: SparkSession, source_dir: str, table: str = "agency_events"
) -> DataFrame:
    """Read a table as jobs do: validate its schema and select the declared columns."""
    return read_table(spark, source_dir, table)


def stage_append(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Append call versions to a staging table, first from the extract, then the change feed."""
    events, feed = read_tables(spark, source_dir, "agency_events", "change_feed")
    staging = StagingTable(output_folder(spark, target), "versions", AGENCY_EVENTS)
    staging.append(events)
    return staging.append(select_records_by_kind(feed, "agency"))


def stage_truncate(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load a staging table from the extract, truncate it, and reload it from the change feed."""
    events, feed = read_tables(spark, source_dir, "agency_events", "change_feed")
    staging = StagingTable(output_folder(spark, target), "versions", AGENCY_EVENTS)
    staging.append(events)
    staging.truncate()
    return staging.append(select_records_by_kind(feed, "agency"))
