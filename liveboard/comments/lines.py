"""Filter, order and deduplicate comment lines for publication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.operators.filters import (
    empty_to_null,
    filter_code,
    filter_complete,
    filter_denylist,
)
from liveboard.operators.sequences import sum_preceding, with_window_columns
from liveboard.schemas import COMMENT
from liveboard.settings import DEFAULTS, Settings

# Columns of a comment line, in sort key order. The text is the final tiebreaker.
LINE_COLUMNS = ("cdts", "lin_grp", "lin_ord", "comm")


def line_sort_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in LINE_COLUMNS]


def build_sortable_line() -> Column:
    """Build a line struct that sorts in reading order. A plain struct would sort nulls first."""
    fields = (f"{name} IS NULL AS no_{name}, {name}" for name in LINE_COLUMNS)
    return F.expr(f"struct({', '.join(fields)})")


def candidate_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty comments, excluding lines generated by the dispatch system."""
    return filter_complete(filter_code(lines, "comm_key", COMMENT), ["comm"])


def allowed_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the comments that match no deny rule, including duplicates."""
    return empty_to_null(
        filter_denylist(candidate_lines(lines), "comm", settings.deny_rules)
    )


def filter_event_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the allowed lines that have an event ID."""
    return allowed_lines(filter_complete(lines, ["eid"]), settings)


def add_line_positions(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each event's allowed lines with 1-based line numbers and offsets in its full text."""
    running_totals = {
        "lines_before": sum_preceding(F.lit(1)),
        "text_before": sum_preceding(F.length("comm") + len(settings.separator)),
    }
    allowed_df = filter_event_lines(lines, settings).select("eid", *LINE_COLUMNS)
    return with_window_columns(
        allowed_df, ["eid"], line_sort_order(), running_totals, sized_by=lines
    ).selectExpr(
        "eid",
        "lines_before + 1 AS line_no",
        "cdts",
        "comm",
        "text_before + 1 AS start_at",
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines of all types, recording each one's earliest arrival and delivery count."""
    return (
        empty_to_null(lines)
        .groupBy("eid", "cdts", "lin_grp", "lin_ord", "comm_key", "comm")
        .agg(
            F.min("arrived_at").alias("first_arrived_at"), F.count("*").alias("copies")
        )
    )
