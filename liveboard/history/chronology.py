"""Per-event timelines that merge call, address, comment and unit activity chronologically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.comments.lines import allowed_lines
from liveboard.functions.times import parse_compact
from liveboard.operators.filters import empty_to_null, filter_complete
from liveboard.operators.joins import union_all
from liveboard.operators.sequences import sum_preceding, with_window_columns
from liveboard.schemas import ADDRESS
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import Materializer
from liveboard.sources.tables import Sources

# Columns of a timeline entry, in the sort key order used within an event.
_ENTRY_COLUMNS = ("happened_at", "kind", "lin_grp", "lin_ord", "detail")


def build_timeline_entries(
    sources: Sources, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union all sources into timeline entries, ignoring current flags and keeping duplicates."""
    events_df, locations_df, lines_df, unit_history_df = sources
    entry_dfs = [
        _to_timeline_entries(
            "call", events_df, "udts", "num_1", "ag_id", "tycod", "sub_tycod", "xdts"
        ),
        _to_timeline_entries("address", locations_df, None, *ADDRESS),
        _to_timeline_entries(
            "comment", allowed_lines(lines_df, settings), "cdts", "comm"
        ),
        _to_timeline_entries(
            "unit", unit_history_df, "cdts", "num_1", "ag_id", "unid", "unit_status"
        ),
    ]
    return union_all(entry_dfs)


def number_timeline_entries(
    entries_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Number each event's distinct entries from 1, without sorting a skewed event in one task."""
    # Sorting the files by event lets a skewed event be read without scanning the others.
    materialized_df = materialize(entries_df.sortWithinPartitions("eid"))
    sort_order = [F.asc_nulls_last(name) for name in _ENTRY_COLUMNS]
    window_exprs = {"earlier": sum_preceding(F.lit(1))}
    numbered_df = with_window_columns(
        materialized_df,
        ["eid"],
        sort_order,
        window_exprs,
        distinct=True,
        keep=materialize,
    )
    return numbered_df.selectExpr("eid", "earlier + 1 AS entry_no", *_ENTRY_COLUMNS)


def _to_timeline_entries(
    kind: str, df: DataFrame, time_col: str | None, *detail_cols: str
) -> DataFrame:
    happened_at = (
        F.coalesce(parse_compact(time_col), "arrived_at")
        if time_col
        else F.col("arrived_at")
    )
    return empty_to_null(filter_complete(df, ["eid"])).select(
        "eid",
        happened_at.alias("happened_at"),
        F.lit(kind).alias("kind"),
        *(name for name in _ENTRY_COLUMNS if name in df.columns),
        F.nullif(F.concat_ws(" ", *detail_cols), F.lit("")).alias("detail"),
    )
