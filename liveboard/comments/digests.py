"""Digests: an event's allowed lines, concatenated in order and truncated to the consumer's limit.

A long-running event can have millions of lines, but only those that start before the truncation
point matter. They are selected before any lines are collected, so no task holds much more than one
digest per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveboard.comments.lines import (
    filter_event_lines,
    add_line_positions,
    line_sort_order,
    build_sortable_line,
)
from liveboard.functions.text import join_texts, truncate_text
from liveboard.operators.aggregates import (
    select_leading_rows,
    collect_sorted_list,
    max_texts_within,
)
from liveboard.settings import DEFAULTS, Settings

# Maximum number of event IDs in the IN list built by ``build_long_event_predicate``.
_MOST_NAMED = 10_000


def build_long_event_predicate(
    lines_df: DataFrame, settings: Settings = DEFAULTS
) -> Column:
    """Count lines per event and return a predicate for events with more than a digest can hold.

    If there are too many such events to list, the predicate matches every event.
    """
    max_lines = max_texts_within(settings.digest_cap, settings.separator)
    line_counts_df = lines_df.filter("eid IS NOT NULL").groupBy("eid").count()
    event_ids = [
        row.eid
        for row in line_counts_df.filter(F.col("count") > max_lines).take(
            _MOST_NAMED + 1
        )
    ]
    return (
        F.col("eid").isin(event_ids) if len(event_ids) <= _MOST_NAMED else F.lit(True)
    )


def select_leading_lines(
    allowed_df: DataFrame,
    keys: Sequence[str],
    settings: Settings,
    total_cols: Sequence[str] = (),
    in_key_order: bool = False,
    is_hot: Column | None = None,
) -> DataFrame:
    """Select the lines that contribute to each group's digest, numbered by ``place``."""
    order_by = line_sort_order()
    max_length = settings.digest_cap
    separator = settings.separator
    return select_leading_rows(
        allowed_df,
        keys,
        "comm",
        order_by,
        max_length,
        separator,
        total_cols,
        in_key_order,
        is_hot,
    )


def collect_leading_lines(
    allowed_df: DataFrame,
    keys: Sequence[str],
    settings: Settings,
    value_col: Column | str = "comm",
    in_key_order: bool = False,
    is_hot: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Collect ``value_col`` of the leading lines into the ``opening`` array, one row per group.

    ``totals`` are summed over all lines of the group in the same pass. The lines are already
    sorted, so a window function reuses that order, whereas an aggregation would sort again.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(*line_sort_order())
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_measures_df = allowed_df.withColumns(totals)
    return (
        select_leading_lines(
            with_measures_df, keys, settings, list(totals), in_key_order, is_hot
        )
        .withColumn("opening", F.collect_list(value_col).over(unbounded_window))
        .filter("place = 1")
        .select(*keys, "opening", *totals)
    )


def build_digest_text(texts: Column | str, settings: Settings) -> Column:
    return truncate_text(join_texts(texts, settings.separator), settings.digest_cap)


def repeat_texts(texts: Column, repeat_count: Column, settings: Settings) -> Column:
    """Repeat each text ``repeat_count`` times consecutively, limited to what a digest can show."""
    max_texts = max_texts_within(settings.digest_cap, settings.separator)
    capped_count = F.least(repeat_count, F.lit(max_texts)).cast("int")
    leading_texts = F.slice(texts, 1, F.ceil(max_texts / capped_count).cast("int"))
    repeated_texts = F.flatten(
        F.transform(leading_texts, lambda text: F.array_repeat(text, capped_count))
    )
    return F.when(repeat_count == 1, texts).otherwise(repeated_texts)


def build_digests(
    allowed_df: DataFrame,
    keys: Sequence[str],
    settings: Settings,
    is_hot: Column | None = None,
) -> DataFrame:
    """Build the digest for each group of allowed lines as the ``comments`` column."""
    leading_lines_df = collect_leading_lines(allowed_df, keys, settings, is_hot=is_hot)
    return leading_lines_df.select(
        *keys, build_digest_text("opening", settings).alias("comments")
    )


def build_event_digests(
    lines_df: DataFrame, settings: Settings = DEFAULTS, is_hot: Column | None = None
) -> DataFrame:
    """Build the digest for every event with at least one allowed line.

    If ``is_hot`` is given (see ``build_long_event_predicate``), only matching events are shuffled
    twice.
    """
    return build_digests(
        filter_event_lines(lines_df, settings), ["eid"], settings, is_hot
    )


def build_digests_with_stats(
    allowed_df: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Build each group's digest with its full text size and count of truncated or omitted lines."""
    separator_length = len(settings.separator)
    size_measures = {
        "line_count": F.lit(1),
        "width": F.length("comm") + separator_length,
    }
    # Only the last leading line can extend past the length limit.
    is_last_truncated = (
        F.length(join_texts("opening", settings.separator)) > settings.digest_cap
    )
    return collect_leading_lines(allowed_df, keys, settings, **size_measures).select(
        *keys,
        build_digest_text("opening", settings).alias("comments"),
        "line_count",
        (F.col("width") - separator_length).alias("full_length"),
        (F.col("line_count") - F.size("opening") + is_last_truncated.cast("int")).alias(
            "lines_cut"
        ),
    )


def build_partial_digests(
    allowed_df: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Build a mergeable partial aggregate per group: its leading lines and line count."""
    return collect_leading_lines(
        allowed_df, keys, settings, build_sortable_line(), line_count=F.lit(1)
    )


def merge_partial_digests(
    partials_df: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Merge ``build_partial_digests`` output into one digest and line count per ``keys`` group.

    Assumes each group has only a few partial digests.
    """
    texts = F.sort_array(F.flatten(F.collect_list("opening")))["comm"]
    return partials_df.groupBy(*keys).agg(
        build_digest_text(texts, settings).alias("comments"),
        F.sum("line_count").alias("line_count"),
    )


def paginate_comments(lines_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Split each event's full text into pages of ``settings.digest_cap`` characters.

    The full text is never materialized: each line is split at page boundaries, and the fragments
    are aggregated per page.
    """
    page_size = settings.digest_cap
    prefix = F.when(F.col("line_no") > 1, settings.separator).otherwise("")
    with_offsets_df = add_line_positions(lines_df, settings).select(
        "eid",
        F.concat(prefix, "comm").alias("text"),
        (F.col("start_at") - 1 - F.length(prefix)).alias("offset"),
    )
    spanned_pages = F.expr(
        f"sequence(offset div {page_size}, (offset + length(text) - 1) div {page_size})"
    )
    page_offset = F.col("page") * page_size - F.col("offset")
    skipped_chars = F.greatest(page_offset, F.lit(0))
    fragment = F.substr(
        "text",
        (skipped_chars + 1).cast("int"),
        (page_offset + page_size - skipped_chars).cast("int"),
    )
    return (
        with_offsets_df.withColumn("page", F.explode(spanned_pages))
        .withColumn("part", fragment)
        .groupBy("eid", (F.col("page") + 1).alias("page_no"))
        .agg(join_texts(collect_sorted_list("part", "offset"), "").alias("page_text"))
    )
