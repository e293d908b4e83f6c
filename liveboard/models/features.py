"""Feature extraction: text tokenization and point-in-time features for calls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.comments.lines import filter_event_lines
from liveboard.functions.times import to_interval, parse_compact
from liveboard.history.calls import get_dated_calls, get_latest_versions
from liveboard.models.learning import FEATURES
from liveboard.operators.filters import filter_complete
from liveboard.operators.joins import lookup_join, union_all
from liveboard.operators.sequences import sum_preceding, with_window_columns
from liveboard.schemas import ARRIVED, AVAILABLE, CALL_KEY, DISPATCHED
from liveboard.settings import Settings

# Call and unit counts are bucketed on a log scale, with this many levels per doubling.
_LEVELS_PER_DOUBLING = 6


def words(text: Column | str) -> Column:
    """Tokenize text into an array of distinct lowercase words."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))


def build_point_in_time_features(
    events: DataFrame,
    lines: DataFrame,
    unit_history: DataFrame | None,
    horizon: timedelta,
    settings: Settings,
) -> DataFrame:
    """Return every dated call with hashed ``terms`` as of ``horizon`` after the call started.

    The features are the call's type and agency at that time, the event's call count, the words in
    the event's allowed lines and, if ``unit_history`` is given, the number of units dispatched,
    arrived and available again. ``closed_early_at`` is the closing time, if known by then. Flags
    are ignored because they are set later and would leak future data.
    """
    is_within_horizon = F.col("arrived_at") <= parse_compact("ad_ts") + to_interval(
        horizon
    )
    versions_at_horizon = get_latest_versions(events.filter(is_within_horizon))
    call_features = versions_at_horizon.selectExpr(
        *CALL_KEY,
        "closed_at AS closed_early_at",
        "array('type ' || tycod, 'type ' || tycod || ' ' || sub_tycod, 'agency ' || ag_id) AS own",
    )
    calls = (
        get_dated_calls(events)
        .join(call_features, list(CALL_KEY), "left")
        .withColumn("known_until", F.col("called_at") + to_interval(horizon))
        .withColumn(
            "terms", F.expr("transform(array_compact(nvl(own, array())), t -> hash(t))")
        )
    )
    word_features = filter_event_lines(lines, settings).withColumn(
        "fact", F.explode(words("comm"))
    )
    count_features = _compute_count_levels(events, ["eid"], "num_1").withColumn(
        "fact", F.expr("'call ' || level")
    )
    calls = _add_known_features(
        calls, union_all([word_features, count_features]), ["eid"]
    )
    if unit_history is not None:
        status_updates = unit_history.filter(
            F.col("unit_status").isin(DISPATCHED, ARRIVED, AVAILABLE)
        )
        unit_levels = _compute_count_levels(
            status_updates, ["eid", "num_1", "unit_status"], "unid"
        )
        unit_features = unit_levels.withColumn(
            "fact", F.concat_ws(" ", "unit_status", "level")
        )
        calls = _add_known_features(calls, unit_features, ["eid", "num_1"])
    return calls.drop("own", "known_until")


def _compute_count_levels(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each distinct value's first arrival per group, with a log-scaled running count."""
    grouped = filter_complete(df, [*keys, column]).groupBy(*keys, column)
    first_seen = grouped.agg(F.min("arrived_at").alias("arrived_at"))
    window_columns = {"earlier": sum_preceding(F.lit(1))}
    running_counts = with_window_columns(
        first_seen, keys, ["arrived_at"], window_columns, sized_by=df
    )
    return running_counts.withColumn(
        "level", F.rint(_LEVELS_PER_DOUBLING * F.log2(F.col("earlier") + 1))
    )


def _add_known_features(
    calls: DataFrame, features: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append to each call's terms the features for its ``keys`` that arrived by ``known_until``.

    Features are hashed into buckets before being collected, so the array is bounded even for a
    long-running event, and calls are not joined to individual feature rows.
    """
    timeline = (
        features.groupBy(*keys, F.pmod(F.hash("fact"), F.lit(FEATURES)).alias("slot"))
        .agg(F.min("arrived_at").alias("since"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("slot", "since")).alias("facts"))
    )
    known_terms = F.filter(
        "facts", lambda feature: feature["since"] <= F.col("known_until")
    )["slot"]
    combined_terms = F.coalesce(F.concat("terms", known_terms), "terms")
    return (
        lookup_join(calls, timeline, keys)
        .withColumn("terms", combined_terms)
        .drop("facts")
    )
