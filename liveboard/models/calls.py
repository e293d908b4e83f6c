"""Call-level models. Each trains on calls before a cutoff and scores calls at or after it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.comments.digests import build_event_digests
from liveboard.functions.times import seconds_between, to_ntz_timestamp
from liveboard.history.calls import get_dated_calls
from liveboard.history.units import arrivals, count_arrived_units
from liveboard.models import learning
from liveboard.models.features import build_point_in_time_features, words
from liveboard.operators.joins import lookup_join
from liveboard.schemas import CALL_KEY, UNIT_CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.scratch import materialize

_MAJOR_CALL_MIN_UNITS = 3


def score_major_calls(
    events: DataFrame,
    lines: DataFrame,
    unit_history: DataFrame,
    training_cutoff: datetime,
    horizon: timedelta,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that three or more units arrive, from a call's first ``horizon``."""
    features = build_point_in_time_features(events, lines, None, horizon, settings)
    with_unit_counts = lookup_join(
        features, count_arrived_units(arrivals(unit_history)), UNIT_CALL_KEY
    )
    is_major = F.coalesce("unit_count", F.lit(0)) >= _MAJOR_CALL_MIN_UNITS
    calls = with_unit_counts.select(
        *CALL_KEY, "called_at", is_major.alias("is_major"), "terms"
    )
    train_df, test_df = _train_test_split(
        calls, training_cutoff, F.col("is_major").cast("int")
    )
    return learning.fit_predict_probability(train_df, test_df, caution=15).drop("terms")


def predict_types(
    events: DataFrame,
    lines: DataFrame,
    training_cutoff: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each call's type from its digest and return it alongside the recorded type."""
    digests = build_event_digests(lines, settings).select(
        "eid", words("comments").alias("terms")
    )
    calls = get_dated_calls(events).select(*CALL_KEY, "called_at", "tycod")
    calls_with_terms = lookup_join(calls, digests, ["eid"], "inner")
    train_df, test_df = _train_test_split(
        calls_with_terms, training_cutoff, F.col("tycod")
    )
    return learning.fit_predict_label(train_df, test_df, caution=1).select(
        *CALL_KEY, "tycod", F.col("likeliest").alias("suggested_type"), "confidence"
    )


def predict_durations(
    events: DataFrame,
    lines: DataFrame,
    unit_history: DataFrame,
    training_cutoff: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each call's duration from the data available at the end of the call lookback."""

    def duration_until(end_column: str) -> Column:
        seconds = seconds_between("called_at", end_column)
        return F.when(seconds >= 0, seconds)

    calls = build_point_in_time_features(
        events, lines, unit_history, settings.call_lookback, settings
    ).select(
        *CALL_KEY,
        "called_at",
        duration_until("closed_at").alias("actual_seconds"),
        duration_until("closed_early_at").alias("known_seconds"),
        "terms",
    )
    # Calls already known to be closed need no prediction, and training on them would bias the model.
    label = F.when(F.col("known_seconds").isNull(), F.col("actual_seconds"))
    train_df, test_df = _train_test_split(calls, training_cutoff, label)
    return learning.fit_predict_amount(train_df, test_df, caution=10).select(
        *CALL_KEY,
        "called_at",
        "actual_seconds",
        F.coalesce(F.col("known_seconds").cast("double"), "estimate").alias(
            "predicted_seconds"
        ),
    )


def _train_test_split(
    calls: DataFrame, training_cutoff: datetime, label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split calls by time into labeled training data and test data, computing features once."""
    calls = materialize(calls)
    is_before_cutoff = F.col("called_at") < to_ntz_timestamp(training_cutoff)
    train_df = (
        calls.filter(is_before_cutoff).select("terms", label.alias("label")).dropna()
    )
    return train_df, calls.filter(~is_before_cutoff)
