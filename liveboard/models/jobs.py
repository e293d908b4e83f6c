"""Jobs that train on the earlier part of the history and score the rest."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from liveboard.models import calls, lines
from liveboard.settings import DEFAULTS, EXTRACT_TIME, Settings
from liveboard.sources.tables import read_tables

# By default, hold out the last 48 hours of calls and the last 36 hours of supervisor verdicts.
CALLS_TRAINING_CUTOFF = EXTRACT_TIME - timedelta(hours=48)
VERDICTS_TRAINING_CUTOFF = EXTRACT_TIME - timedelta(hours=36)


def internal_line_scores(
    spark: SparkSession,
    source_dir: str,
    learn_until: datetime = VERDICTS_TRAINING_CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that each comment is dispatcher-only, to find deny list gaps.

    The model trains on supervisor verdicts from before ``learn_until`` and scores each distinct
    text once. Review texts that have a high ``score`` but are not ``blocked``.
    """
    verdicts, comment_lines = read_tables(
        spark, source_dir, "reviewed_lines", "comment_lines"
    )
    return lines.score_internal_texts(verdicts, comment_lines, learn_until, settings)


def suggest_deny_rules(
    spark: SparkSession, source_dir: str, count: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest human-readable deny patterns, with supporting verdicts and historical impact.

    A pattern is a phrase of up to three words that supervisors nearly always label internal, taken
    from lines that pass the current deny list. The top ``count`` are returned, ranked by the
    number of verdicts they explain.
    """
    verdicts, comment_lines = read_tables(
        spark, source_dir, "reviewed_lines", "comment_lines"
    )
    return lines.propose_rules(verdicts, comment_lines, count, settings)


def major_call_scores(
    spark: SparkSession,
    source_dir: str,
    learn_until: datetime = CALLS_TRAINING_CUTOFF,
    minutes: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that three or more units will arrive, from a call's first minutes.

    Calls at or after ``learn_until`` are scored on the data received in their first ``minutes``:
    the call type, the event's other calls and its allowed lines. ``is_major`` is the ground truth.
    """
    tables = read_tables(
        spark, source_dir, "agency_events", "comment_lines", "unit_history"
    )
    return calls.score_major_calls(
        *tables, learn_until, timedelta(minutes=minutes), settings
    )


def call_type_suggestions(
    spark: SparkSession,
    source_dir: str,
    learn_until: datetime = CALLS_TRAINING_CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each call's type from its digest, to impute missing types and flag incorrect ones.

    Calls at or after ``learn_until`` get the most likely type seen in training and a
    ``confidence``. Only the digest's words are used, so all calls in an event get the same
    suggestion.
    """
    events, comment_lines = read_tables(
        spark, source_dir, "agency_events", "comment_lines"
    )
    return calls.predict_types(events, comment_lines, learn_until, settings)


def call_duration_estimates(
    spark: SparkSession,
    source_dir: str,
    learn_until: datetime = CALLS_TRAINING_CUTOFF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict how long each call will stay open, since closures rarely reach the board.

    Calls at or after ``learn_until`` are scored on the data received by the end of the call
    lookback. ``actual_seconds`` is included for calls that have closed.
    """
    tables = read_tables(
        spark, source_dir, "agency_events", "comment_lines", "unit_history"
    )
    return calls.predict_durations(*tables, learn_until, settings)
