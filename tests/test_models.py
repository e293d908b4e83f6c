"""Tests for model accuracy on held-out data and for leakage of future data into predictions."""

import re
from datetime import timedelta

import pandas as pd
import pytest

from liveboard.catalog import JOBS
from liveboard.models import learning
from liveboard.models.features import build_point_in_time_features
from liveboard.models.jobs import CALLS_TRAINING_CUTOFF, VERDICTS_TRAINING_CUTOFF
from liveboard.settings import DEFAULTS
from liveboard.sources.tables import create_small_table
from tests.support import (
    at,
    to_multiset,
    compact,
    run_reference_sql,
    table,
    write_tables,
)


@pytest.fixture
def tables(data_dir):
    return str(data_dir / "sf0.01")


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_line_scores_outperform_deny_list_on_held_out_verdicts(spark, tables):
    scores = JOBS["internal_line_scores"](spark, tables).toPandas()
    verdicts = pd.read_parquet(f"{tables}/reviewed_lines.parquet")
    texts = {
        *verdicts.comm,
        *run_reference_sql("judged_lines", tables)["comm"].to_pylist(),
    } - {None, ""}
    assert sorted(scores.comm) == sorted(texts)
    assert scores.score.between(0, 1).all()

    held_out = (
        verdicts[verdicts.reviewed_at >= VERDICTS_TRAINING_CUTOFF]
        .dropna()
        .merge(scores)
    )
    is_internal = held_out.is_internal == 1
    assert area_under_roc(held_out.score, is_internal) >= 0.9
    assert ((held_out.score >= 0.5) == is_internal).sum() > (
        held_out.blocked == is_internal
    ).sum()


def test_held_out_verdicts_do_not_affect_scores(spark, tmp_path):
    def compute_scores(held_out_label):
        before_cutoff = VERDICTS_TRAINING_CUTOFF - timedelta.resolution
        verdicts = [
            {"comm": "gate code", "is_internal": 1, "reviewed_at": before_cutoff},
            {"comm": "red car", "is_internal": 0, "reviewed_at": before_cutoff},
            {
                "comm": "red gate",
                "is_internal": held_out_label,
                "reviewed_at": VERDICTS_TRAINING_CUTOFF,
            },
        ]
        source_dir = write_tables(
            tmp_path / str(held_out_label), {"reviewed_lines": verdicts}
        )
        return {
            row.comm: row.score
            for row in JOBS["internal_line_scores"](spark, source_dir).collect()
        }

    assert compute_scores(0) == pytest.approx(compute_scores(1))


def test_major_calls_are_ranked_above_others(spark, tables):
    scores = JOBS["major_call_scores"](spark, tables).toPandas()
    calls = run_reference_sql("call_summaries", tables).to_pandas()
    held_out = calls[calls.called_at >= CALLS_TRAINING_CUTOFF]
    assert (len(scores), scores.is_major.sum()) == (
        len(held_out),
        (held_out.unit_count >= 3).sum(),
    )
    assert scores.score.between(0, 1).all()
    matured_calls = scores[scores.called_at < at("11:00")]
    assert area_under_roc(matured_calls.score, matured_calls.is_major) >= 0.65


def test_call_type_suggestions_are_accurate_and_calibrated(spark, tables):
    suggestions = JOBS["call_type_suggestions"](spark, tables).toPandas()
    assert (suggestions.groupby("eid").suggested_type.nunique() == 1).all()
    labeled = suggestions.dropna(subset="tycod")
    accuracy = (labeled.suggested_type == labeled.tycod).mean()
    assert accuracy >= 0.5
    assert labeled.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_duration_estimates_outperform_median_baseline(spark, tables):
    estimates = JOBS["call_duration_estimates"](spark, tables).toPandas()
    assert estimates.predicted_seconds.between(0, 1e9).all()
    calls = run_reference_sql("latest_calls", tables).to_pandas()
    durations = (calls.closed_at - calls.called_at).dt.total_seconds()
    train_durations = durations[calls.called_at < CALLS_TRAINING_CUTOFF]
    matured_calls = estimates[estimates.called_at < at("06:00")].dropna(
        subset="actual_seconds"
    )
    mae = (matured_calls.actual_seconds - matured_calls.predicted_seconds).abs().mean()
    assert (
        mae
        <= 0.9
        * (
            matured_calls.actual_seconds
            - train_durations[train_durations >= 0].median()
        )
        .abs()
        .mean()
    )


def test_features_exclude_flags_blocked_lines_and_late_arriving_rows(spark):
    row = {
        "eid": 1,
        "num_1": "N1",
        "ag_id": "POL",
        "ad_ts": compact("11:00"),
        "tycod": "NOISE",
        "comm_key": 0,
        "comm": "music",
        "unid": "U1",
        "unit_status": "DP",
        "arrived_at": at("11:00"),
    }
    updated_row = row | {
        "tycod": "ROBBERY",
        "comm": "knife",
        "unid": "U2",
        "arrived_at": at("11:02"),
    }

    def extract_terms(*rows):
        source_dfs = (
            table(spark, name, rows)
            for name in ("agency_events", "comment_lines", "unit_history")
        )
        return set(
            build_point_in_time_features(*source_dfs, timedelta(minutes=2), DEFAULTS)
            .first()
            .terms
        )

    baseline_terms = extract_terms(row)
    ignored_row = row | {"open_and_curent": "T", "comm": "*** armed"}
    assert (
        extract_terms(
            row, ignored_row, updated_row | {"arrived_at": at("11:02:00.000001")}
        )
        == baseline_terms
    )
    assert len(extract_terms(row, updated_row) - baseline_terms) == 3


def test_features_distinguish_large_unit_counts(spark):
    def make_call_rows(unit_count):
        row = {
            "eid": unit_count,
            "num_1": "N1",
            "ad_ts": compact("11:00"),
            "arrived_at": at("11:00"),
        }
        return [
            row | {"unit_status": "DP", "unid": f"U{unit}"}
            for unit in range(unit_count)
        ]

    table_names = ("agency_events", "comment_lines", "unit_history")
    source_dfs = (
        table(spark, name, make_call_rows(9) + make_call_rows(90))
        for name in table_names
    )
    small_call, large_call = (
        build_point_in_time_features(*source_dfs, timedelta(minutes=2), DEFAULTS)
        .sort("eid")
        .collect()
    )
    assert set(small_call.terms) < set(large_call.terms)


def test_classifier_learns_rarest_of_over_a_thousand_labels(spark, monkeypatch):
    monkeypatch.setattr(learning, "FEATURES", 16)
    rows = [(["usual"], f"type {number}") for number in range(1001)] * 2 + [
        (["odd"], "rare")
    ]
    train_df = create_small_table(spark, rows, "terms array<string>, label string")
    predictions_df = learning.fit_predict_label(
        train_df, train_df.where("label = 'rare'"), caution=0.01
    )
    assert predictions_df.first().likeliest == "rare"


def test_suggested_rules_match_internal_lines_and_report_exact_counts(spark, tmp_path):
    # The gate codes and the name are made up for the test.
    internal_texts = [
        f"{phrase} is {1000 + n}"
        for n in range(4)
        for phrase in ("gate code", "GATE CODE")
    ]
    internal_texts += ["informant Zed", "the informant left", "ask informant"]
    public_texts = ["the gate is open", "code is unknown", "she left", "ask Zed"] * 2
    verdicts = [
        {"comm": text, "is_internal": int(text in internal_texts)}
        for text in internal_texts + public_texts
    ]
    verdicts += [{"comm": "*** already blocked", "is_internal": 1}] * 9
    historical_texts = [
        "Gate Code is 7",
        "gate coder",
        "informants",
        "an informant, gate code is 1",
        "--- informant",
    ]
    lines = [{"eid": 1, "comm_key": 0, "comm": text} for text in historical_texts]
    source_dir = write_tables(
        tmp_path, {"reviewed_lines": verdicts, "comment_lines": lines}
    )

    rules = JOBS["suggest_deny_rules"](spark, source_dir).toArrow()
    compared_columns = (
        "rank_no",
        "pattern",
        "judged_internal",
        "judged_public",
        "lines_matched",
    )
    assert set(to_multiset(rules, *compared_columns)) == {
        (1, r"(?i)\bgate code is\b", 8, 0, 2),
        (2, r"(?i)\binformant\b", 3, 0, 1),
    }
    patterns = rules["pattern"].to_pylist()
    assert all(
        any(re.search(pattern, text) for pattern in patterns) for text in internal_texts
    )
