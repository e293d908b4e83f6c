import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from liveboard.llm.quality import (
    _VOTE_SHARPNESS,
    QualityModel,
    drop_low_quality,
    fit_quality,
    quality_score,
    count_terms,
)
from liveboard.llm.queries import quality_scores
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import to_multiset, get_executed_plan


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id long, label int")


def test_term_counts_are_independent_of_other_texts_in_batch():
    texts = [
        (text or "").encode() for text in [*EDGE_CASE_TEXTS, "a b a b", "a b", "b a b"]
    ]
    assert np.array_equal(
        count_terms(texts), np.vstack([count_terms([text]) for text in texts])
    )


def test_blockwise_knn_votes_match_brute_force():
    rng = np.random.default_rng(1)
    examples = rng.normal(size=(50, 4))
    vectors = rng.normal(size=(600, 4))
    example_labels = rng.integers(0, 2, 50)
    scores = QualityModel(None, None, examples, example_labels, neighbours=7).vote(
        vectors
    )
    for score, cosines in zip(scores, vectors @ examples.T, strict=True):
        nearest = np.argsort(cosines)[-7:]
        weights = cosines[nearest] ** _VOTE_SHARPNESS
        assert score == pytest.approx(
            np.average(example_labels[nearest], weights=weights)
        )


def test_vote_includes_all_tied_neighbours():
    model = QualityModel(
        None, None, np.ones((4, 1)), np.array([0, 1, 1, 1]), neighbours=1
    )
    assert model.vote(np.array([[1.0], [-1.0]])).tolist() == [0.75, 0.5]


def test_scores_and_filters_edge_case_rows(spark):
    rng = random.Random(2)
    # Synthetic prose, and low-quality text that repeats a single word.
    prose = [" ".join(random_words(rng, 80)) for _ in range(21)]
    junk = [f"{word} " * 80 for word in random_words(rng, 21)]
    label_rows = [(doc_id, int(doc_id < 20)) for doc_id in range(40)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    train_df = documents(spark, [*prose[1:], *junk[1:], None])
    model = fit_quality(
        train_df, labels(spark, [*label_rows, (40, 1)]), max_examples=30, neighbours=5
    )
    assert len(model.labels) == 30

    scored_df = documents(spark, EDGE_CASE_TEXTS).select(quality_score(spark, model))
    scores = [score for (score,) in scored_df.collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert "Exchange" not in get_executed_plan(scored_df)
    rows = [
        (1, prose[0]),
        (1, prose[0]),
        (None, prose[0]),
        (2, junk[0] * 500),
        (3, None),
    ]
    filtered_df = drop_low_quality(
        with_clashing_columns(documents(spark, rows)), model, 0.3
    )
    assert to_multiset(filtered_df) == {
        (*rows[0], *CLASHING_COLUMNS): 2,
        (*rows[2], *CLASHING_COLUMNS): 1,
    }


def test_handles_empty_tables(spark):
    model = fit_quality(documents(spark, []), labels(spark, []))
    assert (
        documents(spark, ["a b"]).select(quality_score(spark, model)).first()[0] == 0.5
    )
    assert drop_low_quality(documents(spark, []), model, 0.3).collect() == []


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    source_dir = data_dir / "sf0.01"
    true_labels = dict(
        to_multiset(
            pq.read_table(source_dir / "labels.parquet"), "doc_id", "quality"
        ).keys()
    )
    held_out = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(source_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )

    rows = sorted(quality_scores(spark, str(source_dir)).collect())
    assert rows == sorted(quality_scores(spark, str(tmp_path)).collect())
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert len(eval_rows) == len(held_out)
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) >= 0.95
    )
