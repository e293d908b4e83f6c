import random

import pytest
from pyspark.sql import functions as F

from liveboard.llm.queries import URL_RULES
from liveboard.llm.urls import UrlModel, UrlRule, fit_url_model, classify_urls
from liveboard.sources.tables import create_small_table
from tests.llm.corpus import PYTHON_NODES, with_clashing_columns
from tests.support import to_multiset, get_executed_plan

BLOCK_ALL_MODEL = UrlModel([0.0], 1.0, (3,))


def make_labelled_df(spark, rows):
    return create_small_table(spark, rows, "url string, blocked boolean")


def make_synthetic_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs. One third are blocked and have a spam keyword in the host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        parts = ["".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(2)]
        if blocked := i % 3 == 0:
            parts[i % 2] += rng.choice(["casino", "-pills", "jackpot"])
        rows.append((f"https://{parts[0]}.example.net/{parts[1]}?page={i}", blocked))
    return rows


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/en/2?x=/es/": ("a.example.org", "/en/2", "org/", "allow"),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://a.b.example.org/es/": (
            "a.b.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?u=http://a.com/fr/": ("example.org", "", None, "block"),
        "http://example.org:80/": ("example.org:80", "/", None, "block"),
        "://com/fr/a\nb": ("com", "/fr/a\nb", "com/fr/", "allow"),
        "x://É.com/de/": ("É.com", "/de/", "com/de/", "block"),
        "x://a.net/" + "é" * 50_000: ("a.net", "/" + "é" * 50_000, None, "block"),
        "example.org/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    urls_df = with_clashing_columns(
        create_small_table(spark, zip([*cases, *cases]), "url string")
    )
    classified_df = classify_urls(
        urls_df.withColumn("host", F.lit(1)), URL_RULES, BLOCK_ALL_MODEL
    )
    actual = to_multiset(classified_df, "url", "host", "path", "rule", "verdict")
    assert actual == {(url, *expected): 2 for url, expected in cases.items()}


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "a.org", "/")]
    classified_df = classify_urls(
        make_labelled_df(spark, [("x://a.org/ab", None)]),
        rules,
        BLOCK_ALL_MODEL,
        threshold=1,
    )
    assert classified_df.first().verdict == "block"


def test_rule_host_matching_is_case_insensitive(spark):
    urls_df = make_labelled_df(
        spark, [("x://www.example.org/A", None), ("x://example.org/a", None)]
    )
    classified_df = classify_urls(
        urls_df, [UrlRule("allow", "Example.ORG", "/A")], BLOCK_ALL_MODEL
    )
    assert to_multiset(classified_df, "rule", "verdict") == {
        ("Example.ORG/A", "allow"): 1,
        (None, "block"): 1,
    }


def test_model_classifies_unseen_urls_without_python_udf_or_shuffle(spark):
    edge_case_rows = [(None, True), ("x://a/", None), ("", False)]
    model = fit_url_model(
        make_labelled_df(spark, make_synthetic_urls(1, 400) + edge_case_rows),
        max_examples=300,
    )
    classified_df = classify_urls(
        make_labelled_df(spark, make_synthetic_urls(2, 300)).coalesce(2), [], model
    )
    confusion_matrix = to_multiset(classified_df, "blocked", "verdict")
    assert (
        confusion_matrix[True, "block"] + confusion_matrix[False, "allow"] >= 0.98 * 300
    )
    assert not any(
        node in get_executed_plan(classified_df) for node in (*PYTHON_NODES, "Exchange")
    )


def test_fitting_and_scoring_use_the_same_features(spark):
    # At the logistic regression optimum, the mean training score equals the mean label.
    train_df = make_labelled_df(spark, make_synthetic_urls(3, 90))
    classified_df = classify_urls(train_df, [], fit_url_model(train_df, penalty=0.05))
    assert classified_df.agg(F.avg("score")).first()[0] == pytest.approx(
        1 / 3, abs=0.002
    )


def test_handles_empty_tables(spark):
    model = fit_url_model(make_labelled_df(spark, []))
    assert classify_urls(make_labelled_df(spark, []), URL_RULES, model).collect() == []
    classified_df = classify_urls(
        make_labelled_df(spark, [("x://a.net/", None)]), URL_RULES, model
    )
    assert to_multiset(classified_df, "score", "verdict") == {(0.5, "allow"): 1}
