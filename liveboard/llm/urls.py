"""Rule-based URL classification, falling back to logistic regression on character n-grams.

Parsing, hashing, scoring and rule matching are all Spark SQL expressions in one projection, so
classification needs neither a shuffle nor a Python UDF.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    Path matching is case-sensitive; host matching ignores ASCII case.
    """

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model for whether a URL should be blocked.

    The log odds are ``bias`` plus the weights of the URL's hashed n-grams. The host and path sums
    are each normalized by the square root of their n-gram count.
    """

    weights: Sequence[float]
    bias: float
    gram_lengths: Sequence[int]


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lowercase_host(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path: from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def _hash_ngrams(col_name: str, gram_lengths: Sequence[int], n_buckets: int) -> Column:
    """Return the hash bucket of every n-gram in a column, after adding start and end markers."""
    padded = F.concat(F.lit("^"), col_name, F.lit("$"))
    # A lookahead finds overlapping n-grams in one pass; each substring call would rescan the text.
    ngrams = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))")) for n in gram_lengths
    )
    return F.transform(
        F.concat(*ngrams),
        lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), n_buckets),
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 5000,
    n_buckets: int = 1 << 14,
    gram_lengths: Sequence[int] = (3, 4, 5),
    penalty: float = 1e-4,
    n_steps: int = 200,
) -> UrlModel:
    """Train a model on a DataFrame with ``url`` and the boolean label ``blocked``.

    At most ``max_examples`` distinct rows are sampled by hash. Spark computes their features, and
    the ``n_buckets`` weights are fitted to that bounded sample on the driver with an L2
    ``penalty``. Rows with a null are ignored. With no examples, the model scores every URL 0.5.
    """
    sample = (
        labelled_df.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "blocked")
        .limit(max_examples)
        .select("blocked", url_host("url").alias("host"), url_path("url").alias("path"))
        .select(
            "blocked",
            *(_hash_ngrams(part, gram_lengths, n_buckets) for part in ("host", "path")),
        )
        .collect()
    )
    if not sample:
        return UrlModel([0.0] * n_buckets, 0.0, gram_lengths)
    parts = [
        np.array(part, np.intp)
        for _, *host_and_path in sample
        for part in host_and_path
    ]
    sizes = np.array([len(part) for part in parts])
    example_ids = np.repeat(np.arange(len(parts)) // 2, sizes)
    values = np.repeat(np.maximum(sizes, 1) ** -0.5, sizes)
    feature_ids = np.concatenate(parts)
    labels = np.array([row.blocked for row in sample], float)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = params[-1] + np.bincount(
            example_ids, params[feature_ids] * values, len(sample)
        )
        errors = ((1 + np.tanh(logits / 2)) / 2 - labels) / len(sample)
        weight_grad = (
            np.bincount(feature_ids, errors[example_ids] * values, n_buckets)
            + penalty * params[:-1]
        )
        return np.append(weight_grad, errors.sum())

    # Nesterov's accelerated gradient descent. The last coefficient is the bias.
    coefs = lookahead = np.zeros(n_buckets + 1)
    for step in range(n_steps):
        prev_coefs = coefs
        coefs = lookahead - compute_gradient(lookahead)
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    return UrlModel(coefs[:-1].round(4).tolist(), float(coefs[-1]), gram_lengths)


def _predict_block_probability(model: UrlModel) -> Column:
    # Spark constant-folds this into one array. A literal per weight would cost a JVM call each.
    weights_csv = ",".join(f"{weight:g}" for weight in model.weights)
    weights = F.split(F.lit(weights_csv), ",").cast("array<double>")
    parts = [
        _hash_ngrams(part, model.gram_lengths, len(model.weights))
        for part in ("host", "path")
    ]

    def score_part(buckets: Column, bucket_weights: Column) -> Column:
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + F.get(bucket_weights, bucket)
        )
        return total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

    part_scores = F.zip_with(
        F.array(*parts), F.array_repeat(weights, len(parts)), score_part
    )
    return 1 / (
        1 + F.exp(-F.aggregate(part_scores, F.lit(model.bias), lambda acc, x: acc + x))
    )


def _find_longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    dotted_host = F.concat(F.lit("."), "host")
    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )

    def match_rule(rule: UrlRule) -> Column:
        host_suffix = _lowercase_host(F.lit(f".{rule.host}"))
        is_match = dotted_host.endswith(host_suffix) & F.col("path").startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        return F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))

    no_match = F.lit(None).cast("struct<name: string, verdict: string>")
    return F.coalesce(*map(match_rule, ranked), no_match)


def classify_urls(
    df: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every ``url``.

    ``score`` is the predicted probability that the URL should be blocked. ``verdict`` comes from
    the longest matching ``rule``. If none matches, it is "block" when the score exceeds
    ``threshold`` and "allow" otherwise. A null URL, or one without ``://``, is classified with an
    empty host and path.
    """
    rule = _find_longest_matching_rule(rules)
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return (
        df.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn("score", _predict_block_probability(model))
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": F.coalesce(rule["verdict"], model_verdict),
            }
        )
    )
