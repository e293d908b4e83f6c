"""Use supervisor verdicts as labels to find internal comment lines that the deny list misses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.comments.deny_list import count_rule_hits
from liveboard.comments.lines import allowed_lines, candidate_lines
from liveboard.functions.text import matches_any_rule, matching_rules
from liveboard.functions.times import to_ntz_timestamp
from liveboard.models import learning
from liveboard.models.features import words
from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import filter_complete, filter_denylist
from liveboard.operators.joins import lookup_join
from liveboard.settings import DEFAULTS, DenyRule, Settings
from liveboard.sources.tables import create_small_table

_MAX_PHRASE_WORDS = 3
# Minimum support (number of internal verdicts) and precision (share labeled internal) for a phrase.
_LEAST_VERDICTS, _LEAST_SHARE = 3, 0.9


def score_internal_texts(
    verdicts: DataFrame,
    lines: DataFrame,
    training_cutoff: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each distinct text with its ``blocked`` flag and probability of being internal."""
    text = F.col("comm")
    terms = F.concat(
        words(text),
        _extract_phrases(text, 2),
        matching_rules(text, settings.deny_rules),
    )
    train_df = (
        _filter_labeled(verdicts)
        .filter(F.col("reviewed_at") < to_ntz_timestamp(training_cutoff))
        .select(terms.alias("terms"), F.col("is_internal").alias("label"))
    )
    reviewed_texts = filter_complete(verdicts, ["comm"]).select("comm")
    texts = candidate_lines(lines).select("comm").union(reviewed_texts).distinct()
    return learning.fit_predict_probability(
        train_df, texts.withColumn("terms", terms), caution=1
    ).select(
        "comm", matches_any_rule(text, settings.deny_rules).alias("blocked"), "score"
    )


def propose_rules(
    verdicts: DataFrame, lines: DataFrame, max_rules: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose up to ``max_rules`` new patterns for internal lines that pass the deny list.

    Each pattern includes verdict counts for the allowed lines it matches, and the number of
    historical lines and events in which it would newly block text.
    """
    unblocked_verdicts = filter_denylist(
        _filter_labeled(verdicts), "comm", settings.deny_rules
    )
    rules = [
        DenyRule(f"N{rank}", rf"(?i)\b{row.phrase}\b", literal=row.phrase)
        for rank, row in enumerate(
            _select_predictive_phrases(unblocked_verdicts).take(max_rules), start=1
        )
    ]
    # The rule literals are lowercase, so match them against lowercased text.
    lowercase_text = F.lower("comm")
    verdict_counts = (
        unblocked_verdicts.withColumn(
            "rule_id", F.explode(matching_rules(lowercase_text, rules))
        )
        .groupBy("rule_id")
        .agg(
            F.count_if(F.col("is_internal") == 1).alias("judged_internal"),
            F.count_if(F.col("is_internal") == 0).alias("judged_public"),
        )
    )
    hit_counts = count_rule_hits(
        allowed_lines(lines, settings).withColumn("comm", lowercase_text), rules
    )
    rules_df = create_small_table(
        lines.sparkSession,
        [
            (rank, rule.rule_id, rule.pattern)
            for rank, rule in enumerate(rules, start=1)
        ],
        "rank_no int, rule_id string, pattern string",
    )
    return rules_df.join(verdict_counts, "rule_id").join(hit_counts, "rule_id")


def _filter_labeled(verdicts: DataFrame) -> DataFrame:
    return filter_complete(verdicts, ["comm"]).filter("is_internal IN (0, 1)")


def _extract_phrases(text: Column, n: int) -> Column:
    """Extract all n-grams of alphabetic words. The lookahead allows overlapping matches."""
    ngram_pattern = " ".join(["[a-z]+"] * n)
    return F.regexp_extract_all(F.lower(text), F.lit(rf"\b(?=({ngram_pattern})\b)"), 1)


def _select_predictive_phrases(unblocked_verdicts: DataFrame) -> DataFrame:
    """Return phrases that predict internal lines, ranked by votes and without near-duplicates.

    Each internal text votes for its high-precision phrase that covers the most verdicts, so only
    one phrase is proposed when several match the same lines.
    """
    text_counts = unblocked_verdicts.groupBy("comm").agg(
        F.sum("is_internal").alias("internal"), F.count("*").alias("verdicts")
    )
    ngrams = (
        _extract_phrases(F.col("comm"), n) for n in range(1, _MAX_PHRASE_WORDS + 1)
    )
    occurrences = text_counts.withColumn(
        "phrase", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    precise_phrases = (
        occurrences.groupBy("phrase")
        .agg(F.sum("internal").alias("covered"), F.sum("verdicts").alias("judged"))
        .withColumns(
            {"share": F.col("covered") / F.col("judged"), "length": F.length("phrase")}
        )
        .filter(F.col("share") >= _LEAST_SHARE)
    )
    candidates = lookup_join(
        occurrences.filter("internal > 0"), precise_phrases, ["phrase"], "inner"
    )
    return (
        max_row_per_group(
            candidates, ["comm"], ["covered", "share", "length", "phrase"]
        )
        .groupBy("phrase")
        .agg(F.sum("internal").alias("votes"))
        .filter(F.col("votes") >= _LEAST_VERDICTS)
        .orderBy(F.desc("votes"), "phrase")
    )
