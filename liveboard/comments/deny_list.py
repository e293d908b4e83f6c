"""Analyses for tuning the deny list: rule hits, leaks and the impact of rule changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.comments.digests import build_digests
from liveboard.comments.lines import allowed_lines, candidate_lines
from liveboard.functions.text import (
    ascii_lower,
    join_texts,
    first_matching_rule,
    match_start,
    matches_any_rule,
    matches_rule,
    matching_rules,
)
from liveboard.operators.aggregates import collect_sorted_list, top_n_per_group
from liveboard.operators.filters import empty_to_null, filter_complete
from liveboard.operators.joins import anti_join, semi_join, lookup_join
from liveboard.schemas import CALL_KEY
from liveboard.settings import DEFAULTS, DenyRule, Settings
from liveboard.sources.scratch import materialize
from liveboard.sources.tables import create_small_table

# Identifies a single dispatcher entry, which may span multiple lines.
_ENTRY_KEY = ["eid", "cdts", "lin_grp"]


def count_rule_hits(lines_df: DataFrame, rules: Sequence[DenyRule]) -> DataFrame:
    """Count each rule's matched lines, exclusively matched lines and distinct matched events."""
    blocked_df = candidate_lines(lines_df).filter(
        matches_any_rule(F.col("comm"), rules)
    )
    hits_df = blocked_df.select(
        "eid", matching_rules(F.col("comm"), rules).alias("rules")
    ).select(
        "eid",
        F.explode("rules").alias("rule_id"),
        (F.size("rules") == 1).alias("alone"),
    )
    counts_df = hits_df.groupBy("rule_id").agg(
        F.count("*").alias("lines_matched"),
        F.count_if("alone").alias("lines_only"),
        F.count_distinct("eid").alias("events_matched"),
    )
    rule_ids_df = create_small_table(
        lines_df.sparkSession, [[rule.rule_id] for rule in rules], "rule_id string"
    )
    return rule_ids_df.join(counts_df, "rule_id", "left").fillna(0)


def compute_rule_change_impact(
    lines_df: DataFrame,
    proposed_rules: Sequence[DenyRule],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return events with lines reclassified by ``proposed_rules``, and whether their digest changes.

    Only added or removed rules can change the outcome, so lines are prefiltered on those. Digests
    are then built under both rule sets for the affected events only.
    """
    text = F.col("comm")
    candidates_df = empty_to_null(candidate_lines(filter_complete(lines_df, ["eid"])))
    allowed_flags = {
        "now": ~matches_any_rule(text, settings.deny_rules),
        "proposed": ~matches_any_rule(text, proposed_rules),
    }
    common_rules = set(settings.deny_rules) & set(proposed_rules)
    changed_rules = [
        rule
        for rule in (*settings.deny_rules, *proposed_rules)
        if rule not in common_rules
    ]
    affected_events_df = materialize(
        candidates_df.filter(matches_any_rule(text, changed_rules))
        .withColumns(allowed_flags)
        .filter("now != proposed")
        .groupBy("eid")
        .agg(
            F.count_if("proposed").alias("lines_released"),
            F.count_if("now").alias("lines_withheld"),
        )
    )
    allowed_by_rule_set_df = (
        semi_join(candidates_df, affected_events_df, ["eid"])
        .withColumns(allowed_flags)
        .withColumn("is_proposal", F.explode(F.lit([False, True])))
        .filter("IF(is_proposal, proposed, now)")
    )
    digest_changes_df = (
        build_digests(allowed_by_rule_set_df, ["eid", "is_proposal"], settings)
        .groupBy("eid")
        .agg(
            F.expr("count(*) = 1 OR min(comments) != max(comments)").alias(
                "digest_changes"
            )
        )
    )
    return affected_events_df.join(digest_changes_df, "eid")


def find_partially_blocked_entries(
    lines_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return entries that have both blocked and allowed lines, with the allowed text.

    Blocked lines are counted first, so text is only collected for entries in the result.
    """
    entry_lines_df = candidate_lines(filter_complete(lines_df, _ENTRY_KEY))
    is_blocked = matches_any_rule(F.col("comm"), settings.deny_rules)
    blocked_counts_df = (
        entry_lines_df.filter(is_blocked)
        .groupBy(_ENTRY_KEY)
        .agg(F.count("*").alias("blocked_lines"))
    )
    texts = collect_sorted_list("comm", F.col("lin_ord").isNull(), "lin_ord")
    return (
        lookup_join(
            entry_lines_df.filter(~is_blocked), blocked_counts_df, _ENTRY_KEY, "inner"
        )
        .groupBy(*_ENTRY_KEY, "blocked_lines")
        .agg(
            F.count("*").alias("allowed_lines"),
            join_texts(texts, settings.separator).alias("allowed_text"),
        )
    )


def filter_fully_allowed_entries(
    lines_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the allowed lines, excluding those whose entry contains a blocked line."""
    is_blocked = matches_any_rule(F.col("comm"), settings.deny_rules)
    blocked_df = candidate_lines(filter_complete(lines_df, _ENTRY_KEY)).filter(
        is_blocked
    )
    return anti_join(allowed_lines(lines_df, settings), blocked_df, _ENTRY_KEY)


def find_leaks(board_df: DataFrame, rules: Sequence[DenyRule]) -> DataFrame:
    """Return one row per board row and deny rule matching its comments, with the first match."""
    text = F.col("comments")

    def build_finding(rule: DenyRule) -> Column:
        first_match = F.struct(
            F.lit(rule.rule_id),
            match_start(text, rule),
            F.regexp_extract(text, rule.pattern, 0),
        )
        return F.when(matches_rule(text, rule), first_match)

    findings = F.array(*map(build_finding, rules)).cast(
        "array<struct<rule_id: string, match_start: int, matched_text: string>>"
    )
    return (
        empty_to_null(board_df)
        .select(*CALL_KEY, F.inline(findings))
        .filter("rule_id IS NOT NULL")
    )


def find_frequent_templates(
    lines_df: DataFrame, min_share: float, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return templates (ignoring numbers and case) covering at least ``min_share`` of allowed lines.

    Counts are exact: partial aggregation combines frequent templates before the shuffle, so a
    sketch would save little.
    """
    template = F.trim(ascii_lower(F.regexp_replace("comm", "[0-9]+", "#")))
    grouped = allowed_lines(lines_df, settings).groupBy(template.alias("line_form"))
    counts_df = grouped.agg(F.count("*").alias("approx_lines"))
    total_lines = counts_df.select(F.sum("approx_lines")).scalar()
    return counts_df.filter(F.col("approx_lines") / total_lines >= min_share)


def sample_by_rule(
    lines_df: DataFrame, rules: Sequence[DenyRule], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` distinct texts per first matching rule and from the allowed texts.

    Texts are ordered by a seeded hash, so the sample is independent of row order and duplicates.
    """
    texts_df = candidate_lines(lines_df).select("comm").distinct()
    strata_df = texts_df.withColumn(
        "stratum", first_matching_rule(F.col("comm"), rules, "allowed")
    )
    stratum_sizes_df = strata_df.groupBy("stratum").agg(
        F.count("*").alias("stratum_texts")
    )
    hash_order = [F.xxhash64(F.lit(seed), "comm"), "comm"]
    sample_df = top_n_per_group(
        strata_df, ["stratum"], hash_order, sample_size, "draw_no"
    )
    return sample_df.join(stratum_sizes_df, "stratum").select(
        "stratum", "draw_no", "comm", "stratum_texts"
    )
