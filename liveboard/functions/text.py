"""String column expressions. Lengths and positions are measured in Unicode code points."""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from liveboard.settings import DenyRule


def truncate_text(text: Column | str, length: int) -> Column:
    """Truncate a string to at most ``length`` code points."""
    return F.substring(text, 1, length)


def join_texts(texts: Column | str, separator: str) -> Column:
    """Concatenate an array of strings in order with ``separator``, skipping nulls."""
    return F.array_join(texts, separator)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(text: Column | str) -> Column:
    """Trim and uppercase a name, returning null if it is blank."""
    return F.when(F.trim(text) != "", F.upper(F.trim(text)))


def matches_rule(text: Column, rule: DenyRule) -> Column:
    matches_pattern = text.rlike(rule.pattern)
    return (
        text.contains(rule.literal) & matches_pattern
        if rule.literal
        else matches_pattern
    )


def matches_any_rule(text: Column, rules: Iterable[DenyRule]) -> Column:
    return reduce(or_, (matches_rule(text, rule) for rule in rules), F.lit(False))


def first_matching_rule(
    text: Column, rules: Iterable[DenyRule], default: str
) -> Column:
    matched_ids = (F.when(matches_rule(text, rule), rule.rule_id) for rule in rules)
    return F.coalesce(*matched_ids, F.lit(default))


def matching_rules(text: Column, rules: Iterable[DenyRule]) -> Column:
    """Return an array with the IDs of all rules that match the text."""
    matched_ids = [F.when(matches_rule(text, rule), rule.rule_id) for rule in rules]
    return F.array_compact(F.array(*matched_ids).cast("array<string>"))


def match_start(text: Column, rule: DenyRule) -> Column:
    """Return the 1-based position of a rule's first match.

    Avoids ``regexp_instr``, which counts an emoji as two characters.
    """
    return F.length(F.split(text, rule.pattern, 2)[0]) + 1
