"""Match recipients' alert rules against the calls on published boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.functions.text import ascii_lower, normalize_name
from liveboard.operators.filters import empty_to_null, filter_complete
from liveboard.operators.joins import splittable_join
from liveboard.plans import merge
from liveboard.schemas import CALL_KEY
from liveboard.settings import DEFAULTS, Settings

# All-zone rules are replicated to every salt bucket to avoid skew. Each event joins one bucket.
_SALT_BUCKETS = 64


def first_alerts(
    boards: DataFrame, rules: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first matching ``as_of`` and its lowest ``rule_id`` per recipient and call.

    Types are compared ignoring case and padding. Phrases are trimmed and matched as literal
    substrings, ignoring ASCII case. Rules with no recipient or no conditions are ignored. A row
    matches only rules for its own zone or for all zones. Comments are excluded from the output.
    """
    open_calls = merge.evict_closed(empty_to_null(filter_complete(boards, CALL_KEY)))
    calls = merge.evict_expired(open_calls, "as_of", settings).select(
        *CALL_KEY,
        "as_of",
        normalize_name("tycod").alias("type"),
        ascii_lower("comments").alias("said"),
        F.coalesce("unit_count", F.lit(0)).alias("units"),
        F.expr(
            f"explode(array('zone ' || esz, 'all ' || pmod(hash(eid), {_SALT_BUCKETS}))) AS shelf"
        ),
    )
    matches = splittable_join(calls, _index_rules(rules), ["shelf"]).filter(
        "(tycod IS NULL OR tycod = type) AND (min_units IS NULL OR min_units <= units)"
        " AND (phrase IS NULL OR contains(said, phrase))"
    )
    first_match = F.min(F.struct("as_of", "rule_id")).alias("first")
    return (
        matches.groupBy("recipient", *CALL_KEY)
        .agg(first_match)
        .select("recipient", *CALL_KEY, "first.*")
    )


def _index_rules(rules: DataFrame) -> DataFrame:
    salted_keys = f"transform(sequence(0, {_SALT_BUCKETS - 1}), copy -> 'all ' || copy)"
    normalized_cols = {
        "tycod": normalize_name("tycod"),
        "phrase": ascii_lower(F.trim("phrase")),
    }
    return (
        empty_to_null(
            filter_complete(rules, ["recipient"]).withColumns(normalized_cols)
        )
        .dropna("all", subset=["esz", "tycod", "phrase", "min_units"])
        .selectExpr(
            "*",
            f"explode(IF(esz IS NULL, {salted_keys}, array('zone ' || esz))) AS shelf",
        )
    )
