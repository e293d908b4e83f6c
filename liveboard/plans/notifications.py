"""Alert rule evaluation: which calls on the board trigger a notification, and why."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.functions.text import normalize_name
from liveboard.functions.times import parse_compact, seconds_between, time_cutoff
from liveboard.maintenance.repair import get_latest_rows
from liveboard.operators.filters import empty_to_null
from liveboard.operators.joins import anti_join, semi_join, lookup_join
from liveboard.plans import merge
from liveboard.plans.boards import BoardStore
from liveboard.schemas import CALL_KEY, STREET_ADDRESS
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.snapshots import SnapshotStore

_ANNOUNCED_SCHEMA = "eid bigint, num_1 string, ad_ts string, reason string"


def calls_to_notify(boards: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per ``as_of`` and open, unexpired call that matches an alert rule.

    ``reasons`` lists the matched rules. ``priority`` is 1 for three or more, 2 for two, else 3.
    Comments are excluded from the output because an imported board may hold dispatcher-only text.
    """
    call_key = ["as_of", *CALL_KEY]
    event_key = ["eid", "as_of"]
    unexpired = merge.evict_expired(empty_to_null(boards), "as_of", settings)
    calls = anti_join(
        get_latest_rows(unexpired, call_key),
        unexpired.filter(merge.is_closed()),
        call_key,
    )
    agency_counts = calls.groupBy(event_key).agg(
        F.count_distinct(normalize_name("ag_id")).alias("agencies")
    )
    return (
        lookup_join(calls, agency_counts, event_key)
        .withColumn("met", _matched_rules(settings))
        .filter("size(met) > 0")
        .select(
            *call_key,
            "ag_id",
            "tycod",
            F.concat_ws(" ", *STREET_ADDRESS).alias("address"),
            "unit_count",
            "agencies",
            F.greatest(4 - F.size("met"), F.lit(1)).alias("priority"),
            F.array_join("met", ",").alias("reasons"),
        )
    )


def publish_notifications(
    store: SnapshotStore,
    calls: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish one board's evaluation and return the calls with a reason not previously notified.

    A call stays on the board for dozens of cycles, during which its unit count may fluctuate and
    it may temporarily disappear. To avoid duplicates, notified reasons are kept until it expires.
    """
    label = BoardStore.label(as_of)
    previous = store.latest(before=label)
    notified = store.read_all(
        "announced", _ANNOUNCED_SCHEMA, [previous.label] if previous else []
    )
    with store.publishing(label) as snapshot:
        evaluated = snapshot.write("evaluated", calls)
        matches = evaluated.select(
            *CALL_KEY, F.explode(F.split("reasons", ",")).alias("reason")
        )
        new_matches = anti_join(matches, notified, notified.columns)
        tables = {
            "announced": merge.evict_expired(notified, as_of, settings).unionByName(
                new_matches
            ),
            "notifications": semi_join(evaluated, new_matches, CALL_KEY),
        }
        return snapshot.write_all(tables)["notifications"]


def first_notifications(calls: DataFrame) -> DataFrame:
    """Return the first match time and its latency per call and rule, across evaluated boards."""
    matches = calls.withColumn("reason", F.explode(F.split("reasons", ",")))
    return (
        matches.groupBy(*CALL_KEY, "reason")
        .agg(F.min("as_of").alias("notified_at"))
        .withColumn(
            "seconds_after_call", seconds_between(parse_compact("ad_ts"), "notified_at")
        )
    )


def _matched_rules(settings: Settings) -> Column:
    rules = settings.alerts
    is_urgent = normalize_name("tycod").isin(*rules.urgent_types)
    is_overdue = parse_compact("ad_ts") <= time_cutoff("as_of", settings.call_lookback)
    phrases = F.lit([phrase.lower() for phrase in rules.urgent_phrases]).cast(
        "array<string>"
    )
    conditions = {
        "urgent_type": is_urgent,
        "no_unit_yet": is_urgent
        & is_overdue
        & (F.coalesce("unit_count", F.lit(0)) == 0),
        "many_units": F.col("unit_count") >= rules.many_units,
        "many_agencies": F.col("agencies") >= rules.many_agencies,
        "urgent_wording": F.exists(phrases, F.lower("comments").contains),
    }
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
