"""The change feed: rows written to the sources since the extract, with at-least-once delivery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.functions.times import period_index
from liveboard.history.calls import (
    CALL_COLUMNS,
    filter_keyed_versions,
    get_latest_versions,
)
from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import empty_to_null, filter_code
from liveboard.operators.joins import anti_join
from liveboard.operators.mutations import NULL_KEY, any_null, delete_where, upsert
from liveboard.schemas import AGENCY_EVENTS, CALL_KEY, FEED_KINDS, SOURCES
from liveboard.sources.ranged import RangedTable
from liveboard.sources.scratch import Materializer
from liveboard.sources.snapshots import Snapshot, SnapshotStore
from liveboard.sources.tables import Sources

# Among records with the same key, the one with the greatest values in these columns wins.
RECENCY_COLUMNS = ("arrived_at", "seq")
_SEEN_RECORDS_TABLE = RangedTable(
    "seen_records", "seq bigint, second bigint", key="second"
)


def select_records_by_kind(feed_df: DataFrame, kind: str) -> DataFrame:
    """Return the records of one kind, dropping the columns used only by other kinds."""
    return filter_code(feed_df, "kind", kind).select(
        "seq", "kind", *SOURCES[FEED_KINDS[kind]].names
    )


def route_feed_records(feed_df: DataFrame) -> tuple[Sources, DataFrame]:
    """Split the feed into records per source table and rejected records.

    Records with an unknown kind or a null event ID are rejected and keep all of their columns.
    """
    is_valid = F.col("eid").isNotNull() & F.col("kind").isin(*FEED_KINDS)
    records_by_table = {
        table: select_records_by_kind(feed_df.filter(is_valid), kind)
        for kind, table in FEED_KINDS.items()
    }
    return Sources(**records_by_table), delete_where(feed_df, is_valid)


def consume_new_records(
    records_df: DataFrame,
    previous: Snapshot | None,
    snapshot: Snapshot,
    materialize: Materializer,
) -> DataFrame:
    """Return the distinct records not seen in ``previous``, and mark them as seen in ``snapshot``.

    Duplicates share an arrival time, so only the deduplication state near those times is read.
    """
    bucketed_df = records_df.withColumn(
        "second", period_index("arrived_at", timedelta(seconds=1))
    )
    seen_state = _SEEN_RECORDS_TABLE.part_near(bucketed_df, previous)
    new_df = materialize(anti_join(bucketed_df, seen_state.rows, ["seq"]).distinct())
    seen_state.replace(
        seen_state.rows.unionByName(new_df.select("seq", "second")), snapshot
    )
    return new_df.drop("second")


@dataclass(frozen=True)
class CallTable:
    """A persisted table with one row per call, updated incrementally from the change feed."""

    store: SnapshotStore

    def exists(self) -> bool:
        return self.store.get() is not None

    def create(self, events_df: DataFrame) -> None:
        self.store.publish(
            {"calls": get_latest_versions(events_df).select(*CALL_COLUMNS)}
        )

    def read(self) -> DataFrame:
        return self.store.get().read("calls", AGENCY_EVENTS).select(*CALL_COLUMNS)

    def apply(self, feed_df: DataFrame) -> DataFrame:
        """Upsert each call's latest record and return all calls with their ``change_type``.

        Records with an incomplete key are quarantined in the ``set_aside`` table.
        """
        records_df = select_records_by_kind(feed_df, "agency")
        latest_df = max_row_per_group(
            filter_keyed_versions(records_df), CALL_KEY, RECENCY_COLUMNS
        ).select(*CALL_COLUMNS)
        null_key_df = empty_to_null(records_df).filter(any_null(CALL_KEY)).distinct()
        tables = {
            "calls": upsert(
                self.read(), latest_df, CALL_KEY, "change_type", check_keys=False
            ),
            "set_aside": null_key_df.withColumn("reason", F.lit(NULL_KEY)),
        }
        return self.store.publish(tables)["calls"]
