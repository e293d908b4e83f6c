"""Snapshots of the four source tables, updated incrementally from the change feed.

Stored rows have two lineage columns in addition to the declared schema: ``seq`` identifies the
originating feed record, if any, and ``cleared`` marks versions whose current flag was cleared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liveboard.history.feed import (
    RECENCY_COLUMNS,
    route_feed_records,
    consume_new_records,
)
from liveboard.operators.filters import filter_complete
from liveboard.operators.joins import lookup_join, union_all
from liveboard.schemas import CALL_KEY, CHANGE_FEED, CURRENT, SOURCES, SUPERSEDED
from liveboard.sources.scratch import Materializer, keeping
from liveboard.sources.snapshots import Snapshot, SnapshotStore
from liveboard.sources.tables import Sources, read_sources

# Maps each versioned source table to its business key and current-version flag column.
_VERSIONED_TABLES = {
    "agency_events": (CALL_KEY, "open_and_curent"),
    "locations": (("eid",), "curent"),
}
_LINEAGE_SCHEMA = StructType().add("seq", "long").add("cleared", "boolean")


def apply_feed(store: SnapshotStore, extract_dir: str, feed_df: DataFrame) -> Snapshot:
    """Append new feed records to the stored source tables and publish a new snapshot.

    The first run starts from the extract. All four tables are published together, and records that
    cannot be routed to a source are quarantined in ``set_aside``.
    """
    spark = feed_df.sparkSession
    previous = store.get()
    base_sources = (
        _read_snapshot_sources(previous)
        if previous
        else read_sources(spark, extract_dir)
    )
    with keeping(spark) as materialize, store.publishing() as snapshot:
        new_records, rejected_df = route_feed_records(
            consume_new_records(feed_df, previous, snapshot, materialize)
        )
        tables = {
            name: union_all([base_df, new_df.drop("kind")])
            for name, base_df, new_df in zip(
                SOURCES, base_sources, new_records, strict=True
            )
        }
        for name, (key_cols, flag_col) in _VERSIONED_TABLES.items():
            tables[name] = _clear_superseded_flags(
                tables[name], key_cols, flag_col, materialize
            )
        if previous:
            rejected_df = rejected_df.unionByName(
                previous.read("set_aside", CHANGE_FEED)
            )
        snapshot.write_all({**tables, "set_aside": rejected_df})
    return snapshot


def summarize_feed_changes(snapshot: Snapshot) -> DataFrame:
    """Summarize row counts, feed changes and current versions per table and event."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        agg_exprs = ["count(*) AS row_count", "count(seq) AS rows_added"]
        if name in _VERSIONED_TABLES:
            is_current = f"{_VERSIONED_TABLES[name][1]} = '{CURRENT}'"
            agg_exprs += [
                "count_if(cleared) AS flags_cleared",
                f"count_if({is_current}) AS current_rows",
                f"max(IF({is_current}, arrived_at, NULL)) AS current_arrived_at",
            ]
        return df.groupBy(F.lit(name).alias("source_table"), "eid").agg(
            *map(F.expr, agg_exprs)
        )

    return union_all(map(summarize_table, SOURCES, _read_snapshot_sources(snapshot)))


def _read_snapshot_sources(snapshot: Snapshot) -> Sources:
    schemas = {
        name: StructType([*schema, *_LINEAGE_SCHEMA])
        for name, schema in SOURCES.items()
    }
    return Sources(
        **{name: snapshot.read(name, schema) for name, schema in schemas.items()}
    )


def _clear_superseded_flags(
    df: DataFrame, key_cols: Sequence[str], flag_col: str, materialize: Materializer
) -> DataFrame:
    """For each key with feed records, clear the current flag on all but the latest feed record."""
    feed_rows_df = filter_complete(df, ["seq", *key_cols])
    latest_df = materialize(
        feed_rows_df.groupBy(*key_cols).agg(
            F.max_by("seq", F.struct(*RECENCY_COLUMNS)).alias("newest")
        )
    )
    is_superseded = F.expr(
        f"newest IS NOT NULL AND NOT seq <=> newest AND {flag_col} <=> '{CURRENT}'"
    )
    was_cleared = (
        F.col("cleared").eqNullSafe(True) if "cleared" in df.columns else F.lit(False)
    )
    updates = {
        flag_col: F.when(is_superseded, SUPERSEDED).otherwise(F.col(flag_col)),
        "cleared": was_cleared | is_superseded,
    }
    return lookup_join(df, latest_df, key_cols).withColumns(updates).drop("newest")
