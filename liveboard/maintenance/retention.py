"""Retention for copies of the source tables: purge events whose calls all closed before a cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.functions.times import to_ntz_timestamp
from liveboard.history.calls import get_latest_versions
from liveboard.operators.joins import anti_join, union_all
from liveboard.sources.snapshots import SnapshotStore
from liveboard.sources.tables import Sources


def find_closed_events(events: DataFrame, closed_before: datetime) -> DataFrame:
    """Return the IDs of events whose calls all closed before ``closed_before``."""
    closed_count = F.count_if(F.col("closed_at") < to_ntz_timestamp(closed_before))
    calls_by_event = get_latest_versions(events).groupBy("eid")
    return (
        calls_by_event.agg((closed_count == F.count("*")).alias("finished"))
        .filter("finished")
        .select("eid")
    )


def publish_purged(
    sources: Sources, store: SnapshotStore, closed_before: datetime
) -> DataFrame:
    """Publish the sources with closed events purged, and return deletion counts per table.

    The event list is written first and the four tables are published atomically, so an event is
    removed from all of them or none.
    """
    tables = sources._asdict()
    with store.publishing() as snapshot:
        closed_events = find_closed_events(sources.agency_events, closed_before)
        purged_events = snapshot.write("purged_events", closed_events)
        snapshot.write_all(
            {name: anti_join(df, purged_events, ["eid"]) for name, df in tables.items()}
        )
    return union_all(
        _count_purged_rows(name, df, purged_events) for name, df in tables.items()
    )


def _count_purged_rows(
    table_name: str, df: DataFrame, purged_events: DataFrame
) -> DataFrame:
    event_counts = (
        df.groupBy("eid")
        .count()
        .join(purged_events.withColumn("gone", F.lit(True)), "eid", "left")
    )
    return event_counts.selectExpr(
        f"'{table_name}' AS source_table",
        "coalesce(sum(count) FILTER (WHERE gone), 0) AS rows_deleted",
        "coalesce(sum(count) FILTER (WHERE gone IS NULL), 0) AS rows_kept",
        "count(gone) AS events_deleted",
    )
