"""The call archive: one board-style row per historical call, partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.comments.digests import build_event_digests, build_long_event_predicate
from liveboard.history.addresses import current_addresses, get_latest_addresses
from liveboard.history.calls import get_latest_versions
from liveboard.history.units import arrivals, count_arrived_units
from liveboard.operators.joins import lookup_join
from liveboard.schemas import CALL_KEY, STREET_ADDRESS, UNIT_CALL_KEY
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.files import SharedPath
from liveboard.sources.snapshots import SnapshotStore
from liveboard.sources.tables import Sources

UNDATED = "undated"


def summarize_calls(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """Return every call with its type, address, digest and arrived unit count, where available."""
    calls_df = get_latest_versions(sources.agency_events)
    calls_df = lookup_join(
        calls_df, count_arrived_units(arrivals(sources.unit_history)), UNIT_CALL_KEY
    )
    lines_df = sources.comment_lines
    digests_df = build_event_digests(
        lines_df, settings, is_hot=build_long_event_predicate(lines_df, settings)
    )
    # Both sides are already partitioned by event after aggregation, so this join needs no shuffle.
    event_details_df = get_latest_addresses(current_addresses(sources.locations)).join(
        digests_df, "eid", "full"
    )
    return lookup_join(calls_df, event_details_df, ["eid"]).select(
        *CALL_KEY,
        *("ag_id", "tycod", "called_at", "closed_at"),
        *STREET_ADDRESS,
        *("comments", "unit_count"),
    )


def open_archive_store(archive_dir: SharedPath) -> SnapshotStore:
    return SnapshotStore(archive_dir, key="call_date")


def archive_by_date(summaries_df: DataFrame, archive_dir: SharedPath) -> DataFrame:
    """Overwrite only the date partitions present in ``summaries_df`` and read them back."""
    store = open_archive_store(archive_dir)
    call_date = F.coalesce(
        F.col("called_at").cast("date").cast("string"), F.lit(UNDATED)
    )
    # Rebalance to write few files for low-volume dates and split skewed dates across tasks.
    partitioned_df = summaries_df.withColumn(store.key, call_date).hint(
        "rebalance", store.key
    )
    return store.read_all(
        "calls", summaries_df.schema, store.publish_each({"calls": partitioned_df})
    )
