"""Graph reports on related events: incident clusters and unit diversion chains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveboard.functions.text import normalize_name
from liveboard.functions.times import to_interval, parse_compact, period_index
from liveboard.history.units import filter_timed_statuses
from liveboard.operators.filters import filter_complete, filter_current
from liveboard.operators.graphs import connected_components, find_forest_roots
from liveboard.operators.joins import lookup_join
from liveboard.operators.sequences import last_preceding, with_window_columns
from liveboard.schemas import AVAILABLE, DISPATCHED, UNIT_KEY
from liveboard.sources.scratch import materialize


def cluster_incidents(
    events: DataFrame, locations: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Cluster events by transitively linking reports at one location within ``max_gap``."""
    event_times = materialize(
        filter_complete(events, ["eid"])
        .groupBy("eid")
        .agg(F.min(parse_compact("ad_ts")).alias("time"))
        .dropna()
    )
    reports = lookup_join(
        _build_location_keys(locations), event_times, ["eid"], "inner"
    )
    components = connected_components(_build_edges(reports, max_gap)).toDF(
        "eid", "incident_id"
    )
    sizes = components.groupBy("incident_id").agg(
        (F.count("*") + 1).alias("incident_size")
    )
    members = lookup_join(event_times, components, ["eid"]).select(
        "eid", F.coalesce("incident_id", "eid").alias("incident_id")
    )
    return lookup_join(members, sizes, ["incident_id"]).select(
        "eid",
        "incident_id",
        F.coalesce("incident_size", F.lit(1)).alias("incident_size"),
    )


def _build_location_keys(locations: DataFrame) -> DataFrame:
    """Build up to two keys per current address: street with house number or cross streets."""
    address_cols = ("efeanme", "estnum", "xstreet1", "xstreet2")
    house_key = "IF(estnum IS NOT NULL, array(efeanme, estnum), NULL)"
    block_key = (
        "IF(xstreet1 IS NOT NULL AND xstreet2 IS NOT NULL, "
        "array(efeanme, least(xstreet1, xstreet2), greatest(xstreet1, xstreet2)), NULL)"
    )
    return (
        filter_current(locations, "curent")
        .select("eid", *(normalize_name(name).alias(name) for name in address_cols))
        .filter("efeanme IS NOT NULL")
        .selectExpr("eid", f"explode(array({house_key}, {block_key})) AS place")
        .filter("place IS NOT NULL")
    )


def _build_edges(reports: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build at most one edge per report, with the same connectivity as pairwise matching.

    Reports are bucketed into periods of length ``max_gap``. All reports for a location in one
    period match each other, so each needs only one edge to a shared event. Consecutive periods are
    linked if the gap between their reports is at most ``max_gap``. Each run of linked periods uses
    its smallest event ID as the hub of a star graph.
    """
    reports = materialize(reports.withColumn("period", period_index("time", max_gap)))
    periods = reports.groupBy("place", "period").agg(
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.min("eid").alias("least"),
        F.max("eid").alias("greatest"),
    )
    place_window = Window.partitionBy("place").orderBy("period")
    starts_new_run = F.col("first") > F.lag("last").over(place_window) + to_interval(
        max_gap
    )
    hubs = (
        periods.withColumn("gap", starts_new_run)
        .withColumn("run", F.count_if("gap").over(place_window))
        .withColumn("hub", F.min("least").over(Window.partitionBy("place", "run")))
        .filter("hub < greatest")
        .select("place", "period", "hub")
    )
    edges = lookup_join(reports, hubs, ["place", "period"], "inner")
    return edges.selectExpr("eid AS a", "hub AS b")


def trace_diversions(history: DataFrame) -> DataFrame:
    """Return each event's parent, root and depth in its diversion chain.

    The parent is the earlier event from which a busy unit was first diverted to this one.
    """
    order_cols = ["status_at", "eid", "unit_status"]
    statuses = filter_timed_statuses(history, [*UNIT_KEY, "eid", "unit_status"]).select(
        *UNIT_KEY, *order_cols
    )
    start_times = materialize(
        statuses.groupBy("eid").agg(F.min("status_at").alias("start"))
    )

    window_cols = {"before": last_preceding(F.struct("eid", "unit_status"))}
    reassignments = (
        with_window_columns(
            statuses, UNIT_KEY, order_cols, window_cols, sized_by=history
        )
        .filter(
            (F.col("unit_status") == DISPATCHED)
            & (F.col("before.unit_status") != AVAILABLE)
        )
        .filter("before.eid != eid")
        .select("eid", "status_at", F.col("before.eid").alias("parent_eid"))
    )
    candidates = lookup_join(reassignments, start_times, ["eid"], "inner")
    candidates = lookup_join(
        candidates,
        start_times.toDF("parent_eid", "parent_start"),
        ["parent_eid"],
        "inner",
    )
    first_parent = F.min(F.struct("status_at", "parent_eid"))["parent_eid"]
    parents = materialize(
        candidates.filter("parent_start < start")
        .groupBy("eid")
        .agg(first_parent.alias("parent_eid"))
    )

    roots = find_forest_roots(parents.toDF("node", "parent")).withColumnRenamed(
        "node", "eid"
    )
    return start_times.join(parents.join(roots, "eid"), "eid", "left").selectExpr(
        "eid",
        "parent_eid",
        "coalesce(root, eid) AS root_eid",
        "int(coalesce(depth, 0)) AS depth",
    )
