"""Validate the source tables against a cycle's input requirements and quarantine invalid rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.functions.times import parse_compact
from liveboard.operators.filters import is_complete
from liveboard.operators.joins import union_all
from liveboard.schemas import CURRENT, SOURCES, SUPERSEDED, UNIT_CALL_KEY
from liveboard.session import run_concurrently
from liveboard.sources.snapshots import Snapshot, SnapshotStore
from liveboard.sources.tables import Sources

OK = "ok"


class _ValidationRule(NamedTuple):
    key: tuple[str, ...]
    time: str | None = None
    flag: str | None = None


_VALIDATION_RULES = {
    "agency_events": _ValidationRule(
        UNIT_CALL_KEY, time="ad_ts", flag="open_and_curent"
    ),
    "locations": _ValidationRule(("eid",), flag="curent"),
    "comment_lines": _ValidationRule(("eid",), time="cdts"),
    "unit_history": _ValidationRule(UNIT_CALL_KEY, time="cdts"),
}


def verdict(table_name: str, df: DataFrame) -> Column:
    """Return the first validation error for each row of a source table, or ``ok`` if valid."""
    rule = _VALIDATION_RULES[table_name]
    error = F.when(~is_complete(df, rule.key).eqNullSafe(True), "missing_key")
    if rule.time:
        error = error.when(parse_compact(rule.time).isNull(), "bad_time")
    if rule.flag:
        is_valid_flag = F.col(rule.flag).isin(CURRENT, SUPERSEDED)
        error = error.when(~is_valid_flag.eqNullSafe(True), "bad_flag")
    return error.otherwise(OK)


def publish_validated(sources: Sources, store: SnapshotStore) -> DataFrame:
    """Publish each source's valid rows and ``<source>_quarantine`` table, and return row counts.

    Valid rows are written unchanged, so any other job can use the snapshot as its source directory.
    """
    tables = sources._asdict()
    with store.publishing() as snapshot:
        written_tables = run_concurrently(
            store.root.spark,
            lambda name: _write_with_quarantine(snapshot, name, tables[name]),
            tables,
        )
    verdicts = (
        df.select(F.lit(name).alias("source_table"), "verdict")
        for name, df in written_tables.items()
    )
    grouped = union_all(verdicts).groupBy("source_table", "verdict")
    return grouped.agg(F.count("*").alias("row_count"))


def _write_with_quarantine(
    snapshot: Snapshot, table_name: str, df: DataFrame
) -> DataFrame:
    """Write rows partitioned by verdict in one scan, then move ``ok`` rows to the clean table."""
    quarantine_name = f"{table_name}_quarantine"
    validated_df = df.withColumn("verdict", verdict(table_name, df))
    validated_df.write.partitionBy("verdict").parquet(
        snapshot.path(quarantine_name).url
    )
    valid_partition = snapshot.path(quarantine_name) / f"verdict={OK}"
    if valid_partition.exists():
        valid_partition.move_to(snapshot.path(table_name))
    else:
        snapshot.write(table_name, df.limit(0))
    valid_df = snapshot.read(table_name, SOURCES[table_name]).withColumn(
        "verdict", F.lit(OK)
    )
    return valid_df.unionByName(snapshot.read(quarantine_name, validated_df.schema))
