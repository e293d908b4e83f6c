"""Cluster the sources for data skipping, so that a cycle reads only the files of recent events.

A cycle filters calls by a minimum timestamp, and the other sources by a few event id ranges.
Parquet can skip data outside those filters, but only if each file covers a narrow range of values.
In arrival order no file does, because each contains a row of the long-running standing event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.sources.tables import Sources

_SORT_COLUMNS = {
    "agency_events": ("open_and_curent", "ad_ts", "eid"),
    "locations": ("curent", "eid", "arrived_at"),
    "comment_lines": ("comm_key", "eid", "arrived_at"),
    "unit_history": ("unit_status", "eid", "arrived_at"),
}


def clustered(sources: Sources) -> dict[str, DataFrame]:
    """Return each source sorted by the columns that cycles filter on. Row values are unchanged."""
    return {
        name: _sort_with_tiebreaker(df, _SORT_COLUMNS[name])
        for name, df in sources._asdict().items()
    }


def _sort_with_tiebreaker(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort, breaking ties by input partition so skewed keys span many files."""
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
    )
