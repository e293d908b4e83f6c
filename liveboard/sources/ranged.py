"""Range-partitioned, copy-on-write history tables: each version rewrites only affected files."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.operators.ranges import compute_key_ranges
from liveboard.sources.snapshots import Snapshot
from liveboard.sources.tables import create_small_table

# Session config for the maximum rows per file. A file is the smallest unit that a change rewrites.
FILE_ROWS_CONF = "spark.liveboard.rangedFileRows"
_DEFAULT_FILE_ROWS = 200_000
_NUM_RANGES = 256


class _FileStats(NamedTuple):
    url: str
    low: int
    high: int
    rows: int


def _get_rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get(FILE_ROWS_CONF, str(_DEFAULT_FILE_ROWS)))


@dataclass(frozen=True)
class RangedTable:
    """A table of Parquet files sorted by a non-null integer ``key``.

    Each snapshot has a manifest listing its data files and their key ranges. Most of those files
    are stored in earlier snapshots.
    """

    name: str
    schema: str
    key: str

    def part_near(self, rows: DataFrame, version: Snapshot | None) -> FileSelection:
        """Select the files of ``version``, if given, that may contain a key from ``rows``."""
        spark = rows.sparkSession
        manifest_json = (
            (version.folder / f"{self.name}.json").read_text() if version else "[]"
        )
        files = [_FileStats(*entry) for entry in json.loads(manifest_json)]
        ranges = compute_key_ranges(rows, self.key, _NUM_RANGES) if files else []
        selected = {
            f
            for f in files
            if any(low <= f.high and f.low <= high for low, high in ranges)
        }
        # Compact a small last file, or increasing keys would leave one tiny file per version.
        last_file = max(files, key=lambda file: file.high, default=None)
        if (
            ranges
            and last_file.high < ranges[-1][1]
            and 2 * last_file.rows < _get_rows_per_file(spark)
        ):
            selected.add(last_file)
        return FileSelection(
            self,
            spark,
            sorted(selected),
            [file for file in files if file not in selected],
        )

    def write(
        self,
        rows: DataFrame,
        snapshot: Snapshot,
        retained_files: Sequence[_FileStats] = (),
        in_key_order: bool = False,
    ) -> DataFrame:
        """Write ``rows`` as a new version and return them as read back from storage.

        Unless ``in_key_order`` is set, the rows are range-partitioned, which evaluates them twice.
        """
        spark = rows.sparkSession
        url = snapshot.path(self.name).url
        partitioned_df = rows if in_key_order else rows.repartitionByRange(self.key)
        sorted_df = partitioned_df.sortWithinPartitions(self.key)
        sorted_df.write.option("maxRecordsPerFile", _get_rows_per_file(spark)).parquet(
            url
        )
        written_df = spark.read.schema(rows.schema).parquet(url)
        stat_exprs = F.min(self.key), F.max(self.key), F.count("*")
        file_stats = (
            written_df.groupBy("_metadata.file_path").agg(*stat_exprs).collect()
        )
        manifest = [
            *retained_files,
            *(_FileStats(unquote(path), *stats) for path, *stats in file_stats),
        ]
        (snapshot.folder / f"{self.name}.json").write_text(json.dumps(manifest))
        return written_df


@dataclass(frozen=True)
class FileSelection:
    """A ranged table's files, split into selected and remaining files."""

    table: RangedTable
    spark: SparkSession
    files: Sequence[_FileStats]
    other_files: Sequence[_FileStats]

    @property
    def rows(self) -> DataFrame:
        return self._read(self.files)

    @property
    def others(self) -> DataFrame:
        return self._read(self.other_files)

    def replace(self, rows: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Replace the selected files with ``rows`` in a new version and return the written rows."""
        return self.table.write(rows, snapshot, self.other_files)

    def _read(self, files: Sequence[_FileStats]) -> DataFrame:
        if not files:
            return create_small_table(self.spark, [], self.table.schema)
        return self.spark.read.schema(self.table.schema).parquet(
            *(file.url for file in files)
        )
