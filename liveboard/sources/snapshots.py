"""Atomic publishing of table snapshots.

A store is a directory laid out as ``<key>=<label>/<attempt>/<table>.parquet``. A label is a tick,
a date or a batch ID. Each attempt to publish a label writes to its own directory and creates an
empty commit marker last; readers use the latest committed attempt. A failed job therefore has no
visible effect, and a rerun replaces a label without touching files that a reader may have open.
A store supports one writer at a time. Published files are never deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liveboard.session import run_concurrently
from liveboard.sources.files import SharedPath
from liveboard.sources.scratch import materialize, output_folder, working_folder
from liveboard.sources.tables import create_small_table

_COMMIT_MARKER = "_COMPLETE"
# Pointer file holding the highest label, which avoids listing years of versions to find the latest.
_NEWEST = "_NEWEST"
# Default label for stores that expose a single version of their tables.
_CURRENT_LABEL = "current"


def format_numeric_label(number: int) -> str:
    """Zero-pad a number so that labels sort lexicographically in numeric order."""
    return f"{number:010d}"


@dataclass(frozen=True)
class Snapshot:
    """A set of tables published atomically. Other jobs can use its folder as their source."""

    label: str
    folder: SharedPath

    def path(self, table_name: str) -> SharedPath:
        return self.folder / f"{table_name}.parquet"

    def write(self, table_name: str, rows: DataFrame) -> DataFrame:
        """Write a table to an uncommitted snapshot and return it, read back from storage."""
        return materialize(rows, self.path(table_name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return run_concurrently(
            self.folder.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(self, table_name: str, schema: StructType | str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(self.path(table_name).url)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots under one root directory. ``key`` names the partition key for their labels."""

    root: SharedPath
    key: str = "version"

    @contextmanager
    def publishing(self, label: str = _CURRENT_LABEL) -> Iterator[Snapshot]:
        """Yield a new snapshot to write to, and commit it only if the block exits without error."""
        if label != _CURRENT_LABEL:
            self._note(label)
        with self._attempt(label) as snapshot:
            yield snapshot

    def publish(
        self, tables: Mapping[str, DataFrame], label: str = _CURRENT_LABEL
    ) -> dict[str, DataFrame]:
        """Publish tables under one label and return them, read back from storage."""
        with self.publishing(label) as snapshot:
            return snapshot.write_all(tables)

    def publish_each(
        self, tables: Mapping[str, DataFrame], labels: Iterable[str] = ()
    ) -> list[str]:
        """Publish multiple labels with one partitioned write per table, and return the labels.

        Each row's label comes from the column named by the store's ``key``. Any ``labels`` given
        are published even if they have no rows. Labels are committed one by one, in ascending order.
        """
        with working_folder(self.root) as staging_dir:

            def write_partitioned(name: str) -> list[str]:
                tables[name].write.partitionBy(self.key).parquet(
                    (staging_dir / name).url
                )
                return self._labels_in(staging_dir / name)

            labels_by_table = run_concurrently(
                self.root.spark, write_partitioned, tables
            )
            all_labels = sorted(set(labels).union(*labels_by_table.values()))
            if all_labels:
                self._note(all_labels[-1])
            for label in all_labels:
                with self._attempt(label) as snapshot:
                    for name, written_labels in labels_by_table.items():
                        if label in written_labels:
                            (staging_dir / name / f"{self.key}={label}").move_to(
                                snapshot.path(name)
                            )
                        else:
                            snapshot.path(name).make_folder()
        return all_labels

    def get(self, label: str = _CURRENT_LABEL) -> Snapshot | None:
        """Return the latest committed snapshot for ``label``, if any."""
        for attempt in reversed(self._attempts(label)):
            folder = self._folder(label) / attempt
            if (folder / _COMMIT_MARKER).exists():
                return Snapshot(label, folder)
        return None

    def latest(self, before: str | None = None) -> Snapshot | None:
        """Return the committed snapshot with the highest label, below ``before`` if given."""
        pointer = self._noted()
        if (
            pointer
            and (not before or pointer < before)
            and (snapshot := self.get(pointer))
        ):
            return snapshot
        labels = (label for label in self.labels() if not before or label < before)
        return next(filter(None, map(self.get, sorted(labels, reverse=True))), None)

    def labels(self) -> list[str]:
        """Return all snapshot labels, committed or not, in ascending order."""
        return self._labels_in(self.root)

    def snapshots(self, labels: Iterable[str] | None = None) -> list[Snapshot]:
        """Return the committed snapshots for the given labels (all labels by default)."""
        selected_labels = self.labels() if labels is None else labels
        return list(filter(None, map(self.get, selected_labels)))

    def read_all(
        self,
        table_name: str,
        schema: StructType | str,
        labels: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read one table across the snapshots for the given labels (all labels by default)."""
        paths = [snapshot.path(table_name).url for snapshot in self.snapshots(labels)]
        if not paths:
            return create_small_table(self.root.spark, [], schema)
        return self.root.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def _attempt(self, label: str) -> Iterator[Snapshot]:
        attempts = self._attempts(label)
        attempt_number = int(attempts[-1].partition("-")[0]) + 1 if attempts else 1
        snapshot = Snapshot(
            label,
            self._folder(label)
            / f"{format_numeric_label(attempt_number)}-{uuid4().hex[:8]}",
        )
        yield snapshot
        (snapshot.folder / _COMMIT_MARKER).touch()

    def _noted(self) -> str | None:
        """Return the pointer file's upper bound on labels, or None if missing or partly written."""
        with suppress(Py4JJavaError):
            label, terminator, _ = (self.root / _NEWEST).read_text().partition("\n")
            return label if terminator else None

    def _note(self, label: str) -> None:
        """Advance the pointer file. Call before publishing, so a crash never leaves it too low."""
        pointer = self._noted()
        max_label = max([label, *([pointer] if pointer else self.labels())])
        if max_label != pointer:
            (self.root / _NEWEST).write_text(f"{max_label}\n", again=True)

    def _folder(self, label: str) -> SharedPath:
        return self.root / f"{self.key}={label}"

    def _attempts(self, label: str) -> list[str]:
        return [name for name in self._folder(label).names() if name[0].isdigit()]

    def _labels_in(self, folder: SharedPath) -> list[str]:
        prefix = f"{self.key}="
        return [
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        ]


def publish_tables(
    tables: Mapping[str, DataFrame], target: str | None
) -> dict[str, DataFrame]:
    """Atomically replace the tables at ``target`` and return them, read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    return SnapshotStore(output_folder(spark, target)).publish(tables)


def publish_table(name: str, rows: DataFrame, target: str | None) -> DataFrame:
    return publish_tables({name: rows}, target)[name]
