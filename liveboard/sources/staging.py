"""Staging tables that one step appends to and a later step or run reads and truncates."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from liveboard.operators.filters import project_columns
from liveboard.sources.files import SharedPath
from liveboard.sources.scratch import working_folder
from liveboard.sources.snapshots import Snapshot, SnapshotStore
from liveboard.sources.tables import create_small_table

_ROWS_TABLE = "rows"


class StagingTable:
    """A staging table at ``<parent>/<name>`` that reads as empty until it is first written.

    Truncating it creates a new snapshot. Files from earlier snapshots are left to expire.
    """

    def __init__(self, parent: SharedPath, name: str, schema: StructType):
        self.schema = schema
        self._spark = parent.spark
        self._editions = SnapshotStore(parent / name)

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append rows, matching columns by name, and return the table's contents."""
        if not (snapshot := self._editions.get()):
            return self.refill(df)
        with working_folder(self._editions.root) as temp_dir:
            self._write(df, temp_dir / _ROWS_TABLE).move_to(
                snapshot.path(_ROWS_TABLE) / uuid4().hex
            )
        return self._read(snapshot)

    def refill(self, df: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``df`` and return the table's contents."""
        with self._editions.publishing() as snapshot:
            self._write(df, snapshot.path(_ROWS_TABLE) / uuid4().hex)
        return self._read(snapshot)

    def truncate(self) -> DataFrame:
        """Remove all rows but keep the schema, and return the table's contents."""
        return self.refill(create_small_table(self._spark, [], self.schema))

    def read(self) -> DataFrame:
        snapshot = self._editions.get()
        return (
            self._read(snapshot)
            if snapshot
            else create_small_table(self._spark, [], self.schema)
        )

    def _write(self, df: DataFrame, folder: SharedPath) -> SharedPath:
        project_columns(df, self.schema).write.parquet(folder.url)
        return folder

    def _read(self, snapshot: Snapshot) -> DataFrame:
        reader = self._spark.read.schema(self.schema)
        return reader.parquet(snapshot.path(_ROWS_TABLE).url, recursiveFileLookup=True)
