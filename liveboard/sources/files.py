"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path on storage shared across the cluster, such as HDFS or an object store."""

    spark: SparkSession
    url: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.url.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.url.rstrip("/").rpartition("/")[2]

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this path."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.url)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def write_text(self, text: str, again: bool = False) -> None:
        """Write a small file, creating parent directories. Set ``again`` to allow overwriting."""
        fs, path = self.hadoop()
        with closing(fs.create(path, again)) as file:
            file.write(text.encode())

    def touch(self) -> None:
        self.write_text("")

    def read_text(self) -> str:
        fs, path = self.hadoop()
        with closing(fs.open(path)) as file:
            return file.readAllBytes().decode()

    def move_to(self, target: SharedPath) -> None:
        fs, path = self.hadoop()
        _, destination = target.hadoop()
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not move {self.url} to {target.url}")
