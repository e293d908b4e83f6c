"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from liveboard.session import run_concurrently
from liveboard.sources.files import SharedPath

# Strategy for materializing an intermediate result that a plan reads more than once.
Materializer = Callable[[DataFrame], DataFrame]
# Session config key that ``temporary_scratch`` sets to override the default scratch root.
_TEMP_ROOT_CONF = "spark.liveboard.temporaryScratch"


def scratch_root(spark: SparkSession) -> SharedPath:
    """Return the library's scratch root. Only local sessions may omit the checkpoint directory."""
    if temp_root := spark.conf.get(_TEMP_ROOT_CONF, None):
        return SharedPath(spark, temp_root)
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="liveboard-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir) / "liveboard"


def output_folder(spark: SparkSession, target: str | None = None) -> SharedPath:
    """Return the ``target`` path, or a unique scratch path if no target is given."""
    return (
        SharedPath(spark, str(target)) if target else scratch_root(spark) / uuid4().hex
    )


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. Only these directories are ever deleted."""

    def __init__(self, parent: SharedPath):
        self.path = parent / f"working-{uuid4().hex}"
        self.path.make_folder()

    def remove(self) -> None:
        fs, path = self.path.hadoop()
        fs.delete(path, True)


@contextmanager
def working_folder(parent: SharedPath) -> Iterator[SharedPath]:
    """Yield a temporary directory under ``parent`` and delete it on exit."""
    folder = ManagedFolder(parent)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch writes to a temporary directory that is deleted on exit.

    Lazy DataFrames may depend on these files, so write or display them inside the block.
    """
    with working_folder(scratch_root(spark)) as folder:
        spark.conf.set(_TEMP_ROOT_CONF, folder.url)
        try:
            yield
        finally:
            spark.conf.unset(_TEMP_ROOT_CONF)


def materialize(df: DataFrame, path: SharedPath | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage without using executor storage."""
    path = path or output_folder(df.sparkSession)
    df.write.parquet(path.url)
    return path.spark.read.schema(df.schema).parquet(path.url)


def recompute(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged. This no-op ``Materializer`` keeps the plan lazy."""
    return df


@contextmanager
def keeping(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``Materializer`` backed by a temporary directory that is deleted on exit.

    Materializing gives Spark size statistics for planning the next join. A small result is then
    broadcast, which avoids shuffling the large side of the join.
    """
    with working_folder(scratch_root(spark)) as folder:
        yield lambda df: materialize(df, folder / uuid4().hex)


def materialize_all(materializer: Materializer, *dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    spark = dfs[0].sparkSession
    return list(
        run_concurrently(
            spark, lambda i: materializer(dfs[i]), range(len(dfs))
        ).values()
    )
