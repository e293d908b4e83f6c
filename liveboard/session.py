"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the ``spark-submit`` setting applies."""
    builder = SparkSession.builder.appName("liveboard").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Capturing each expression's Python call site would double the calls into the JVM.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A cycle generates more classes than the default cache holds, and a service reruns it.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Enable map-side top-N filtering for limits above 1,000 rows per group.
            "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
            **(conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
