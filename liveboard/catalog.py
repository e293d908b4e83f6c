"""Registry of the jobs and services that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from liveboard.maintenance.extract import extract_sources
from liveboard.plans.database import refresh_database
from liveboard.plans.delivery import deliver_published
from liveboard.plans.handover import (
    collect_to_staging,
    merge_from_staging,
    purge_staging,
)
from liveboard.streaming.live import follow, keep_refreshing, poll_database

_PACKAGES = (
    "plans",
    "streaming",
    "comments",
    "history",
    "maintenance",
    "audits",
    "reports",
    "models",
    "probes",
)

# A job is a public function in a ``jobs`` module that takes ``spark`` and ``source_dir`` first.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for package in _PACKAGES
    for name, function in vars(import_module(f"liveboard.{package}.jobs")).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
}

# Services operate on a database, the Spark catalog or persisted state, or run until stopped.
SERVICES: dict[str, Callable[..., DataFrame | None]] = {
    function.__name__: function
    for function in (
        keep_refreshing,
        follow,
        poll_database,
        refresh_database,
        deliver_published,
        extract_sources,
        collect_to_staging,
        merge_from_staging,
        purge_staging,
    )
}
