"""Cycle monitoring: records the start time, duration and outcome of each step."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from time import perf_counter
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from liveboard.sources.files import SharedPath
from liveboard.sources.tables import create_small_table

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "work string, started_at timestamp, seconds double, error string"


class CycleError(RuntimeError):
    """Raised when a cycle, extract or delivery fails. Previously published data is unaffected."""


@contextmanager
def reporting(work: str, journal: SharedPath | None = None) -> Iterator[None]:
    """Log the duration of a step, or log its failure and raise a ``CycleError``.

    The outcome is also persisted to the ``journal`` folder, if given. Only the exception type is
    recorded, since the message may contain a connection string or a dispatcher's comment.
    """
    entry = {
        "work": work,
        "started_at": datetime.now(UTC).isoformat(),
        "error": "interrupted",
    }
    start_time = perf_counter()
    try:
        yield
    except Exception as error:
        entry["error"] = type(error).__name__
        log.error("%s failed with %s", work, entry["error"])
        raise CycleError(
            f"{work} failed; what was published before still stands"
        ) from error
    else:
        entry["error"] = None
        log.info("%s took %.1f s", work, perf_counter() - start_time)
    finally:
        if journal:
            _write_journal_entry(
                journal, entry | {"seconds": round(perf_counter() - start_time, 3)}
            )


def read_journal(journal: SharedPath) -> DataFrame:
    """Return one row per recorded step. ``error`` is null if the step succeeded."""
    if not journal.exists():
        return create_small_table(journal.spark, [], _JOURNAL_SCHEMA)
    return journal.spark.read.schema(_JOURNAL_SCHEMA).json(journal.url)


def _write_journal_entry(journal: SharedPath, entry: dict) -> None:
    """Write an entry, logging any write failure so it cannot fail a cycle or mask its error."""
    try:
        (journal / f"{uuid4().hex}.json").write_text(json.dumps(entry))
    except (Py4JError, PySparkException):
        log.warning("%s could not be recorded in %s", entry["work"], journal.url)
