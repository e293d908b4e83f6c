"""Read and publish versioned snapshots of the board, one complete version per cycle."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liveboard.functions.times import to_ntz_timestamp
from liveboard.operators.filters import empty_to_null
from liveboard.plans.collect import prune_sources
from liveboard.plans.cycle import CycleResult, run_cycle
from liveboard.plans.replay import (
    TICKS_PER_PASS,
    Ticks,
    filter_arrived_by,
    to_replay_sources,
    replay,
)
from liveboard.plans.reporting import read_journal, reporting
from liveboard.schemas import BOARD, CALL_KEY, CONFLICTS, REFRESH_TICKS
from liveboard.settings import DEFAULTS, Settings
from liveboard.sources.files import SharedPath
from liveboard.sources.scratch import keeping
from liveboard.sources.snapshots import SnapshotStore
from liveboard.sources.tables import Sources, create_small_table

_LABEL_FORMAT = "%Y%m%dT%H%M%S.%f"


def empty_board(spark: SparkSession) -> DataFrame:
    return create_small_table(spark, [], BOARD)


class BoardStore:
    """Stores board versions in one directory, each with the conflicting call rows of its cycle."""

    def __init__(self, base_path: SharedPath, settings: Settings = DEFAULTS):
        self.versions = SnapshotStore(base_path, key="cycle")
        self._journal = base_path / "journal"
        self._spark = base_path.spark
        self._settings = settings

    @staticmethod
    def label(as_of: datetime) -> str:
        return as_of.strftime(_LABEL_FORMAT)

    def times(self, after: datetime | None = None) -> list[datetime]:
        """Return the times of complete versions, oldest first, optionally only ``after`` a time."""
        lower_bound = self.label(after) if after else ""
        labels = (label for label in self.versions.labels() if label > lower_bound)
        return [
            datetime.strptime(snapshot.label, _LABEL_FORMAT)
            for snapshot in self.versions.snapshots(labels)
        ]

    def last_time(self, until: datetime | None = None) -> datetime | None:
        """Return the time of the latest complete version, at or before ``until`` if given."""
        upper_bound = until and self.label(until + timedelta.resolution)
        version = self.versions.latest(before=upper_bound)
        return version and datetime.strptime(version.label, _LABEL_FORMAT)

    def board(self, as_of: datetime | None = None) -> DataFrame:
        """Return the board at ``as_of`` (default: latest). It is empty before the first cycle."""
        version_time = self.last_time(as_of)
        return self.versions.read_all(
            "board", BOARD, [self.label(version_time)] if version_time else []
        )

    def history(self, times: list[datetime] | None = None) -> DataFrame:
        """Return the rows of the given versions (default: all), each with its ``as_of``."""
        return self._read_versions("board", BOARD, times)

    def conflicts(self, times: list[datetime] | None = None) -> DataFrame:
        """Return the call rows rejected as conflicts by the given cycles (default: all)."""
        return self._read_versions("conflicts", CONFLICTS, times)

    def summary(self) -> DataFrame:
        """Return row and unit counts for every complete version, including empty ones."""
        counts = (
            self.history()
            .groupBy("as_of")
            .agg(
                F.count("*").alias("board_rows"),
                F.count("comments").alias("commented_rows"),
                F.sum("unit_count").alias("unit_total"),
            )
        )
        versions = create_small_table(
            self._spark, zip(self.times()), "as_of timestamp_ntz"
        )
        return versions.join(counts, "as_of", "left").fillna(0)

    def journal(self) -> DataFrame:
        """Return the run log: when each cycle or step ran, its duration, and any error."""
        return read_journal(self._journal)

    def reporting(self, description: str) -> AbstractContextManager[None]:
        return reporting(description, self._journal)

    def publish(self, cycle_result: CycleResult, as_of: datetime) -> DataFrame:
        """Publish a version atomically and return its board, read back from storage."""
        as_of_col = to_ntz_timestamp(as_of)
        tables = {
            name: df.withColumn("as_of", as_of_col)
            for name, df in cycle_result._asdict().items()
        }
        return self.versions.publish(tables, self.label(as_of))["board"].select(
            BOARD.names
        )

    def refresh(self, board: DataFrame, sources: Sources, as_of: datetime) -> DataFrame:
        """Run one cycle on ``board`` and publish the result."""
        with self.reporting(f"the cycle of {as_of}"), keeping(
            self._spark
        ) as materializer:
            pruned_sources = prune_sources(sources, as_of, self._settings, materializer)
            return self.publish(
                run_cycle(board, pruned_sources, as_of, self._settings, materializer),
                as_of,
            )

    def catch_up(
        self, board: DataFrame, sources: Sources, ticks: DataFrame
    ) -> list[datetime]:
        """Backfill one version per distinct ``as_of``, starting from ``board``; return the times.

        Each cycle reads only the source rows that had arrived by its tick.
        """
        published_times: list[datetime] = []
        while times := next_tick_times(
            ticks, after=published_times[-1] if published_times else None
        ):
            if published_times:
                board = self.board(published_times[-1])
            if len(times) == 1 or _has_duplicate_keys(board):
                times = times[:1]
                self.refresh(board, filter_arrived_by(sources, times[0]), times[0])
            else:
                self._replay(board, sources, Ticks(times))
            published_times += times
        return published_times

    def _replay(self, board: DataFrame, sources: Sources, ticks: Ticks) -> None:
        labels = [self.label(time) for time in ticks.times]
        version_columns = {
            "as_of": ticks.time_at("tick"),
            self.versions.key: F.get(F.lit(labels), "tick"),
        }
        description = f"the cycles from {ticks.times[0]} to {ticks.times[-1]}"
        with self.reporting(description), keeping(self._spark) as materializer:
            result = replay(
                board,
                to_replay_sources(sources, ticks),
                ticks,
                self._settings,
                materializer,
            )
            tables = {"board": result.boards(), "conflicts": result.conflicts}
            self.versions.publish_each(
                {
                    name: df.withColumns(version_columns).drop("tick")
                    for name, df in tables.items()
                },
                labels,
            )

    def _read_versions(
        self, table: str, schema: StructType, times: list[datetime] | None
    ) -> DataFrame:
        labels = None if times is None else map(self.label, times)
        return self.versions.read_all(
            table, StructType([REFRESH_TICKS["as_of"], *schema]), labels
        )


def next_tick_times(ticks: DataFrame, after: datetime | None) -> list[datetime]:
    """Return the next batch of up to ``TICKS_PER_PASS`` distinct tick times."""
    pending_ticks = ticks.select("as_of").filter(
        F.col("as_of") > to_ntz_timestamp(after or datetime.min)
    )
    return [
        row.as_of for row in pending_ticks.distinct().sort("as_of").take(TICKS_PER_PASS)
    ]


def _has_duplicate_keys(board: DataFrame) -> bool:
    """Check for duplicate call keys, which only an externally supplied initial board can have.

    Ticks are processed one at a time until the duplicates are gone.
    """
    return (
        not empty_to_null(board)
        .groupBy(*CALL_KEY)
        .count()
        .filter("count > 1")
        .isEmpty()
    )
