"""Streams that buffer pending rows in a table between micro-batches.

Keyed state and stream-stream joins send all rows for a key through one task, and long-running
events skew the data heavily. Buffering in a table allows partial aggregation before each shuffle
and enables adaptive query execution. Late rows are not dropped either: they count towards any
result that is not yet final.

A batch's results, watermarks and buffered rows are committed atomically. A retried batch restarts
from the state committed by the previous batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from liveboard.operators.joins import union_all
from liveboard.session import run_concurrently
from liveboard.sources.scratch import Materializer, keeping, materialize
from liveboard.sources.snapshots import Snapshot, format_numeric_label
from liveboard.sources.tables import create_small_table
from liveboard.streaming.landing import Landing
from liveboard.streaming.output import StreamOutput

_PROGRESS_FILE = "progress.json"


@dataclass(frozen=True)
class MicroBatch:
    """Inputs and context for processing one micro-batch.

    ``rows`` maps each feed to its buffered and new rows. ``until`` is the current watermark, and
    ``after`` is the previous one, up to which earlier batches have processed everything due.
    Results are written to ``snapshot``, and ``previous`` holds the previous batch's results.
    """

    rows: Mapping[str, DataFrame]
    after: datetime
    until: datetime
    previous: Snapshot | None
    snapshot: Snapshot
    keep: Materializer


class _Progress(NamedTuple):
    """The watermark per feed (``clocks``) and latest arrival time per state folder (``held``)."""

    clocks: dict[str, datetime]
    held: dict[str, datetime]

    @classmethod
    def of(cls, snapshot: Snapshot) -> _Progress:
        payload = json.loads((snapshot.folder / _PROGRESS_FILE).read_text())
        return cls(
            *(
                {name: datetime.fromisoformat(times[name]) for name in times}
                for times in payload
            )
        )

    def save(self, snapshot: Snapshot) -> None:
        (snapshot.folder / _PROGRESS_FILE).write_text(json.dumps(self, default=str))


def start_buffered_stream(
    feeds: Mapping[str, DataFrame],
    landing: Landing,
    output: StreamOutput,
    process_batch: Callable[[MicroBatch], object],
    hold: Callable[[MicroBatch], Mapping[str, DataFrame]] | timedelta,
    build_shared_tables: Callable[
        [MicroBatch], Mapping[str, DataFrame]
    ] = lambda batch: {},
) -> StreamingQuery:
    """Start a stream where ``process_batch`` writes due results and ``hold`` controls buffering.

    ``hold`` is either a function that selects the rows to buffer in every batch, or a TTL measured
    from each row's arrival. With a TTL, a batch's rows are written once, and their folder is
    evicted from the state when its latest row expires. Every feed needs an ``arrived_at`` column,
    and the slowest feed determines the watermark. ``build_shared_tables`` returns tables that both
    steps need; they are materialized once and added to the batch's ``rows``.
    """
    spark = output.folder.spark

    def run_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = output.batch_before(batch_id)
        initial_progress = _Progress(dict.fromkeys(feeds, datetime.min), {})
        progress = _Progress.of(previous) if previous else initial_progress
        with keeping(spark) as materializer, output.batches.publishing(
            format_numeric_label(batch_id)
        ) as snapshot:
            state_dir = output.new_state_folder(in_use=progress.held)
            new_rows = (
                materializer(batch_df)
                if callable(hold)
                else materialize(batch_df, state_dir / "rows")
            )
            watermarks, last_arrival = _advance_watermarks(
                progress.clocks, new_rows, landing.lateness
            )
            all_rows = read_buffered_rows(
                output, previous, new_rows.schema
            ).unionByName(new_rows)
            rows_by_feed = {
                name: all_rows.filter(F.col("feed") == name).select(feed.columns)
                for name, feed in feeds.items()
            }
            until = min(watermarks.values())
            batch = MicroBatch(
                rows_by_feed,
                min(progress.clocks.values()),
                until,
                previous,
                snapshot,
                materializer,
            )
            shared_tables = {
                name: materializer(df)
                for name, df in build_shared_tables(batch).items()
            }
            batch = replace(batch, rows=rows_by_feed | shared_tables)

            def write_buffered_rows(batch: MicroBatch) -> None:
                materialize(_union_feeds(hold(batch)), state_dir / "rows")

            buffered = {state_dir.name: last_arrival}
            if callable(hold):
                run_concurrently(
                    spark,
                    lambda step: step(batch),
                    [process_batch, write_buffered_rows],
                )
            else:
                process_batch(batch)
                buffered = {
                    name: ts
                    for name, ts in (progress.held | buffered).items()
                    if until - ts < hold
                }
            _Progress(watermarks, buffered).save(snapshot)

    # Poll heartbeats first, so that a heartbeat is never read before the rows it covers.
    return output.start(
        union_all([landing.stream("heartbeats"), _union_feeds(feeds)]), run_micro_batch
    )


def read_buffered_rows(
    output: StreamOutput, snapshot: Snapshot | None, schema: StructType | str
) -> DataFrame:
    """Read the rows of all feeds that remain buffered as of a batch's snapshot."""
    spark = output.folder.spark
    folders = _Progress.of(snapshot).held if snapshot else ()
    if not folders:
        return create_small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *((output.state / f / "rows").url for f in folders)
    )


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(df.withColumn("feed", F.lit(name)) for name, df in feeds.items())


def _advance_watermarks(
    watermarks: dict[str, datetime], new_rows: DataFrame, lateness: timedelta
) -> tuple[dict[str, datetime], datetime]:
    """Return each feed's watermark after new rows and heartbeats, and the latest arrival time."""
    max_arrival_exprs = (
        F.max(F.when(F.col("feed") == feed, F.col("arrived_at"))) for feed in watermarks
    )
    max_times = new_rows.agg(F.max("as_of"), *max_arrival_exprs).first()
    heartbeat_time, *last_arrivals = (ts or datetime.min for ts in max_times)
    new_watermarks = {
        feed: max(
            watermarks[feed],
            heartbeat_time,
            max(last_arrival, datetime.min + lateness) - lateness,
        )
        for feed, last_arrival in zip(watermarks, last_arrivals, strict=True)
    }
    return new_watermarks, max(last_arrivals)
