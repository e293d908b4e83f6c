"""Exactly-once ingestion of the at-least-once change feed into the four source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liveboard.history.feed import route_feed_records, consume_new_records
from liveboard.operators.joins import union_all
from liveboard.schemas import CHANGE_FEED, SOURCES
from liveboard.sources.scratch import keeping
from liveboard.sources.snapshots import format_numeric_label
from liveboard.sources.tables import Sources
from liveboard.streaming.landing import Landing
from liveboard.streaming.output import StreamOutput

QUARANTINE = "quarantine"


def start_ingest(landing: Landing, output: StreamOutput) -> StreamingQuery:
    """Append each record to its source table, or quarantine it unchanged if it matches none.

    A record is written on first delivery, however late, and redeliveries are deduplicated.
    Retries are idempotent: a retried batch replaces its own output.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = output.batch_before(batch_id)
        with (
            keeping(output.folder.spark) as materializer,
            output.batches.publishing(format_numeric_label(batch_id)) as snapshot,
        ):
            sources, invalid_df = route_feed_records(
                consume_new_records(
                    materializer(batch_df), previous, snapshot, materializer
                )
            )
            tables = sources.map(lambda df: df.drop("seq", "kind"))._asdict()
            snapshot.write_all({**tables, QUARANTINE: invalid_df})

    return output.start(landing.stream("change_feed"), process_batch)


def read_ingested(output: StreamOutput) -> Sources:
    return Sources(
        **{name: output.read(name, schema) for name, schema in SOURCES.items()}
    )


def ingest_summary(output: StreamOutput) -> DataFrame:
    """Return record counts, distinct event counts and the arrival time range per destination."""
    tables = {
        **read_ingested(output)._asdict(),
        QUARANTINE: output.read(QUARANTINE, CHANGE_FEED),
    }
    ingested = union_all(
        df.select(F.lit(name).alias("destination"), "eid", "arrived_at")
        for name, df in tables.items()
    )
    return ingested.groupBy("destination").agg(
        F.count("*").alias("records"),
        F.count_distinct("eid").alias("events"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
