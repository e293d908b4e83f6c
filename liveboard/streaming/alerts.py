"""Emit one alert per call as soon as a third distinct unit is known to have arrived.

Units may arrive days apart, so a call's state can never be evicted. The state is small, though:
only the first three units. It is stored in a table, so a busy call is reduced to its first units
before the shuffle; a keyed state function would receive all of that call's rows in one task. Each
batch reads only the state files whose event IDs are near its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from liveboard.functions.times import to_ntz_timestamp
from liveboard.history.units import arrivals
from liveboard.operators.aggregates import top_n_per_group
from liveboard.operators.joins import semi_join, union_all
from liveboard.schemas import UNIT_CALL_KEY
from liveboard.sources.ranged import RangedTable
from liveboard.streaming.holding import MicroBatch, start_buffered_stream
from liveboard.streaming.landing import Landing
from liveboard.streaming.output import StreamOutput

_UNITS_FOR_ALERT = 3

_CALL_KEY_SCHEMA = "eid bigint, num_1 string, ag_id string"
_FIRST_UNITS = RangedTable(
    "first_units", f"{_CALL_KEY_SCHEMA}, unid string, arrived_at timestamp_ntz", "eid"
)
_ALERTS_SCHEMA = f"{_CALL_KEY_SCHEMA}, first_seen_at timestamp_ntz, alerted_at timestamp_ntz, third_unit string"


def start_major_call_alerts(landing: Landing, output: StreamOutput) -> StreamingQuery:
    """Start a stream that appends each call's alert exactly once."""
    unit_arrivals = arrivals(landing.stream("unit_history")).select(
        *UNIT_CALL_KEY, "unid", "arrived_at"
    )

    def is_finalized(batch: MicroBatch) -> Column:
        """Check that the watermark has reached an arrival; until then, earlier ones may appear."""
        return F.col("arrived_at") <= to_ntz_timestamp(batch.until)

    def process_batch(batch: MicroBatch) -> None:
        finalized = batch.rows["arrivals"].filter(is_finalized(batch))
        state = _FIRST_UNITS.part_near(finalized, batch.previous)
        first_units = batch.keep(_get_first_units(state.rows, finalized))
        new_units = first_units.filter("NOT known").select(state.rows.columns)
        state.replace(state.rows.unionByName(new_units), batch.snapshot)
        batch.snapshot.write("alerts", _get_new_alerts(first_units))

    def select_rows_to_buffer(batch: MicroBatch) -> dict[str, DataFrame]:
        return {"arrivals": batch.rows["arrivals"].filter(~is_finalized(batch))}

    return start_buffered_stream(
        {"arrivals": unit_arrivals.dropna()},
        landing,
        output,
        process_batch,
        select_rows_to_buffer,
    )


def read_major_call_alerts(output: StreamOutput) -> DataFrame:
    return output.read("alerts", _ALERTS_SCHEMA)


def _get_first_units(state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the first units of each call in the batch, flagging stored ones as ``known``.

    Known units rank first, so that a very late row cannot trigger a duplicate alert.
    """
    known_units = semi_join(state_df, batch_df, UNIT_CALL_KEY).withColumn(
        "known", F.lit(True)
    )
    units = (
        union_all([known_units, batch_df.withColumn("known", F.lit(False))])
        .groupBy(*UNIT_CALL_KEY, "unid")
        .agg(F.min("arrived_at").alias("arrived_at"), F.bool_or("known").alias("known"))
    )
    return top_n_per_group(
        units, UNIT_CALL_KEY, [F.desc("known"), "arrived_at", "unid"], _UNITS_FOR_ALERT
    )


def _get_new_alerts(first_units: DataFrame) -> DataFrame:
    calls = first_units.groupBy(*UNIT_CALL_KEY).agg(
        F.min("arrived_at").alias("first_seen_at"),
        F.max("arrived_at").alias("alerted_at"),
        F.max_by("unid", F.struct("arrived_at", "unid")).alias("third_unit"),
        ((F.count("*") == _UNITS_FOR_ALERT) & ~F.bool_and("known")).alias("is_new"),
    )
    return calls.filter("is_new").drop("is_new")
