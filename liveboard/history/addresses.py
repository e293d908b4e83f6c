"""Current and point-in-time addresses of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.history.units import filter_timed_statuses
from liveboard.operators.aggregates import max_row_per_group
from liveboard.operators.filters import (
    empty_to_null,
    filter_code,
    filter_complete,
    filter_current,
)
from liveboard.operators.joins import lookup_join, union_all
from liveboard.operators.sequences import as_of_join
from liveboard.schemas import DISPATCHED, STREET_ADDRESS, UNIT_CALL_KEY


def current_addresses(locations_df: DataFrame) -> DataFrame:
    """Return the versions flagged current. An event should have one, but may have zero or many."""
    return empty_to_null(filter_current(locations_df, "curent"))


def get_latest_addresses(addresses_df: DataFrame) -> DataFrame:
    """Return the latest street address for each event, by arrival time."""
    latest_df = max_row_per_group(
        addresses_df, ["eid"], ["arrived_at", *STREET_ADDRESS]
    )
    return latest_df.select("eid", *STREET_ADDRESS)


def get_addresses_at_dispatch(
    unit_history_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return the address as of each unit's dispatch, and whether the final address differs."""
    trip_key = [*UNIT_CALL_KEY, "unid"]
    statuses_df = filter_timed_statuses(
        filter_code(unit_history_df, "unit_status", DISPATCHED), trip_key
    )
    dispatches_df = statuses_df.select(
        *trip_key, F.col("status_at").alias("dispatched_at")
    ).distinct()
    addresses_df = empty_to_null(filter_complete(locations_df, ["eid"]))
    address_struct = F.struct(*STREET_ADDRESS)

    versions_df = addresses_df.select(
        "eid", F.col("arrived_at").alias("dispatched_at"), address_struct.alias("known")
    )
    sizing_df = union_all(
        [filter_code(unit_history_df, "unit_status", DISPATCHED), locations_df]
    )
    joined_df = as_of_join(
        dispatches_df,
        versions_df,
        ["eid"],
        "dispatched_at",
        "known",
        sized_by=sizing_df,
    )
    final_addresses_df = get_latest_addresses(addresses_df).select(
        "eid", address_struct.alias("final")
    )
    return lookup_join(joined_df, final_addresses_df, ["eid"]).select(
        *trip_key,
        "dispatched_at",
        "known.*",
        (F.col("known") != F.col("final")).alias("corrected"),
    )
