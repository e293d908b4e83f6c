"""Expressions for wall-clock timestamps and their compact string format, ``yyyyMMddHHmmss``.

Dispatch timestamps have no time zone. Several Spark date functions convert through the session
time zone and shift values that fall in a daylight saving gap, so these expressions avoid them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_DIGITS = 14
_EPOCH = datetime(1970, 1, 1)


def time_literal(time: datetime) -> str:
    """Format a ``datetime`` as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{time.isoformat()}'"


def to_ntz_timestamp(time: datetime | Column | str) -> Column:
    """Return a ``TIMESTAMP_NTZ`` expression for a ``datetime``, column or column name."""
    if isinstance(time, datetime):
        return F.expr(time_literal(time))
    return F.col(time) if isinstance(time, str) else time


def to_interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def time_cutoff(as_of: datetime | Column | str, lookback: timedelta) -> Column:
    """Return the start of the ``lookback`` window that ends at ``as_of``."""
    return to_ntz_timestamp(as_of) - to_interval(lookback)


def format_compact(time: datetime | Column | str) -> Column:
    """Format a timestamp as a 14-digit string that sorts chronologically."""
    return F.translate(
        F.substring(to_ntz_timestamp(time).cast("string"), 1, 19), "- :", ""
    )


def parse_compact(column: str) -> Column:
    """Parse the first 14 characters of a string column as a timestamp, or null if invalid."""
    digits = f"substr(`{column}`, 1, {COMPACT_DIGITS})"
    fields = [(5, "-"), (7, "-"), (9, " "), (11, ":"), (13, ":")]
    fields_sql = ", ".join(
        f"'{separator}', substr(`{column}`, {start}, 2)" for start, separator in fields
    )
    # Fast path: for years >= 1000, a numeric comparison validates the digits faster than a regex.
    is_well_formed = (
        f"try_cast({digits} AS BIGINT) >= {10 ** (COMPACT_DIGITS - 1)} "
        f"OR `{column}` RLIKE '^(?!0000)[0-9]{{{COMPACT_DIGITS}}}'"
    )
    timestamp_sql = (
        f"try_cast(concat(substr(`{column}`, 1, 4), {fields_sql}) AS TIMESTAMP_NTZ)"
    )
    return F.expr(f"IF({is_well_formed}, {timestamp_sql}, NULL)")


def _elapsed_seconds(
    start: datetime | Column | str, end: datetime | Column | str
) -> Column:
    return (to_ntz_timestamp(end) - to_ntz_timestamp(start)).cast("decimal(18,6)")


def seconds_between(
    start: datetime | Column | str, end: datetime | Column | str
) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor(_elapsed_seconds(start, end)).cast("long")


def ceil_periods_between(
    start: datetime, end: Column | str, period: timedelta
) -> Column:
    """Count the periods from ``start`` to ``end``, rounding up with microsecond precision."""
    return F.ceil(
        _elapsed_seconds(start, end) / _elapsed_seconds(start, start + period)
    ).cast("long")


def period_index(time: datetime | Column | str, period: timedelta) -> Column:
    """Return the index of the epoch-aligned, fixed-length period that contains ``time``."""
    return F.floor(seconds_between(_EPOCH, time) / period.total_seconds())


def ceil_period_index(time: datetime | Column | str, period: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``time``."""
    return -F.floor(seconds_between(time, _EPOCH) / period.total_seconds())


def period_start(index: Column, period: timedelta) -> Column:
    return to_ntz_timestamp(_EPOCH) + to_interval(period) * index


def bisect_conditions(conditions: Sequence[str]) -> Column:
    """Return the index of the first true SQL condition, or ``len(conditions)`` if none is true.

    Uses binary search, so once a condition is true, all later ones must be true as well.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({conditions[mid]}, {build_search_sql(low, mid)}, {build_search_sql(mid + 1, high)})"

    return F.expr(build_search_sql(0, len(conditions)))


def bisect_times(column: str, sorted_times: Sequence[datetime]) -> Column:
    """Return the first index in ascending ``sorted_times`` at or after the column's value."""
    return bisect_conditions(
        [f"`{column}` <= {time_literal(time)}" for time in sorted_times]
    )
