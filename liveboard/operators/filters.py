"""Projections and row filters.

The filters compare raw columns with literals, so they are pushed down to the Parquet scan. Apply
them before ``empty_to_null``, which wraps every string column in an expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from liveboard.functions.text import matches_any_rule
from liveboard.functions.times import format_compact, parse_compact, time_cutoff
from liveboard.schemas import CURRENT
from liveboard.settings import DenyRule


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def project_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null, as the dispatch database does. Whitespace is preserved."""
    return df.selectExpr(
        *(
            (
                f"IF(`{name}` = '', NULL, `{name}`) AS `{name}`"
                if _is_string_column(df, name)
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def is_complete(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a predicate that is true if no column is null or empty, otherwise false or null."""
    conditions = (
        f"`{name}` " + ("!= ''" if _is_string_column(df, name) else "IS NOT NULL")
        for name in columns
    )
    return F.expr(" AND ".join(conditions))


def filter_complete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where none of ``columns`` is null or empty."""
    return df.filter(is_complete(df, columns))


def filter_code(df: DataFrame, column: str, value: str | int) -> DataFrame:
    """Keep rows where ``column`` exactly equals ``value``, including case and padding."""
    return df.filter(F.col(column) == value)


def filter_current(df: DataFrame, flag_column: str) -> DataFrame:
    """Keep the row versions that ``flag_column`` marks as current."""
    return filter_code(df, flag_column, CURRENT)


def filter_recent(
    df: DataFrame, column: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Keep rows later than ``as_of - lookback``, with no upper bound.

    String columns are compared lexicographically with the 14-digit cutoff. A value at the cutoff
    second therefore passes only if it has a suffix, and a malformed value passes if it sorts after
    the cutoff.
    """
    cutoff = time_cutoff(as_of, lookback)
    return df.filter(
        F.col(column)
        > (format_compact(cutoff) if _is_string_column(df, column) else cutoff)
    )


def filter_valid_time(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Keep rows where ``column`` parses as a timestamp, and add the result as ``output_column``."""
    # Use explode to stop Spark pushing the filter below the projection and parsing each value twice.
    parsed_time = F.explode(F.array(parse_compact(column)))
    return df.withColumn(output_column, parsed_time).filter(
        F.col(output_column).isNotNull()
    )


def filter_denylist(df: DataFrame, column: str, rules: Iterable[DenyRule]) -> DataFrame:
    """Drop rows whose text is null, empty or matched by a deny rule. No text is masked."""
    text = F.col(column)
    return df.filter((text != "") & ~matches_any_rule(text, rules))
