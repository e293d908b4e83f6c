"""Table readers that enforce the declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from liveboard.schemas import SOURCES, TABLES
from liveboard.session import run_concurrently
from liveboard.settings import Settings


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


class Sources(NamedTuple):
    """The four source tables of the dispatch system."""

    agency_events: DataFrame
    locations: DataFrame
    comment_lines: DataFrame
    unit_history: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Sources:
        return Sources(*(transform(df) for df in self))


def _is_same_type(found: DataType, declared: DataType) -> bool:
    return found == declared


def check_schema(
    table_name: str,
    found: StructType,
    declared: StructType,
    is_compatible: Callable[[DataType, DataType], bool] = _is_same_type,
) -> None:
    """Raise a ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in found}
    errors = []
    for field in declared:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not is_compatible(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual} instead of {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def scan_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read the declared columns from a Parquet path or a catalog table or view.

    The stored schema is validated first, because Spark would fill a missing column with nulls.
    """
    if "/" not in source:
        df = spark.table(source)
        check_schema(source, df.schema, schema)
        return df.select(schema.names)
    check_schema(source, spark.read.parquet(source).schema, schema)
    return spark.read.schema(schema).parquet(source).selectExpr(schema.names)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return scan_table(spark, f"{folder}/{name}.parquet", TABLES[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return list(
        run_concurrently(spark, partial(read_table, spark, folder), names).values()
    )


def read_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(*read_tables(spark, folder, *Sources._fields))


def read_catalog_sources(spark: SparkSession, settings: Settings) -> Sources:
    """Read the sources from the Spark catalog, using the table or view names in ``settings``."""
    return Sources(
        *(scan_table(spark, settings.name_of(name), TABLES[name]) for name in SOURCES)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
