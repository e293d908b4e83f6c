"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from liveboard.schemas import TABLES
from liveboard.sources.tables import create_small_table
from liveboard.statements import load_statement


def at(clock: str) -> datetime:
    """Return the given time of day on the extract date (2024-01-01)."""
    return datetime.fromisoformat(f"2024-01-01 {clock}")


def compact(clock: str, suffix: str = "CS") -> str:
    return f"{at(clock):%Y%m%d%H%M%S}{suffix}"


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named dispatch table's schema. Missing columns are null."""
    schema = TABLES[name]
    return create_small_table(
        spark, ([row.get(column) for column in schema.names] for row in records), schema
    )


def write_tables(source_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every source table to a directory as Parquet. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, source_dir / f"{name}.parquet")
    return str(source_dir)


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Count the occurrences of each row tuple, using all columns if none are given."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(*(data[name].to_pylist() for name in columns or data.column_names))
    )


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(source_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{path}'")
        return connection.sql(load_statement(name)).to_arrow_table()


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        to_multiset(actual) - to_multiset(expected),
        to_multiset(expected) - to_multiset(actual),
    ) == (Counter(), Counter())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
