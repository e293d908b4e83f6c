"""Shared helpers for operators on document DataFrames (``doc_id``, ``text``)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liveboard.llm.words import counts_to_offsets

# Process texts in chunks of about this size so that the working arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None):
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONF, "4m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONF)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns and dropping rows with a null ID.

    Among duplicates, the row whose text sorts last is kept. Only duplicate rows are shuffled.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    rows = valid_docs.select("doc_id", F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id").agg(max_row)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, never splitting a text."""
    chunk_ids = (
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*chunk_starts, len(texts)]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a sequence of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    kernel: Callable[..., Sequence],
    schema: str,
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel(texts, doc_ids, *numeric_cols)``, which returns columns, to document chunks."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            texts, *other_columns = batch.columns
            for row_slice, chunk in iter_text_chunks(texts):
                yield kernel(
                    chunk, *(column[row_slice].to_numpy() for column in other_columns)
                )

    return map_batches(
        docs.select(to_utf8_bytes("text").alias("text"), "doc_id", *numeric_cols),
        process_batches,
        schema,
    )


def apply_text_kernel(
    text: Column | str,
    kernel: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a text column as an Arrow UDF, producing one value per row."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return F.arrow_udf(process_batch, result_type)(to_utf8_bytes(text))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an ``array<long>`` column from flattened 64-bit values and row offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))
