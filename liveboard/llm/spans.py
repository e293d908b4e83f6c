"""Document spans, as rows of ``doc_id`` and the UTF-8 byte offsets ``start`` and ``stop``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveboard.llm.documents import map_batches, iter_text_chunks, to_utf8_bytes
from liveboard.llm.lookups import attach_spans
from liveboard.operators.joins import union_all
from liveboard.sources.scratch import Materializer

SPAN_COLUMNS = ("doc_id", "start", "stop")


class CandidateSpans(NamedTuple):
    """Candidate ``spans`` from a hash-based search that still need verifying against the text."""

    spans: DataFrame
    # Takes the candidate spans with their ``text`` and returns the verified spans.
    confirm: Callable[[DataFrame], DataFrame]


def verify_candidates(
    docs: DataFrame, searches: Sequence[CandidateSpans], materializer: Materializer
) -> DataFrame:
    """Return the verified spans of all searches, using a single join with the documents."""
    candidates = union_all(
        search.spans.select(*SPAN_COLUMNS, F.lit(search_id).alias("search"))
        for search_id, search in enumerate(searches)
    )
    excerpts = materializer(_extract_excerpts(docs, materializer(candidates)))
    return union_all(
        search.confirm(excerpts.filter(F.col("search") == search_id)).select(
            *SPAN_COLUMNS
        )
        for search_id, search in enumerate(searches)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_stop, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("opened", F.max("opening").over(window))
        .groupBy("doc_id", "opened")
        .agg(F.max("stop"))
        .toDF(*SPAN_COLUMNS)
    )


def _extract_excerpts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"]):
                spans = batch["spans"][rows]
                doc_indices = pc.list_parent_indices(spans).to_numpy()
                starts, stops, search_ids = (
                    field.to_numpy() for field in spans.flatten().flatten()
                )
                locations = zip(
                    doc_indices.tolist(), starts.tolist(), stops.tolist(), strict=True
                )
                excerpts = [
                    texts[doc_idx][start:stop] for doc_idx, start, stop in locations
                ]
                yield batch["doc_id"][rows].to_numpy()[
                    doc_indices
                ], starts, stops, search_ids, excerpts

    docs_with_spans = attach_spans(
        docs.select("doc_id", to_utf8_bytes("text").alias("text")), candidates, "inner"
    )
    schema = "doc_id long, start int, stop int, search int, text binary"
    return map_batches(docs_with_spans, slice_texts, schema).withColumn(
        "text", F.col("text").cast("string")
    )
