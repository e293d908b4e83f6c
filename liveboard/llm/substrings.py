"""Substring deduplication: remove repeated text from all but the first document containing it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.llm.documents import small_batches, deduplicate_by_doc_id, to_utf8_bytes
from liveboard.llm.linking import Similarity
from liveboard.llm.lookups import attach_spans
from liveboard.llm.paragraphs import find_paragraph_candidates
from liveboard.llm.passages import find_passage_candidates
from liveboard.llm.spans import verify_candidates, merge_spans
from liveboard.sources.scratch import keeping, materialize


def remove_duplicate_spans(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Return each document's ``doc_id``, deduplicated ``text``, ``n_cut_words`` and ``cuts``.

    Paragraphs of at least ``min_words`` words are clustered by MinHash banding, which finds a pair
    at the threshold with probability ``recall`` and more similar pairs almost surely. The first
    paragraph of each cluster, by id and then position, is kept. Paragraph matching misses passages
    embedded in other text, so an exact match also removes any ``min_words`` consecutive words that
    appear in a document with a smaller id. Shorter duplicates are kept.

    ``cuts`` lists ``start`` and ``stop`` as UTF-8 byte offsets into the original text. Texts with
    nothing to remove, including null and empty ones, are returned unchanged. Input rows are first
    passed through ``deduplicate_by_doc_id``, and other columns are ignored.
    """
    deduped_df = _apply_span_removal(docs, similarity, min_words, recall)
    return deduped_df.select("doc_id", "text", "n_cut_words", "cuts")


def drop_repeats(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Return ``docs`` with the text from ``remove_duplicate_spans``, dropping those it empties."""
    deduped_df = _apply_span_removal(docs, similarity, min_words, recall).filter(
        "n_cut_words = 0 OR text != ''"
    )
    return deduped_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _apply_span_removal(
    docs: DataFrame, similarity: Similarity, min_words: int, recall: float
) -> DataFrame:
    if min_words < similarity.shingle_words:
        raise ValueError("min_words must be at least the length of a shingle")
    spark = docs.sparkSession
    docs = deduplicate_by_doc_id(docs)
    with small_batches(spark), keeping(spark) as materializer:
        passages = find_passage_candidates(docs, min_words, materializer)
        paragraphs = find_paragraph_candidates(
            docs, similarity, min_words, recall, materializer
        )
        spans = materialize(
            merge_spans(verify_candidates(docs, [paragraphs, passages], materializer))
        )

    nested_df = docs.select("doc_id", F.struct("*").alias("row"))
    docs_with_spans = attach_spans(nested_df, spans, "left")
    affected_text = F.when(F.col("spans").isNotNull(), to_utf8_bytes("row.text"))
    return docs_with_spans.withColumn(
        "cut", _remove_spans_udf(affected_text, "spans")
    ).select(
        "doc_id",
        "row",
        F.coalesce(F.col("cut.rest").cast("string"), "row.text").alias("text"),
        F.col("cut.n_words").alias("n_cut_words"),
        F.coalesce("spans", F.array()).alias("cuts"),
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove spans from text, keeping the whitespace on whichever side has more line breaks."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    parts, trailing_ws = [], b""
    for start, stop in zip(boundaries[0::2], boundaries[1::2], strict=True):
        segment = text[start:stop]
        if content := segment.strip():
            leading_ws = segment[: len(segment) - len(segment.lstrip())]
            if parts or start == 0:
                parts.append(
                    max(leading_ws, trailing_ws, key=lambda ws: ws.count(b"\n"))
                )
            parts.append(content)
            trailing_ws = segment[len(leading_ws) + len(content) :]
    return b"".join(parts) + text[len(text.rstrip()) :] if parts else b""


def _remove_spans_udf(text_col: Column, spans_col: str) -> Column:
    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned_texts, removed_counts = [], []
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True):
            offsets = [(span["start"], span["stop"]) for span in spans or ()]
            cleaned_texts.append(_remove_spans(text, offsets) if offsets else None)
            removed_counts.append(
                sum(len(text[start:stop].split()) for start, stop in offsets)
            )
        columns = [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(removed_counts, pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["rest", "n_words"])

    # Marked nondeterministic so Spark does not duplicate the UDF call into a filter on its result.
    return F.arrow_udf(
        remove_from_batch, "rest binary, n_words long"
    ).asNondeterministic()(text_col, spans_col)
