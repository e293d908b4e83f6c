"""Pipeline that turns raw documents into packed training sequences. Part of ``liveboard.llm``.

Each stage takes a Spark session, the previous stage's output documents, and the source table
directory. All stages except the last preserve the input columns. Handling of null, empty and
duplicate rows is documented on the operator that each stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.llm.decontamination import drop_contaminated
from liveboard.llm.encoding import resolve_vocabulary_path
from liveboard.llm.jaccard import drop_near_duplicates
from liveboard.llm.packing import tokenize_and_split, pack_pieces
from liveboard.llm.quality import drop_low_quality
from liveboard.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    TOKENIZER,
    quality_model,
    read_corpus_table,
)
from liveboard.llm.substrings import drop_repeats
from liveboard.sources.scratch import keeping, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank and low-quality documents using a classifier trained on labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group (0.8 Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate paragraphs and passages, and recompute ``n_chars`` if present."""
    deduped_df = drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    chunks_df = tokenize_and_split(
        docs, resolve_vocabulary_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with keeping(spark) as materializer:
        for stage in filter_stages:
            docs = materializer(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
