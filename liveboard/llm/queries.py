"""Jobs that run the operators with production parameters on a directory of ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.llm.decontamination import find_contamination
from liveboard.llm.encoding import resolve_vocabulary_path
from liveboard.llm.jaccard import find_similar_groups
from liveboard.llm.linking import Similarity
from liveboard.llm.packing import tokenize_and_split, pack_pieces
from liveboard.llm.quality import QualityModel, fit_quality, quality_score
from liveboard.llm.search import quantize, top_inner_products
from liveboard.llm.substrings import remove_duplicate_spans
from liveboard.llm.urls import UrlRule, fit_url_model, classify_urls
from liveboard.llm.word_pieces import count_tokens, load_vocabulary

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout set, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Fit the classifier on ``labels.quality``, excluding the holdout set."""
    labels = read_corpus_table(spark, source_dir, "labels").filter(~_is_held_out())
    docs = read_corpus_table(spark, source_dir, "documents")
    return fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_score(spark, quality_model(spark, source_dir))
    docs = read_corpus_table(spark, source_dir, "documents")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return find_similar_groups(docs, Similarity(shingle_words=3, threshold=0.9)).drop(
        "class_id"
    )


def deduplicated_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that occur in an earlier document."""
    return remove_duplicate_spans(read_corpus_table(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matched items."""
    docs = read_corpus_table(spark, source_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, source_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    docs = read_corpus_table(spark, source_dir, "documents")
    pieces = tokenize_and_split(
        docs, resolve_vocabulary_path(tokenizer), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_counts(
    spark: SparkSession, source_dir: str, vocabulary: str = WORD_PIECES
) -> DataFrame:
    """Count the words, subword tokens and unknown words in each document."""
    docs = read_corpus_table(spark, source_dir, "documents")
    with_counts = count_tokens(
        docs, load_vocabulary(resolve_vocabulary_path(vocabulary))
    )
    return with_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantized to 1/256."""
    embeddings = read_corpus_table(spark, source_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a model fit on the labelled URLs."""
    classified = classify_urls(pages, URL_RULES, fit_url_model(labelled_urls))
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")
