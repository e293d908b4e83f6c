"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveboard.sources.tables import create_small_table
from liveboard.statements import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "two words",
    "É é\u00a0x \x00 😀",
    "x" * 100_000,
]
# Column names that the operators use internally.
CLASHING_COLUMNS = [
    "row",
    "count",
    "n",
    "node",
    "spans",
    "cut",
    "score",
    "item",
    "component_id",
    "a.b",
]
PYTHON_NODES = ("Python", "Pandas", "Arrow")


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Create a documents DataFrame from texts (with IDs starting at 0) or (id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 1)
        )
    return words


def shingle_set(text: str | None, length: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))
    } - {()}


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def run_reference_sql(name: str, folder: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(load_statement(name)).to_arrow_table()
