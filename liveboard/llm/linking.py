"""Link similar texts that share a bucket, such as a prefix n-gram or a MinHash band.

The filters produce no false negatives. Each candidate pair that passes them is verified once
against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liveboard.llm.documents import map_batches
from liveboard.llm.lookups import broadcast_if_small
from liveboard.operators.graphs import connected_components
from liveboard.operators.joins import lookup_join
from liveboard.sources.scratch import Materializer

_BITMAP_COLUMNS = [f"bits{i}" for i in range(8)]
MEMBER_SCHEMA = "node long, text binary, size long, suffix long, " + ", ".join(
    f"{name} long" for name in _BITMAP_COLUMNS
)
# Buckets are salted into blocks of about this many members to spread the join across tasks.
_BLOCK_MEMBERS = 500
# A graph with at most this many edges takes under 100 MB and is processed in a single task.
_MAX_LINKS_PER_TASK = 1_000_000


def compute_bitmaps(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitmap columns from each member's distinct hashes and hash count.

    Hashes are split into 512 bins, and each bit stores the parity of one bin's count. The Hamming
    distance between two bitmaps is therefore a lower bound on the size of the symmetric difference.
    """
    bitmaps = np.zeros((len(_BITMAP_COLUMNS), len(counts)), np.uint64)
    column_indices = ((hashes >> 6) % len(_BITMAP_COLUMNS)).astype(np.intp)
    np.bitwise_xor.at(
        bitmaps,
        (column_indices, np.repeat(np.arange(len(counts)), counts)),
        1 << (hashes & 63),
    )
    return bitmaps.view(np.int64)


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0, up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def suffices(self, overlap: str, size_sum: str) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets of combined size ``size_sum``."""
        numerator, denominator = self.ratio
        return F.expr(
            f"{numerator + denominator} * ({overlap}) >= {numerator} * ({size_sum})"
        )

    def filters(self) -> Column:
        """Build a predicate for whether members ``x`` and ``y`` could share enough shingles.

        Each filter uses an upper bound on their overlap, assuming that no shingles are shared
        before a member's ``position`` or outside its last ``suffix`` shingles.
        """
        size_sum = "x.size + y.size"
        hamming_distance = " + ".join(
            f"bit_count(x.{name} ^ y.{name})" for name in _BITMAP_COLUMNS
        )
        length_filter = self.suffices("least(x.size, y.size)", size_sum)
        position_filter = self.suffices(
            "least(x.size - x.position, y.size - y.position)", size_sum
        )
        suffix_filter = self.suffices(
            f"(x.suffix + y.suffix - ({hamming_distance})) div 2", size_sum
        )
        return length_filter & position_filter & suffix_filter

    def overlap(self, left_col: str, right_col: str) -> Column:
        """Compute the intersection (``shared``) and union (``total``) sizes of two texts' shingles."""
        shingle_words = self.shingle_words

        def to_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
            words = text.as_py().lower().split()
            return set(
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                )
            )

        def count_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            sizes = np.zeros((2, len(left_texts)), np.int64)
            for row, (x, y) in enumerate(
                zip(map(to_shingles, left_texts), map(to_shingles, right_texts))
            ):
                shared = len(x & y)
                sizes[:, row] = shared, len(x) + len(y) - shared
            return pa.StructArray.from_arrays(list(sizes), ["shared", "total"])

        return F.arrow_udf(count_overlap, "shared long, total long")(
            left_col, right_col
        )


@dataclass(frozen=True)
class BucketJoin:
    """A self-join of materialized ``postings`` on ``bucket``.

    ``postings`` has the columns ``bucket``, ``node``, ``position`` and ``rank``. A lower rank means
    that a member is more likely to be similar to the rest of its bucket. ``members`` has one
    ``MEMBER_SCHEMA`` row per node.
    """

    postings: DataFrame
    members: DataFrame
    similarity: Similarity
    keep: Materializer

    def links(self) -> DataFrame:
        """Return all similar pairs that share a bucket: ``a`` < ``b``, ``shared`` and ``total``."""
        singletons = self.members.selectExpr("node", "size", "node AS component")
        return self._verify(self.keep(self._pairs_across(singletons, least_members=2)))

    def components(self) -> DataFrame:
        """Return the connected components of ``links()`` without generating all pairs in a group.

        The first pass compares each member with two leaders of its bucket, which connects a group
        of near-duplicates in a linear number of comparisons. The second pass compares all pairs
        still in different components. Only those pairs can change the result, so it is exact.
        """
        leader_pairs = self.keep(self._pairs_with_leaders())
        links = self._verify(leader_pairs)
        components = find_components(links, self.keep)
        nodes = self.members.select("node", "size").join(components, "node", "left")
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        # Skip two-member buckets: their only pair includes a leader, so the first pass covered it.
        remaining_pairs = self._pairs_across(nodes, least_members=3).join(
            leader_pairs, ["a", "b"], "left_anti"
        )
        new_links = self._verify(self.keep(remaining_pairs))
        return (
            components
            if new_links.isEmpty()
            else find_components(links.union(new_links), self.keep)
        )

    def _pairs_with_leaders(self) -> DataFrame:
        # The best-ranked member may be an outlier, so also pick a leader by hash, which is likely
        # to belong to the majority.
        rank_leader = F.min(
            F.struct(F.col("rank").cast("long").alias("by"), "node", "position")
        )
        hash_leader = F.min(
            F.struct(F.xxhash64("node").alias("by"), "node", "position")
        )
        leaders = self.postings.groupBy("bucket").agg(
            F.array(rank_leader, hash_leader).alias("leaders")
        )
        member_sql = "struct(node, position)"
        leader_sql = "struct(leader.node, leader.position)"
        pairs = (
            lookup_join(self.postings.drop("rank"), leaders, ["bucket"])
            .selectExpr("node", "position", "explode(leaders) AS leader")
            .filter("node != leader.node")
            .selectExpr(
                f"least({member_sql}, {leader_sql}) AS x",
                f"greatest({member_sql}, {leader_sql}) AS y",
            )
            .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
            .agg(F.min("x.position").alias("in_a"), F.min("y.position").alias("in_b"))
        )
        features = self.members.select(
            "node", F.struct("size", "suffix", *_BITMAP_COLUMNS)
        )
        for node_col, side in (("a", "x"), ("b", "y")):
            pairs = lookup_join(pairs, features.toDF(node_col, side), [node_col])
            pairs = pairs.withColumn(
                side, F.col(side).withField("position", F.col(f"in_{node_col}"))
            )
        return pairs.filter(self.similarity.filters()).select("a", "b")

    def _pairs_across(self, nodes: DataFrame, least_members: int) -> DataFrame:
        """Return candidate pairs from different components that share a bucket and pass the filters.

        Members of a bucket's largest component are left off the probe side, so they are never
        compared with each other. Members that fail the positional filter even against the bucket's
        smallest set are pruned before the join.
        """
        labeled_postings = lookup_join(self.postings.drop("rank"), nodes, ["node"])
        agg_exprs = (
            "sum(n) AS n",
            "max(struct(n, component)) AS most",
            "min(smallest) AS smallest",
        )
        mixed_buckets = (
            labeled_postings.groupBy("bucket", "component")
            .agg(F.count("*").alias("n"), F.min("size").alias("smallest"))
            .groupBy("bucket")
            .agg(*map(F.expr, agg_exprs))
            .filter(f"n >= {least_members} AND n > most.n")
            .withColumn("blocks", F.ceil(F.col("n") / _BLOCK_MEMBERS))
            .selectExpr("bucket", "most.component AS main", "smallest", "blocks")
        )
        can_match = self.similarity.suffices("size - position", "size + smallest")
        candidates = (
            lookup_join(labeled_postings, mixed_buckets, ["bucket"], "inner")
            .filter(can_match)
            .drop("smallest")
        )
        candidates = self.keep(
            lookup_join(candidates, self.members.drop("text", "size"), ["node"])
        )
        probe_side = candidates.filter("component != main").selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        index_side = candidates.selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
        join_condition = F.expr(
            "x.bucket = y.bucket AND x.block = y.block AND x.component != y.component"
            " AND (y.component = y.main OR x.node < y.node)"
        )
        return (
            probe_side.alias("x")
            .join(
                index_side.alias("y").hint("merge"),
                join_condition & self.similarity.filters(),
            )
            .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
            .distinct()
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        text_pairs = pairs
        for node_col in ("a", "b"):
            texts = self.members.select("node", "text").toDF(
                node_col, f"text_{node_col}"
            )
            node_ids = broadcast_if_small(
                pairs.select(node_col).distinct(), sized_by=pairs
            )
            texts = texts.join(node_ids, node_col, "left_semi")
            text_pairs = lookup_join(text_pairs, texts.hint("merge"), [node_col])
        sizes = self.similarity.overlap("text_a", "text_b").alias("sizes")
        overlaps = self.keep(
            text_pairs.select("a", "b", sizes).select("a", "b", "sizes.*")
        )
        numerator, denominator = self.similarity.ratio
        return overlaps.filter(f"{denominator} * shared >= {numerator} * total")


def find_components(
    links: DataFrame, keep: Materializer, max_task_links: int = _MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return connected components (``node``, ``component``) of materialized edges (``a``, ``b``).

    Each component is identified by its minimum node, which is omitted from the output. Graphs with
    more than ``max_task_links`` edges use distributed graph contraction instead of a single task.
    """
    links = links.select("a", "b")
    if links.count() > max_task_links:
        return connected_components(links)
    return keep(
        map_batches(links.coalesce(1), _label_components, "node long, component long")
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[parent] != nodes
    yield nodes[is_non_root], nodes[parent][is_non_root]
