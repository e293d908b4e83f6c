"""Audit replicas of WARC archives using Merkle trees.

The leaves of an archive's tree are the SHA-256 digests of its records as stored. The next level has
one node per offset range in which a record starts, and each higher level merges adjacent ranges.
Replicas are compared from the root down, descending only into nodes that differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveboard.llm.documents import map_batches
from liveboard.llm.warc import open_archive, segments
from liveboard.sources.scratch import keeping, materialize

_LEAVES_PER_BATCH = 10_000
_ROOT_WIDTH = 1 << 62
_LEAF_SCHEMA = "replica string, archive string, node long, length long, record_id string, digest string"


def audit_replicas(
    archives: DataFrame,
    replicas: Sequence[str],
    widths: Sequence[int] = (1 << 16, 32, 32),
) -> DataFrame:
    """Find the offsets at which the ``replicas`` of each archive differ.

    ``archives`` has the columns ``replica``, ``archive``, and either ``content`` or ``path``.
    ``widths`` gives the size in bytes of the lowest ranges, then the fan-out of each higher level.

    The result has at least one row per archive and replica, with its ``root`` digest and a
    ``verdict``. The expected record at each offset is decided by majority vote among the replicas
    that have the archive.

    - "intact" and "absent" apply to the whole archive;
    - "altered", "missing" and "unexpected" mean that the record at ``offset`` differs from the
      majority's, exists in the majority but not in this replica, or the reverse, respectively;
    - "disputed" means that the replicas differ at ``offset`` and there is no majority.

    ``length`` and ``record_id`` come from the expected record, falling back to the actual one. Rows
    from unlisted replicas or with a null name are ignored. Null content is treated as an empty file,
    and duplicate rows count once. If a replica has different files with the same name, the maximum
    digest at each offset is used.
    """
    # A parent's ID is its child's ID divided by the level width. A leaf's ID is its byte offset.
    widths = [*widths, _ROOT_WIDTH]
    valid_archives = archives.filter(
        F.col("replica").isin(list(replicas)) & F.col("archive").isNotNull()
    )

    with keeping(archives.sparkSession) as persist:
        levels = [persist(_leaves(valid_archives))]
        for width in widths:
            levels.append(persist(_build_parent_nodes(levels[-1], width)))
        roots = levels.pop()
        replica_set = F.sort_array(F.collect_set("replica")).alias("holders")
        archive_replicas = roots.groupBy("archive").agg(replica_set)
        nodes = roots.join(archive_replicas, "archive")
        for level, width in zip(reversed(levels), reversed(widths), strict=True):
            children = level.withColumn("parent", F.expr(f"node div {width}"))
            nodes = children.join(
                persist(_find_mismatched_nodes(nodes)), ["archive", "parent"]
            )
        return materialize(
            _build_report(archive_replicas, roots, _findings(nodes), replicas)
        )


def _leaves(archives: DataFrame) -> DataFrame:
    def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for replica, archive, source in zip(*batch.columns, strict=True):
                with open_archive(source.as_py()) as file:
                    segment_iter = segments(file)
                    while chunk := list(islice(segment_iter, _LEAVES_PER_BATCH)):
                        key_columns = (
                            pa.repeat(name, len(chunk)) for name in (replica, archive)
                        )
                        yield *key_columns, *zip(*chunk, strict=True)

    source_col = "content" if "content" in archives.columns else "path"
    return map_batches(
        archives.select("replica", "archive", source_col), hash_records, _LEAF_SCHEMA
    )


def _build_parent_nodes(nodes: DataFrame, width: int) -> DataFrame:
    children = F.sort_array(F.collect_set(F.struct("node", "digest")))
    serialized = F.transform(
        children, lambda child: F.concat_ws(":", child["node"], child["digest"])
    )
    parents = nodes.groupBy(
        "replica", "archive", F.expr(f"node div {width}").alias("parent")
    )
    digests = parents.agg(F.sha2(F.array_join(serialized, ","), 256))
    return digests.toDF("replica", "archive", "node", "digest")


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return, as ``parent``, the nodes that are missing or differ in any copy of the archive."""
    is_mismatch = F.expr(
        "size(collect_set(digest)) > 1 OR count(*) < size(holders) AS differs"
    )
    compared = nodes.groupBy("archive", "holders", "node").agg(is_mismatch)
    return compared.filter("differs").selectExpr("archive", "holders", "node AS parent")


def _findings(leaves: DataFrame) -> DataFrame:
    """Classify mismatches by majority vote at each offset. A missing record also counts as a vote."""
    replica_leaf_sql = "array_max(filter(leaves, leaf -> leaf.replica = replica))"
    offset_window = Window.partitionBy("archive", "offset")
    verdict_sql = (
        "CASE WHEN 2 * most.votes <= size(holders) THEN 'disputed'"
        " WHEN found.digest <=> expected.digest THEN NULL"
        " WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'"
        " ELSE 'altered' END AS verdict"
    )
    return (
        leaves.groupBy("archive", F.col("node").alias("offset"))
        .agg(
            F.first("holders").alias("holders"),
            F.collect_set(F.struct("digest", "length", "record_id", "replica")).alias(
                "leaves"
            ),
        )
        .withColumn("replica", F.explode("holders"))
        .withColumn("found", F.expr(replica_leaf_sql))
        .withColumn(
            "votes",
            F.expr("count(*) OVER (PARTITION BY archive, offset, found.digest)"),
        )
        .withColumn("most", F.max(F.struct("votes", "found")).over(offset_window))
        .withColumn(
            "expected", F.expr("IF(2 * most.votes > size(holders), most.found, NULL)")
        )
        .selectExpr(
            "archive",
            "replica",
            verdict_sql,
            "offset",
            "coalesce(expected, found).length AS length",
            "coalesce(expected, found).record_id AS record_id",
            "expected.digest AS expected_digest",
            "found.digest AS found_digest",
        )
        .filter("verdict IS NOT NULL")
    )


def _build_report(
    archive_replicas: DataFrame,
    roots: DataFrame,
    findings: DataFrame,
    replicas: Sequence[str],
) -> DataFrame:
    join_keys = ["archive", "replica"]
    replica_names = F.lit(sorted(set(replicas))).cast("array<string>")
    default_verdict = F.when(F.col("root").isNull(), "absent").otherwise("intact")
    return (
        archive_replicas.select("archive", F.explode(replica_names).alias("replica"))
        .join(roots.selectExpr(*join_keys, "digest AS root"), join_keys, "left")
        .join(findings, join_keys, "left")
        .withColumn("verdict", F.coalesce("verdict", default_verdict))
    )
