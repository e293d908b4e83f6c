"""Forest roots and connected components, in a number of iterations logarithmic in path length.

Each iteration is materialized to the shared scratch directory, which truncates lineage and survives
executor loss. Only the final result is retained there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liveboard.operators.joins import lookup_join, union_all
from liveboard.sources.scratch import Materializer, keeping, materialize


def find_forest_roots(links: DataFrame) -> DataFrame:
    """Resolve (``node``, ``parent``) links, one per node, to (``node``, ``root``, ``depth``).

    Uses pointer jumping: each iteration points a node at its ancestor's ancestor, doubling the
    distance covered. Resolved nodes drop out of later iterations, so the root of a large tree does
    not become a hot key.
    """
    with keeping(links.sparkSession) as checkpoint:
        return materialize(_run_pointer_jumping(links, checkpoint))


def _run_pointer_jumping(links: DataFrame, checkpoint: Materializer) -> DataFrame:
    unresolved = checkpoint(
        links.selectExpr("node", "parent AS root", "1L AS depth", "false AS settled")
    )
    resolved_dfs = [unresolved.filter("settled")]
    unresolved_count = unresolved.count()
    while unresolved_count:
        ancestors = union_all([unresolved, *resolved_dfs]).selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        updated = checkpoint(
            lookup_join(unresolved, ancestors, ["root"]).selectExpr(
                "node",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.settled, true) AS settled",
            )
        )
        resolved_dfs.append(updated.filter("settled"))
        unresolved = updated.filter("NOT settled")
        unresolved_count, previous_count = unresolved.count(), unresolved_count
        if unresolved_count == previous_count:
            raise ValueError("the parent links contain a cycle")
    return union_all(resolved_dfs).drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) assignments for the undirected edges (``a``, ``b``).

    A component's ID is its smallest node, which is omitted from the output. Each iteration links
    every node to its smallest neighbor and contracts the resulting trees to their roots, so the
    edge count never grows and only edges between different trees carry over.
    """
    with keeping(edges.sparkSession) as checkpoint:
        return materialize(_contract_graph(edges, checkpoint))


def _contract_graph(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    root_mappings = []
    edges = checkpoint(_canonicalize_edges(edges))
    while not edges.isEmpty():
        links = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _run_pointer_jumping(links, checkpoint).select(
            "node", F.col("root").alias("component")
        )
        root_mappings.append(roots)
        edges = checkpoint(
            _canonicalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)
            )
        )

    components = (
        root_mappings.pop() if root_mappings else edges.toDF("node", "component")
    )
    for roots in reversed(root_mappings):
        components = checkpoint(
            _relabel_nodes(roots, "component", components).unionByName(components)
        )
    return components


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, components.toDF(column, "_component"), [column])
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        df.columns
    )
