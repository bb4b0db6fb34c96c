"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.frames import store, with_group_aggregates


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between `node` and `other`, label each `node` with its `component`, the smallest reachable node.

    Component roots are omitted. A path of n nodes takes about log n iterations, and every step is materialized.
    """
    edges = store(
        pairs.where("node != other")
        .selectExpr("greatest(node, other) AS high", "least(node, other) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        neighbours = with_group_aggregates(
            symmetric_edges, ["node"], ["other"], lowest=F.min("other")
        )
        # Large-star: connect each larger neighbour of a node to the smallest node in its neighbourhood.
        edges = store(
            neighbours.where("other > node").selectExpr(
                "other AS high", "least(node, lowest) AS low"
            )
        )
        # Small-star: connect a node and all its smaller neighbours to the smallest of them.
        smaller_neighbours = with_group_aggregates(
            edges, ["high"], ["low"], lowest=F.min("low")
        )
        edges = store(
            smaller_neighbours.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    violations = (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
    )
    return violations.count() == 0
