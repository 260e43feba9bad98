"""Distributed connected components for graphs too large for a single machine.

Each iteration sets every node's parent to its smallest neighbour, performs one round of pointer
jumping, and reattaches all other edges to the parents (Liu and Tarjan 2019). The edge count never
grows, and a path of n nodes converges in about log n iterations. Minima are aggregated map-side and
materialized before being joined back, so Spark's skew join can split a high-degree node's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tensortables.sources.storage import Store


def connected_components(edges: DataFrame, materialize: Store) -> DataFrame:
    """Return (node, root) for each non-root node of the graph with edges (a, b).

    ``root`` is the component's smallest node. Self-loops and edges with null endpoints are ignored.
    """
    while True:
        canonical_edges = materialize(
            edges.filter("a != b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )
        nodes = materialize(_get_non_root_nodes(canonical_edges))
        if nodes.filter("unsettled").isEmpty():
            return canonical_edges.toDF("node", "root")
        parents = nodes.select("node", "pointer")
        edges = (
            canonical_edges.join(parents.toDF("high", "high_pointer"), "high")
            .join(parents.toDF("low", "low_pointer"), "low", "left")
            .selectExpr(
                "if(low = high_pointer, high, high_pointer) AS a",
                "coalesce(low_pointer, low) AS b",
            )
        )


def _get_non_root_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a smaller neighbour, flagging those of degree > 1 as ``unsettled``."""
    adjacency_df = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    nodes = adjacency_df.groupBy("node").agg(
        F.min("neighbour").alias("pointer"), (F.count("*") > 1).alias("unsettled")
    )
    return nodes.filter("pointer < node")
