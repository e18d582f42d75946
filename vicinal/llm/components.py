"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count or collects a node's adjacency list, so high-degree nodes are
safe, and long chains converge in a logarithmic number of iterations. Each iteration is
checkpointed.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vicinal.plans.joins import lookup_join
from vicinal.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that has an edge to another node.

    Each component is identified by its smallest node. ``edges`` must have two columns of the same
    orderable type. Edge direction, duplicate edges, self-loops and edges with a null endpoint are
    ignored.
    """
    canonical_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links = canonical_edges.where("high != low")
    steps = cycle((_large_star, _small_star))
    while True:
        links = materialize(links.distinct())
        nodes = materialize(_with_smallest_neighbour(links))
        if nodes.where("unsettled").count() == 0:
            return nodes.selectExpr("node", "smallest AS component")
        links = next(steps)(links, nodes)


def _with_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour, including itself, and flag unconverged nodes.

    A node has converged if it is the centre of a star, or a leaf with one edge to a smaller node.
    """
    endpoints = links.selectExpr("explode(array(high, low)) AS node", "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"),
        expr("min(low) < node AND count(*) > 1").alias("unsettled"),
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(
        links, nodes.selectExpr("node AS low", "smallest"), "low", "high"
    )
    return joined_df.selectExpr("high", "smallest AS low")


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        links, nodes.selectExpr("node AS high", "smallest"), "high", "low"
    )
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )
