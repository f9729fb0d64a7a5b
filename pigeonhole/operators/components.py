"""Connected components.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of
a chain, the number of edges never grows, and no node's neighbours are collected in a single task.
Edges are directed from ``high`` to ``low``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pigeonhole.operators.joins import lookup_join
from pigeonhole.operators.staging import materialize_as_table


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour, as ``least``, of each node that has a smaller neighbour."""
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    edges_by_low = edges.select("high", F.col("low").alias("node"))
    joined = lookup_join(edges_by_low, _min_neighbours(edges), ["node"], "left")
    return joined.selectExpr(
        "high", "coalesce(least, node) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    edges_by_high = edges.withColumnRenamed("high", "node")
    return lookup_join(edges_by_high, _min_neighbours(edges), ["node"]).selectExpr(
        "if(low = least, node, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given links between nodes ``a`` and ``b``.

    The root is the minimum node in the component. Roots have no output row of their own.
    """
    oriented = links.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize_as_table(oriented.distinct())
    while True:
        next_edges = _small_star(_large_star(edges))
        deduplicated = next_edges.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges = materialize_as_table(deduplicated)
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
