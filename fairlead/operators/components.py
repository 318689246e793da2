"""Connected components by alternating star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and the number of iterations is logarithmic in the length of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from fairlead.operators.skew import MIN_BUSY_ROWS, HotKeys, busy_keys, salted_join
from fairlead.storage.folders import checkpoint, columnar_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the smallest node of its ``component``.

    Args:
        links: Two non-null columns holding the endpoints of each undirected edge.

    Returns:
        One row for every node except the smallest of each component.
    """
    src, dst = links.columns
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("other")
    )
    edges = checkpoint(edges.filter("node != other").distinct())
    while True:
        num_unconverged, max_degree = _convergence_stats(edges)
        if not num_unconverged:
            return edges.withColumnRenamed("other", "component")
        hot_keys = (
            busy_keys(_symmetrize_edges(edges), "node")
            if max_degree >= MIN_BUSY_ROWS
            else None
        )
        edges = columnar_checkpoint(_small_star(_large_star(edges, hot_keys), hot_keys))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Return the number of nodes that are neither a star's root nor a leaf, and the max degree."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("count(*) AS degree"), expr("bool_or(other < node) AS has_smaller"))
        .selectExpr("count_if(has_smaller AND degree > 1)", "max(degree)")
        .first()
    )


def _with_smallest_neighbour(edges: DataFrame, busy: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("smallest")
    )
    return salted_join(edges, min_neighbours, ["node"], busy)


def _large_star(edges: DataFrame, busy: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_smallest_neighbour(_symmetrize_edges(edges), busy)
    return neighbours.filter("other > node").selectExpr(
        "other AS node", "smallest AS other"
    )


def _small_star(edges: DataFrame, busy: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_neighbour(edges, busy)
        .selectExpr("IF(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )
