"""Compute connected components of an edge list with alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hailgrid.llm.frames import settle, with_group_aggregates


def smallest_connected(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    Root nodes are omitted. Both steps preserve connectivity and reattach nodes to progressively
    smaller neighbours until the graph is a star forest, which takes a few iterations even for long
    chains (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = id_pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = settle(edges.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(
        edges.selectExpr("stack(2, node, root, root, node) AS (hub, other)")
    )
    larger_neighbours = neighbours.filter("other > hub")
    return larger_neighbours.selectExpr(
        "other AS node", "least(hub, smallest) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges.toDF("hub", "other"))
    new_edges = neighbours.selectExpr(
        "IF(other = smallest, hub, other) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _with_min_neighbour(neighbours: DataFrame) -> DataFrame:
    min_neighbour = F.min("other").alias("smallest")
    return with_group_aggregates(
        neighbours, ["hub"], [min_neighbour], spread_by="other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has only the edge to its root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    degree_checks = endpoints.groupBy("id").agg(
        expr("any(hangs) AND count(*) > 1 AS tangled")
    )
    return degree_checks.filter("tangled").count() == 0
