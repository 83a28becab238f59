"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.joins import hot_key_join
from sunledger.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(a, b)`` with the minimum node id in its ``component``.

    The minimum node itself and isolated nodes are omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path of n nodes converges in about
    log n iterations, versus n for label propagation. Joins on high-degree nodes are salted.
    """
    directed_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    directed_edges = checkpoint(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(
            _small_star(checkpoint(_large_star(directed_edges).distinct()))
        )
    return directed_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = edges.selectExpr("stack(2, high, low, low, low) AS (low, other)")
    min_neighbours = neighbours.groupBy("low").agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
    return hot_key_join(edges, min_neighbours, ["low"], "degree", ["high"]).selectExpr(
        "high", "least AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )
    joined = hot_key_join(edges, min_neighbours, ["high"], "degree", ["low"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_high").alias("has_lesser")
    )
    return degrees.where("has_lesser AND degree > 1").isEmpty()
