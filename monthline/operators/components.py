"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path graph converges
in a number of iterations logarithmic in its length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.operators.lookup import skew_aware_join
from monthline.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``leader``, its component's smallest node.

    Leaders have no row of their own.
    """
    edges = _orient_edges(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").filter("one != other")
    return pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS leader"
    ).distinct()


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("leader").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges, "leader"), "node", "left", ["leader"]
    )
    return _orient_edges(joined.select("node", F.coalesce("least", "leader")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, "node")
    return _orient_edges(
        min_neighbours.union(
            edges.join(min_neighbours, "node").select("leader", "least")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a leader has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, leader, false) AS (node, follows)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("follows").alias("follows"), F.count("*").alias("n")
    )
    return degrees.filter("follows AND n > 1").isEmpty()
