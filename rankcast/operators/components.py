"""Connected components of a graph stored as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, its component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so even a long chain converges in few passes. Neighbours are aggregated,
    never collected, and the number of edges never grows. Self-loops are ignored.
    """
    oriented_df = materialize(_orient_edges(edges_df.toDF("a", "b")))
    while not _has_converged(oriented_df):
        oriented_df = materialize(_small_star(_large_star(oriented_df)))
    return oriented_df.selectExpr(
        "explode(array(high, low)) AS node", "low AS root"
    ).distinct()


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    return oriented_df.distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return edges_df.join(min_neighbours_df, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), "high")
    return _orient_edges(
        joined_df.selectExpr("if(low = least, high, low) AS a", "least AS b")
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.groupBy("high").agg(F.expr("min(low) AS least")))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
