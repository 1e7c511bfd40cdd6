"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A chain of n
nodes takes about log n iterations, the number of edges never grows, and adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import join_skewed
from tillhouse.session import materialize, supersede


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Root nodes and isolated nodes are omitted.
    """
    node_cols = edge_list.columns
    oriented_edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = materialize(oriented_edges.filter("high > low").distinct())
    while not _has_converged(edges):
        edges = supersede(edges, _small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour and reconnect its other smaller neighbours to that neighbour."""
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_skewed(edges, _min_neighbours(edges), "high", "left")
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: any node with a smaller neighbour has no other neighbour."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.bool_or(F.col("end") == "high").alias("has_smaller"),
            F.count("*").alias("neighbours"),
        )
        .filter("has_smaller AND neighbours > 1")
        .isEmpty()
    )
