"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.grouped import with_group_aggregates
from landfall.session import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", {"least": (F.min, "other")})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("other", "node")))
    larger_neighbours = symmetric_edges.where(F.col("other") > F.col("node"))
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), F.col("least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    node_roles = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("other", F.lit(False))
    )
    degrees = node_roles.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.where(F.col("is_child") & (F.col("edges") > 1)).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of an integer edge list to its `root`, the minimum id in its component.

    The number of iterations is logarithmic in the length of the longest path, and each iteration is
    materialized. No task ever collects a node's adjacency list.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("other")
    )
    edges = materialize(
        oriented_edges.where(F.col("node") != F.col("other")).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")).distinct(), "edges"
        )
    return edges.withColumnRenamed("other", "root")
