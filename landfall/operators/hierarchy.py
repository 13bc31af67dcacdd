"""Operators for parent-child hierarchies stored as adjacency lists."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.basics import or_default
from landfall.operators.joins import join_parents
from landfall.session import materialize_measured


def lineages(
    nodes: DataFrame, node_id: str, parent: Column, label: Column
) -> DataFrame:
    """Compute each node's `lineage`: the `(id, label)` pairs on the path from its root to the node.

    Roots have a null `parent`. Nodes that cannot reach a root because of a cycle or a missing
    ancestor are dropped.

    Uses pointer jumping: each iteration prepends the lineage of the highest known ancestor, doubling
    the resolved path length, so 12 levels take 4 iterations and 1,000 take 10. Each iteration is
    materialized to shared storage, and the join is salted to handle ancestors with many descendants.
    """
    initial_lineage = F.array(
        F.struct(F.col(node_id).alias("id"), label.alias("label"))
    )
    paths_df = nodes.select(
        node_id, parent.alias("above"), initial_lineage.alias("lineage")
    )
    prev_rooted_count = None
    while True:
        ancestors_df = paths_df.toDF("above", "higher", "upper_lineage")
        extended_df = join_parents(paths_df, ancestors_df, ["above"], [node_id]).select(
            node_id,
            F.col("higher").alias("above"),
            F.concat("upper_lineage", "lineage"),
        )
        paths_df, counts = materialize_measured(
            paths_df.where(F.isnull("above")).union(extended_df),
            "lineages",
            rooted=F.count_if(F.isnull("above")),
            climbing=F.count("above"),
        )
        # If no new node reached a root in this iteration, the remaining nodes never will.
        if not counts["climbing"] or counts["rooted"] == prev_rooted_count:
            return paths_df.where(F.isnull("above")).drop("above")
        prev_rooted_count = counts["rooted"]


def flatten_hierarchy(
    nodes: DataFrame, node_id: str, parent: Column, name_col: str, separator: str = "\\"
) -> DataFrame:
    """Return `parent`, `root`, `depth` (0 for roots) and name `path` for nodes reachable from a root."""
    lineage = F.col("lineage")
    return lineages(nodes, node_id, parent, or_default(name_col, "")).select(
        node_id,
        F.try_element_at(lineage, F.lit(-2))["id"].alias("parent"),
        lineage[0]["id"].alias("root"),
        (F.size(lineage) - 1).alias("depth"),
        F.array_join(lineage["label"], separator).alias("path"),
    )


def roll_up(
    nodes: DataFrame,
    node_id: str,
    parent: Column,
    facts: DataFrame,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `facts`, which must have at most one row per node, over each node's subtree.

    Each node in a subtree contributes one row, with nulls if it has no facts. Rows are partially
    aggregated before the shuffle, so a root receives one partial result per task.
    """
    return (
        lineages(nodes, node_id, parent, F.lit(True))
        .join(facts, node_id, "left")
        .withColumn(node_id, F.explode("lineage.id"))
        .groupBy(node_id)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
