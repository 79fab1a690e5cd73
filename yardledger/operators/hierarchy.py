"""Traversal of parent-child hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, lit

from yardledger.operators.joins import lookup_join
from yardledger.runtime import materialize


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Return all ``(node, ancestor)`` pairs, given one ``(node, parent)`` row per node.

    Each node is its own ancestor at ``distance`` 0, and dangling parent references are ignored.
    Each iteration doubles the distance covered. On a cycle, traversal stops once no pairs are new.
    """
    edges = materialize(parents.toDF("node", "ancestor"))
    valid_edges = lookup_join(
        edges, edges.selectExpr("node AS ancestor"), "ancestor", "left_semi"
    )
    paths = edges.selectExpr("node", "node AS ancestor", "0 AS distance").unionByName(
        valid_edges.withColumn("distance", lit(1))
    )
    depth = 1
    while True:
        observation = Observation()
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            expr("min(distance) AS distance")
        )
        paths = materialize(
            shortest_paths.observe(observation, expr("max(distance) AS distance"))
        )
        if observation.get["distance"] != depth:
            return paths
        frontier = paths.filter(f"distance = {depth}").selectExpr(
            "node", "ancestor AS via"
        )
        extensions = paths.filter("distance > 0").selectExpr(
            "node AS via", "ancestor", f"distance + {depth} AS distance"
        )
        paths = paths.unionByName(
            lookup_join(frontier, extensions, "via", "inner").drop("via")
        )
        depth *= 2
