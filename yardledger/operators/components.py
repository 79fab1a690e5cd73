"""Connected components of large graphs.

Implements the large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). In practice, the number of iterations is logarithmic in the graph
size. Between iterations, each task also contracts the edges in its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from yardledger.operators.joins import lookup_join
from yardledger.runtime import materialize

# Number of Arrow batches contracted at a time. Bounds task memory.
_BATCHES_PER_CONTRACTION = 200


def with_group_id(df: DataFrame, member_col: str, value_col: str) -> DataFrame:
    """Add ``group_id``, the smallest member transitively connected through shared values.

    Members must be integers. Each is linked only to the smallest member for each of its values, so
    even a widely shared value produces just one edge per member. ``df`` is read several times.
    """
    min_members = df.groupBy(value_col).agg(F.min(member_col).alias("root"))
    edges = lookup_join(df, min_members, value_col, "inner").selectExpr(
        f"{member_col} AS node", "root"
    )
    roots = connected_components(edges).toDF(member_col, "group_id")
    return lookup_join(df, roots, member_col).withColumn(
        "group_id", coalesce("group_id", member_col)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` must have two bigint columns. Root nodes have no row of their own in the result.
    """
    current_edges = edges.toDF("node", "root").filter("node != root")
    while True:
        current_edges = materialize(
            current_edges.distinct().mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        )
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), "node", "inner")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    node_status = endpoints.groupBy("id").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each node points to the minimum of its local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.concatenate(
            [batch[side].to_numpy() for side in (0, 1) for batch in chunk]
        )
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        edges = indexes.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_leaf = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
