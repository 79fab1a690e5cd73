"""Approximate nearest neighbour search using a small index of 2-stable random projections.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Under ``m`` Gaussian projections, the ratio of a pair's
projected to true squared distance is chi-square with ``m`` degrees of freedom. A kd-tree yields
candidates in order of projected distance, and each is verified on the original vectors. The search
stops once any point as close as the current k-th would have been seen with the required confidence.

The top of the kd-tree partitions the rows: each of its leaves is a *region* of the projected space,
and an oversized region is hash-partitioned by id into several *shards*. Tasks build the rest of the
tree, one shard at a time. A query first searches one shard of its own region. Those results set a
distance bound, which is used to prune the remaining shards before they are searched.
Queries are deduplicated by vector, which avoids a quadratic self-join among identical vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod, sqrt, struct, xxhash64

from yardledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from yardledger.llm.columns import with_computed
from yardledger.llm.kd_tree import BoxTree, KdTree, Splits, squared_norms
from yardledger.operators.joins import lookup_join
from yardledger.operators.ranking import top_n_per_group
from yardledger.runtime import materialize

_VERIFY_BATCH_SIZE = 512
_VISIT_BATCH_SIZE = 1 << 18
_MIN_SAMPLED_PER_REGION = 16


@dataclass(frozen=True)
class ProjectionSearch:
    """Search settings. Each true neighbour is found with probability at least ``confidence``.

    Attributes:
        shard_rows: Approximate maximum number of rows that a task indexes at once.
        block_queries: Approximate maximum number of queries that a task runs against one shard.
        sample_rows: Maximum number of rows sampled to fit the region boundaries. All rows are then
            assigned to regions, and all count towards the region sizes and bounding boxes.
    """

    projections: int = 12
    confidence: float = 0.95
    seed: int = 0
    shard_rows: int = 32_768
    min_shards: int = 16
    block_queries: int = 8_192
    sample_rows: int = 262_144

    def directions(self, dimension: int) -> np.ndarray:
        """Return the Gaussian projection matrix for vectors of the given dimension."""
        return np.random.default_rng(self.seed).standard_normal(
            (dimension, self.projections)
        )

    def horizon(
        self, projected: np.ndarray, bound: np.ndarray | float
    ) -> np.ndarray | float:
        """Return the projected squared distance cutoff for finding points within ``bound``."""
        # Add a tolerance so that identical vectors are all found despite projection rounding error.
        return self._quantile * bound + 1e-24 * np.square(projected).sum(axis=-1)

    @cached_property
    def _quantile(self) -> float:
        return chi_square_quantile(self.confidence, self.projections)


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    search: ProjectionSearch = ProjectionSearch(),
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours in ``corpus`` for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the
    Euclidean distance in double precision, and ties go to the smaller id. A query never matches
    the row with its own id or a vector of another length. If it has fewer than ``k`` candidates,
    all are returned. A row is dropped if its id is NULL, or its vector is NULL, empty or zero or
    has a NULL or non-finite component. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are ignored, and an empty input returns no rows.
    """
    valid_queries = materialize(_clean_vectors(queries, vec_id, vector))
    distinct_queries = valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
    points, query_points = (
        materialize(_with_projections(df, search))
        for df in (_clean_vectors(corpus, vec_id, vector), distinct_queries)
    )
    # Fetch one extra neighbour because self-matches are filtered out below.
    neighbours = _search_shards(points, query_points, k + 1, search)
    id_map = lookup_join(
        valid_queries,
        query_points.selectExpr("vector", "id AS query_id"),
        "vector",
        "inner",
    )
    candidates = lookup_join(id_map.drop("vector"), neighbours, "query_id", "inner")
    nearest = top_n_per_group(
        candidates.filter("vec_id != id"), ["id"], ["score", "vec_id"], k
    )
    return nearest.selectExpr("id AS query_id", "position AS rank", "vec_id", "score")


def _search_shards(
    points: DataFrame, queries: DataFrame, k: int, search: ProjectionSearch
) -> DataFrame:
    """Find each query's ``k`` nearest points, searching its own shard first and then others."""
    shard_map = ShardMap(points, search)
    points = shard_map.place(points)
    queries = shard_map.place(queries)
    initial_matches = materialize(
        _search(points, queries.withColumn("bound", lit(math.inf)), k, search)
    )
    bounds = initial_matches.groupBy(col("query_id").alias("id")).agg(
        expr(f"if(count(*) = {k}, max(square), NULL) AS bound")
    )
    bounded = lookup_join(queries, bounds, "id").fillna(math.inf, "bound")
    other_matches = _search(
        points, materialize(shard_map.further_visits(bounded)), k, search
    )
    candidates = initial_matches.union(other_matches).withColumn(
        "score", sqrt("square")
    )
    nearest = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", "vec_id", "score")


class ShardMap:
    """The top of the kd-tree: each region's boundaries, bounding box and shards.

    Its size is bounded by ``sample_rows``, regardless of the number of points.
    """

    def __init__(self, points: DataFrame, search: ProjectionSearch) -> None:
        self._search = search
        self._splits = splits = _fit_splits(points, search)

        def assign_regions(projected: pa.Array) -> list:
            return [splits.leaves_of(_to_matrix(projected))]

        assigned = with_computed(
            points, col("projected"), "region bigint", lambda: assign_regions
        )
        axes = [col("projected")[axis] for axis in range(search.projections)]
        region_stats = assigned.groupBy("region").agg(
            F.count("*"), array(*map(F.min, axes)), array(*map(F.max, axes))
        )
        sizes = np.ones(splits.leaf_count, np.int64)
        lows, highs = (
            np.full((len(sizes), len(axes)), fill) for fill in (math.inf, -math.inf)
        )
        for region, *stats in region_stats.collect():
            sizes[region], lows[region], highs[region] = stats
        self._boxes = BoxTree(lows, highs)
        self._shard_counts = -(-sizes // search.shard_rows)
        self._first_shards = lengths_to_offsets(self._shard_counts)

    def place(self, points: DataFrame) -> DataFrame:
        """Assign each point a ``shard`` within its region by hashing its id."""

        def assign_shards(batch: pa.StructArray) -> list:
            regions = self._splits.leaves_of(_to_matrix(batch.field("projected")))
            hashes = splitmix64(batch.field("id").to_numpy().view(np.uint64)).view(
                np.int64
            )
            return [self._first_shards[regions] + hashes % self._shard_counts[regions]]

        return with_computed(
            points, struct("projected", "id"), "shard bigint", lambda: assign_shards
        )

    def further_visits(self, queries: DataFrame) -> DataFrame:
        """Return a row for each other ``shard`` that may hold a point within a query's ``bound``."""

        def find_shards(batch: pa.StructArray) -> list:
            projected = _to_matrix(batch.field("projected"))
            cutoffs = self._search.horizon(projected, batch.field("bound").to_numpy())
            query_indices, regions = self._boxes.within(projected, cutoffs)
            counts = self._shard_counts[regions]
            offsets = lengths_to_offsets(counts)[
                np.searchsorted(query_indices, np.arange(len(batch) + 1))
            ]
            return [
                list_array(concat_ranges(self._first_shards[regions], counts), offsets)
            ]

        source = struct("projected", "bound")
        size = (
            self._search.projections * _VISIT_BATCH_SIZE // int(self._first_shards[-1])
        )
        routed = with_computed(
            queries, source, "reached array<bigint>", lambda: find_shards, size
        )
        return routed.selectExpr(
            "id", "vector", "bound", "explode(array_remove(reached, shard)) AS shard"
        )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        shape, half = degrees / 2, value / 2
        term = math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        total = 0.0
        while total + term > total:
            total, shape = total + term, shape + 1
            term *= half / shape
        return total

    low, high = 0.0, 4.0 * degrees + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _clean_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = df.select(
        col(vec_id).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    valid = typed.filter(
        "id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> abs(double(x)) < double('Infinity'))"
    )
    return valid.groupBy("id").agg(F.min("vector").alias("vector"))


def _with_projections(points: DataFrame, search: ProjectionSearch) -> DataFrame:
    def project(vectors: pa.Array) -> list:
        lengths = vectors.value_lengths().to_numpy()
        projected = np.empty((len(vectors), search.projections))
        for length in np.unique(lengths):
            mask = lengths == length
            projected[mask] = _to_matrix(vectors.filter(mask)) @ search.directions(
                length
            )
        return [
            list_array(
                projected.ravel(), np.arange(len(vectors) + 1) * search.projections
            )
        ]

    return with_computed(
        points, col("vector"), "projected array<double>", lambda: project
    )


def _fit_splits(points: DataFrame, search: ProjectionSearch) -> Splits:
    """Split a sample until each region is expected to fit one shard or has too few sampled rows."""
    count = points.count()
    fraction = min(1.0, 2 * search.sample_rows / max(count, 1))
    # Downsample before the limit so that each task does not send a full sample of its own.
    downsampled = points.filter(pmod(xxhash64("id"), 1 << 40) < fraction * (1 << 40))
    sample = (
        downsampled.orderBy(F.hash("id"), "id")
        .limit(search.sample_rows)
        .select("projected")
    )
    projected = sample.toArrow()["projected"].combine_chunks()
    if not len(projected):
        return KdTree(np.zeros((1, search.projections))).splits
    num_regions = max(search.min_shards, math.ceil(count / search.shard_rows))
    leaf_size = max(_MIN_SAMPLED_PER_REGION, math.ceil(len(projected) / num_regions))
    return KdTree(_to_matrix(projected), leaf_size).splits


def _search(
    points: DataFrame, visits: DataFrame, k: int, search: ProjectionSearch
) -> DataFrame:
    """Find the ``k`` nearest points within ``bound`` for each (query, shard) pair in ``visits``.

    A shard's queries are hash-partitioned into blocks, and the shard is replicated to each block.
    """

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, search)

    block_counts = visits.groupBy("shard").agg(
        expr(f"ceil(count(*) / {search.block_queries}) blocks")
    )
    # Groups are small but compute-heavy, so data size must not determine the partition count.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_keys = ("shard", "block", "length")

    def partition_and_group(df: DataFrame, *columns: str) -> GroupedData:
        keyed = lookup_join(df, block_counts, "shard", "inner").selectExpr(
            "id", "vector", "shard", "size(vector) AS length", *columns
        )
        return keyed.repartition(num_partitions, *group_keys).groupBy(*group_keys)

    shards = partition_and_group(points, "explode(sequence(0L, blocks - 1)) AS block")
    blocks = partition_and_group(visits, "pmod(xxhash64(id), blocks) AS block", "bound")
    schema = "query_id bigint, vec_id bigint, square double"
    return shards.cogroup(blocks).applyInArrow(search_group, schema)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search: ProjectionSearch
) -> pa.Table:
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ordered = shard.sort_by("id")
        vectors, queries = (
            _to_matrix(table["vector"].combine_chunks()) for table in (ordered, block)
        )
        index = ProjectedIndex(ordered["id"].to_numpy(), vectors, search)
        for query_id, query, bound in zip(
            block["id"].to_numpy(), queries, block["bound"].to_numpy()
        ):
            ids, sq_dists = index.nearest(query, k, bound)
            matches.append((np.full(len(ids), query_id), ids, sq_dists))
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "square"]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)


class ProjectedIndex:
    """One shard's vectors, with a kd-tree over their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: ProjectionSearch
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._directions = search.directions(vectors.shape[1])
        self._tree = KdTree(vectors @ self._directions)

    def nearest(
        self, query: np.ndarray, k: int, bound: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and squared distances of the top ``k`` points verified before the cutoff.

        ``bound`` is the squared distance within which the query already has ``k`` neighbours.
        """
        ids, sq_dists = self._ids[:0], np.empty(0)
        projected_query = query @ self._directions
        cutoff = self._search.horizon(projected_query, bound)
        for indices, projected_sq_dists in self._tree.nearest_first(
            projected_query, cutoff
        ):
            for start in range(0, len(indices), _VERIFY_BATCH_SIZE):
                if projected_sq_dists[start] > cutoff:
                    return ids, sq_dists
                batch = indices[start : start + _VERIFY_BATCH_SIZE]
                batch_sq_dists = squared_norms(self._vectors[batch] - query)
                within_bound = batch_sq_dists <= bound
                if within_bound.any():
                    ids = np.append(ids, self._ids[batch[within_bound]])
                    ids, sq_dists = _top_k(
                        ids, np.append(sq_dists, batch_sq_dists[within_bound]), k
                    )
                    bound = sq_dists[-1] if len(ids) == k else bound
                    cutoff = self._search.horizon(projected_query, bound)
        return ids, sq_dists


def _top_k(
    ids: np.ndarray, sq_dists: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        mask = sq_dists <= np.partition(sq_dists, k - 1)[k - 1]
        ids, sq_dists = ids[mask], sq_dists[mask]
    order = np.lexsort((ids, sq_dists))[:k]
    return ids[order], sq_dists[order]
