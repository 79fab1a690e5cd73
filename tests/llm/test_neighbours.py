"""Tests for nearest-neighbour search, validated against brute-force results."""

import math

import numpy as np
import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpus import with_conflicting_columns
from yardledger.llm import neighbours, queries
from yardledger.llm.kd_tree import BoxTree, KdTree, squared_norms
from yardledger.llm.neighbours import (
    ProjectionSearch,
    chi_square_quantile,
    nearest_neighbours,
)

DDL = "vec_id bigint, embedding array<float>"


def make_clustered_vectors(num_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 3, (60, 32))
    return (
        centres[rng.integers(60, size=num_rows)] + rng.normal(size=(num_rows, 32))
    ).astype("f4")


def recall(result_df, vectors):
    """Validate each score and rank, then return the fraction of true neighbours found."""
    result_pdf = result_df.toPandas().sort_values(["query_id", "rank"])
    hits = []
    for query_id, rows in result_pdf.groupby("query_id"):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        assert (
            rows["rank"].tolist() == list(range(1, 11))
            and rows.score.is_monotonic_increasing
        )
        assert rows.score.tolist() == pytest.approx(distances[rows.vec_id], rel=1e-12)
        hits.append(np.isin(np.argsort(distances)[1:11], rows.vec_id))
    assert len(hits) == len(vectors[::100])
    return np.mean(hits)


@pytest.mark.parametrize("rows", [1, 9, 1000])
def test_kd_tree_yields_all_points_in_distance_order(rows):
    points = np.random.default_rng(rows).integers(9, size=(rows, 3)).astype(float)
    batches = KdTree(points, leaf_size=8).nearest_first(np.array([2.0, 3.5, 9.0]))
    indices, distances = map(np.concatenate, zip(*batches))
    assert sorted(indices) == list(range(rows))
    assert distances.tolist() == sorted(squared_norms(points - [2.0, 3.5, 9.0]))


def test_box_tree_radius_search_matches_brute_force():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 3))
    query_points = rng.normal(size=(50, 3))
    leaves = KdTree(points[:512], leaf_size=32).splits.leaves_of(points)
    assert np.bincount(leaves[:512]).tolist() == [32] * 16
    lows, highs = (
        np.array([agg_fn(points[leaves == leaf], axis=0) for leaf in range(16)])
        for agg_fn in (np.min, np.max)
    )
    squared_radii = np.append(rng.uniform(0, 1, 48), [0, math.inf])
    expected = [
        (row, leaf)
        for row, query in enumerate(query_points)
        for leaf in np.flatnonzero(
            squared_norms(query.clip(lows, highs) - query) <= squared_radii[row]
        )
    ]
    assert (
        list(zip(*BoxTree(lows, highs).within(query_points, squared_radii))) == expected
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.95, 12), (0.5, 7))
    ]
    assert quantiles == pytest.approx([3.8415, 21.0261, 6.3458], abs=1e-4)


def test_early_termination_skips_most_points(monkeypatch):
    vectors = make_clustered_vectors(6000)
    candidate_counts = []
    monkeypatch.setattr(
        neighbours,
        "squared_norms",
        lambda rows: candidate_counts.append(len(rows)) or squared_norms(rows),
    )
    index = neighbours.ProjectedIndex(
        np.arange(6000), vectors.astype(float), ProjectionSearch()
    )
    index.nearest(vectors[0], 11)
    assert sum(candidate_counts) < 1500


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors = make_clustered_vectors(6000)
    vectors_df = make_df(spark, DDL, enumerate(vectors.tolist()))
    search = ProjectionSearch(shard_rows=2500, min_shards=1, block_queries=25)
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 100 = 0"), vectors_df, 10, search
    )
    assert recall(result_df, vectors) > 0.95


@pytest.fixture
def searches(monkeypatch):
    """Record the arguments of each search pass: sharded points and query-to-shard assignments."""
    calls, original_search = [], neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: calls.append(args) or original_search(*args),
    )
    return calls


def test_shards_probed_per_query_stay_bounded_as_low_rank_data_grows(spark, searches):
    rng = np.random.default_rng(0)
    probes_per_query = []
    plane = rng.normal(size=(2, 32))
    for size in (4000, 32_000):
        vectors = (rng.uniform(size=(size, 2)) @ plane).astype("f4")
        vectors_df = make_df(spark, DDL, enumerate(vectors.tolist()))
        search = ProjectionSearch(shard_rows=300)
        result_df = nearest_neighbours(
            vectors_df.where("vec_id % 100 = 0"), vectors_df, 10, search
        )
        assert recall(result_df, vectors) > 0.95
        probes_per_query.append(searches[-1][1].count() / (size / 100))
    assert max(probes_per_query) < 3


def test_hot_vector_is_spread_across_shards_and_ties_break_by_lowest_id(
    spark, searches
):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, DDL, enumerate(vectors.tolist()))
    search = ProjectionSearch(shard_rows=200, block_queries=2, sample_rows=500)
    result_df = nearest_neighbours(
        vectors_df.where("vec_id % 300 = 297"), vectors_df, 3, search
    )
    assert sorted_rows(result_df) == [
        (q, n + 1, 3 * n, 0) for q in range(297, 3000, 300) for n in range(3)
    ]
    shard_sizes = [
        size for _, size in searches[0][0].groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 250


def test_identical_queries_are_deduplicated_and_exclude_self_matches(spark, searches):
    vectors_df = make_df(spark, DDL, [(n, [1.0, 0.0]) for n in range(500)])
    queries_df = make_df(
        spark, DDL, [(n, [1.0, -0.0 if n % 2 else 0.0]) for n in range(-1, 500)]
    )
    assert sorted_rows(nearest_neighbours(queries_df, vectors_df, 3)) == [
        (query_id, rank, vec_id, 0)
        for query_id in range(-1, 500)
        for rank, vec_id in zip((1, 2, 3), (n for n in range(4) if n != query_id))
    ]
    assert searches[0][1].count() == 1


def test_recall_on_full_table(spark, large_tables):
    rows = sorted_rows(
        queries.read_table(spark, large_tables, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    assert recall(queries.nearest_embeddings(spark, large_tables), vectors) > 0.95


def test_handles_invalid_rows_ties_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
    ]
    rows += [(11, [4.0, 5.0]), (12, [1.0, 1.0])]
    rows += [(n, [0.1, 0.2, 0.3]) for n in range(100, 3000)]
    df = with_conflicting_columns(
        make_df(spark, DDL, rows), "id", "vector", "score", "rank", "shard"
    )
    actual = sorted_rows(
        nearest_neighbours(df.where("vec_id <= 10 OR vec_id <=> 101"), df, 3)
    )
    tied_matches = [
        (101, rank, vec_id, 0) for rank, vec_id in enumerate((100, 102, 103), 1)
    ]
    assert actual == [(10, 1, 12, 0), (10, 2, 11, 5), *tied_matches]
    assert nearest_neighbours(df, df.limit(0)).isEmpty()
    assert nearest_neighbours(df.limit(0), df).isEmpty()
