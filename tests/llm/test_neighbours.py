"""Tests that search over learned partitions meets its recall target and ranks results exactly."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from regionfeed.llm import queries
from regionfeed.llm.neighbours import build_index, calibrate_probe_threshold, search
from regionfeed.llm.partition_tree import sample_vectors
from regionfeed.llm.routing import partition_graph, build_knn_graph
from tests.llm import brute_force
from tests.llm.corpus import read_table, add_text_columns
from tests.support import collect_column, create_df, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def table(spark, vectors):
    rows = vectors.items() if isinstance(vectors, dict) else vectors
    return create_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def generate_clustered_vectors(n_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.repeat(rng.normal(size=(n_clusters, 16)), cluster_size, 0) + rng.normal(
        scale=0.3, size=(n_clusters * cluster_size, 16)
    )


def collect_neighbours_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(map(tuple, result_df.collect())):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def compute_recall(neighbours_by_query: dict, vectors: dict, k: int) -> float:
    """Return mean recall@k, counting a true neighbour only if its score matches exactly."""
    hits = [
        set(top_k) & set(brute_force.find_nearest_neighbours(vectors, query_id, k))
        for query_id, top_k in neighbours_by_query.items()
    ]
    return np.mean(list(map(len, hits))) / k


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_vectors(12, 50)
    graph = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True), 10)
    partition_ids = partition_graph(graph, 6, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [100] * 6
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_meets_recall_target_with_small_sample_and_unnormalized_vectors(
    spark, block_rows
):
    points = generate_clustered_vectors(30, 50) * np.random.default_rng(1).uniform(
        0.5, 2, size=(1500, 1)
    )
    vectors = dict(enumerate(points.tolist()))
    index = build_index(table(spark, vectors), sample_rows=600, sample_rows_per_part=40)
    assert (index.tree.root.router.n_parts, sum(index.tree.root.sizes.values())) == (
        15,
        1500,
    )
    queries_df = table(spark, vectors).filter("vec_id % 5 = 0")
    actual = collect_neighbours_by_query(
        search(index, queries_df, 10, measured_queries=100, block_rows=block_rows)
    )
    assert len(actual) == 300 and compute_recall(actual, vectors, 10) >= 0.9


@pytest.fixture(scope="module")
def deep_index(spark):
    """Return vectors, a third of them identical, and their index with five partitions per router."""
    points = generate_clustered_vectors(60, 50)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    return vectors, build_index(
        table(spark, vectors), sample_rows=200, sample_rows_per_part=40
    )


def test_splits_oversized_partitions_except_for_duplicate_vectors(deep_index):
    vectors, index = deep_index
    partition_by_id = dict(collect_sorted_rows(index.vectors, "vec_id", "part"))
    assert partition_by_id.keys() == vectors.keys() and len(index.tree.levels) > 1
    assert [
        partition
        for partition, size in Counter(partition_by_id.values()).items()
        if size > 200
    ] == [partition_by_id[0]]


def test_deep_tree_meets_recall_target_while_probing_few_partitions(spark, deep_index):
    vectors, index = deep_index
    queries_df = table(spark, vectors).filter("vec_id % 10 = 0")
    actual = collect_neighbours_by_query(
        search(index, queries_df, 10, measured_queries=150, block_rows=300)
    )
    assert len(actual) == 300 and compute_recall(actual, vectors, 10) >= 0.9
    probe_threshold = calibrate_probe_threshold(
        index, sample_vectors(queries_df, 150), 10, recall=0.96
    )
    n_partitions = index.vectors.select("part").distinct().count()
    assert (
        index.tree.probe(queries_df, probe_threshold, min_rows=11).count()
        < 300 * n_partitions / 4
    )


@pytest.mark.parametrize("min_rows", [700, 10_000])
def test_probes_until_minimum_candidate_count_is_reached(spark, deep_index, min_rows):
    vectors, index = deep_index
    queries_df = table(spark, vectors).filter("vec_id < 20")
    probes_df = index.tree.probe(queries_df, min_log_chance=INFINITY, min_rows=min_rows)
    candidate_counts_df = (
        probes_df.join(index.vectors.select("part"), "part").groupBy("vec_id").count()
    )
    counts = collect_column(candidate_counts_df, "count")
    assert (
        len(counts) == 20 and min(min_rows, 3000) <= min(counts) <= max(counts) <= 3000
    )


def test_probing_all_partitions_matches_brute_force(spark, deep_index):
    vectors, index = deep_index
    queries_df = table(spark, vectors).filter("vec_id % 100 = 1")
    actual = collect_neighbours_by_query(search(index, queries_df, 60, target_recall=1))
    assert actual == {
        query_id: brute_force.find_nearest_neighbours(vectors, query_id, 60)
        for query_id in range(1, 3000, 100)
    }


def test_searches_vectors_of_different_dimensions_separately(spark):
    vectors_1d = {1: [1.0], 2: [-2.0]}
    vectors_2d = {3: [1.0, 0.0], 4: [1.0, 1.0], 5: [0.0, 2.0]}
    vectors_df = table(spark, vectors_1d | vectors_2d)
    expected = {
        query_id: brute_force.find_nearest_neighbours(vectors, query_id, 20)
        for vectors in (vectors_1d, vectors_2d)
        for query_id in vectors
    }
    assert (
        collect_neighbours_by_query(search(build_index(vectors_df), vectors_df, 20))
        == expected
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    vectors = {
        vec_id: [0.1, 0.7, 0.3] if vec_id % 3 == 0 else [-1.0, vec_id / 1000, 0.0]
        for vec_id in range(900)
    }
    queries_df = table(spark, vectors).filter("vec_id IN (0, 9, 897)")
    actual = collect_neighbours_by_query(
        search(build_index(table(spark, vectors)), queries_df, 5, block_rows=64)
    )
    assert actual == {
        query_id: brute_force.find_nearest_neighbours(vectors, query_id, 5)
        for query_id in (0, 9, 897)
    }


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-1.0, 0.5], 3: [0.0, 2.0]}
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INFINITY, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [1.0, 1.0]),
        *enumerate(edge_case_vectors, 10),
    ]
    vectors_df = add_text_columns(table(spark, rows), "part", "score")
    actual = collect_neighbours_by_query(
        search(build_index(vectors_df, sample_rows_per_part=1), vectors_df, 20)
    )
    assert actual == {
        query_id: brute_force.find_nearest_neighbours(valid_vectors, query_id, 20)
        for query_id in valid_vectors
    }


@pytest.mark.parametrize("pairs", [[], [(1, None)], [(1, [1.0])]])
def test_returns_no_results_without_candidates(spark, pairs):
    vectors_df = table(spark, pairs)
    assert collect_sorted_rows(search(build_index(vectors_df), vectors_df, 20)) == []


def test_query_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(sample_dir, "embeddings")
    }
    actual = collect_neighbours_by_query(queries.nearest_neighbours(spark, sample_dir))
    assert {query_id: len(top_k) for query_id, top_k in actual.items()} == {
        vec_id: 20 for vec_id in vectors if vec_id % 20 == 0
    }
    assert compute_recall(actual, vectors, 20) >= 0.9
