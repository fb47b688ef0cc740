import math
from collections import defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.results import assert_rows
from wordspan.llm import queries
from wordspan.llm.neighbours import build_index, search

SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    rows: list, vectors: np.ndarray, query_vectors: dict[int, np.ndarray], k: int = 5
) -> float:
    """Validate the count, order and scores of each query's results, and return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results_by_query, num_hits = defaultdict(list), 0
    for row in sorted(rows):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == sorted(query_vectors)
    for query_id, results in results_by_query.items():
        similarities = (
            unit_vectors
            @ query_vectors[query_id]
            / np.linalg.norm(query_vectors[query_id])
        )
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert results == sorted(results, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in results] == pytest.approx(
            [similarities[row.vec_id] for row in results], abs=1e-12
        )
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-similarities.round(12), kind="stable")
            if vec_id != query_id
        ][:k]
        num_hits += len(set(true_neighbours) & {row.vec_id for row in results})
    return num_hits / (k * len(query_vectors))


def test_recall_on_sample_data(spark, large_dir):
    rows = sorted(
        brute_force.table(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    query_vectors = {vec_id: vectors[vec_id] for vec_id in range(0, len(vectors), 50)}
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, large_dir).collect(),
            vectors,
            query_vectors,
        )
        >= 0.95
    )


def test_nn_descent_improves_sparse_graph_with_heavily_duplicated_vector(
    table_of, without_broadcasts
):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((6000, 16))
    vectors[::3] = vectors[0]
    df = table_of(enumerate(vectors.tolist()), SCHEMA)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = {
        n: np.argsort(-(unit_vectors @ unit_vectors[n]))[1] for n in range(1, 6000, 6)
    }

    def compute_graph_recall(index) -> float:
        node_by_id = dict(index.rows.select("vec_id", "node").collect())
        adjacency = dict(index.neighbourhoods.select("owner", "members").collect())
        assert len(adjacency) == 4001 and max(map(len, adjacency.values())) <= 24
        return np.mean(
            [
                node_by_id[nearest_id] in adjacency[node_by_id[n]]
                for n, nearest_id in nearest_ids.items()
            ]
        )

    index = build_index(df, degree=12)
    assert (
        compute_graph_recall(build_index(df, degree=12, passes=0))
        < 0.95
        < compute_graph_recall(index)
    )
    query_vectors = {n: vectors[n] for n in range(0, 6000, 200)} | {
        -n: rng.standard_normal(16) for n in range(1, 31)
    }
    result_df = search(
        index,
        table_of([(n, vector.tolist()) for n, vector in query_vectors.items()], SCHEMA),
        k=5,
        beam=48,
    )
    assert (
        validate_and_compute_recall(result_df.collect(), vectors, query_vectors) >= 0.95
    )


def test_distinguishes_near_duplicate_vectors(table_of):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((2000, 16))
    vectors[:1500] = vectors[0] * rng.uniform(0.5, 2, (1500, 1)) + 1e-4 * vectors[:1500]
    df = table_of(enumerate(vectors.tolist()), SCHEMA)
    result_df = search(
        build_index(df), df.filter("vec_id < 1500 AND vec_id % 50 = 0"), k=5
    )
    assert (
        validate_and_compute_recall(
            result_df.collect(), vectors, {n: vectors[n] for n in range(0, 1500, 50)}
        )
        == 1
    )


def test_recall_on_high_dimensional_clusters_with_distance_concentration(table_of):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((5, 768))[
        rng.integers(5, size=3020)
    ] + 0.7 * rng.standard_normal((3020, 768))
    query_vectors = {n: vectors[n] for n in [*range(0, 3000, 50), *range(3000, 3020)]}
    index = build_index(table_of(enumerate(vectors[:3000]), SCHEMA))
    assert (
        validate_and_compute_recall(
            search(index, table_of(query_vectors.items(), SCHEMA), k=5).collect(),
            vectors[:3000],
            query_vectors,
        )
        >= 0.95
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(
    table_of, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 3.0]),
        (3, [2.0, 0.0]),
        (4, [1.0, 0.0]),
        (5, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [0.0, 0.0, 0.0],
    ]
    df = table_of(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])], SCHEMA
    )
    result_df = search(build_index(df), df.filter("vec_id = 1 OR vec_id >= 10"), k=5)
    assert_rows(
        result_df, [(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, 0.0), (1, 4, 5, -1.0)]
    )


def test_treats_vectors_of_different_dimensions_as_zero_padded(table_of):
    rng = np.random.default_rng(5)
    dims = rng.choice([3, 8, 9, 12], 900, p=[0.1, 0.7, 0.1, 0.1])
    padded = rng.standard_normal((900, 12)) * (np.arange(12) < dims[:, None])
    df = table_of([(n, padded[n, :dim].tolist()) for n, dim in enumerate(dims)], SCHEMA)
    results = search(build_index(df), df.filter("vec_id % 10 = 0"), k=5).collect()
    assert (
        validate_and_compute_recall(
            results, padded, {n: padded[n] for n in range(0, 900, 10)}
        )
        >= 0.99
    )
    assert (
        {dims[row.vec_id] for row in results}
        == {dims[row.query_id] for row in results}
        == {3, 8, 9, 12}
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_handles_at_most_one_distinct_vector(table_of, copies):
    df = table_of([(n, [3.0, 4.0]) for n in range(copies)], SCHEMA)
    result_df = search(build_index(df, passes=1), df, k=5)
    assert_rows(result_df, [(0, 1, 1, 1.0), (1, 1, 0, 1.0)] if copies == 2 else [])
