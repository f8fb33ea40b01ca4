"""Tests for exact and approximate vector search against a brute-force reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from secondsale.llm import queries
from secondsale.llm.exact_search import (
    Ball,
    TopKResults,
    branch_and_bound,
    search_top_k,
)
from secondsale.llm.graph_search import GraphIndex
from secondsale.llm.pruned_graph import GraphSettings, robust_prune
from secondsale.llm.sql import EXACT_TOP_K
from secondsale.sources.literal import literal_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm import plainly

INTEGERS = "vec_id long, embedding array<long>"
DOUBLES = "vec_id long, embedding array<double>"


def recall(results, ids: np.ndarray, vectors: np.ndarray, k: int = 20) -> float:
    """Validate all scores and their order, then return mean recall@k over the query ids (multiples of 20)."""
    hits = results.toPandas().sort_values(["query_id", "rank"])
    recalls = []
    assert set(hits.query_id) == set(ids[ids % 20 == 0])
    for query_id, query_hits in hits.groupby("query_id"):
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        true_neighbours = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ][:k]
        assert (
            query_hits["rank"].tolist() == list(range(1, k + 1))
            and query_hits.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(
            query_hits.score,
            scores[np.searchsorted(ids, query_hits.vec_id)],
            rtol=1e-12,
        )
        recalls.append(len(set(query_hits.vec_id) & set(true_neighbours)) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("folder_name", ["odd_corpus", "medium_market"])
def test_exact_search_matches_reference_sql(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    assert_matches_sql(queries.exact_top_k(spark, data_dir), data_dir, EXACT_TOP_K)


def test_exact_search_handles_ties_across_three_rounds_of_shards(spark, as_if_large):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-1, 2, (400, 3)).tolist(), -200)
    )
    vectors_df = literal_table(spark, vectors.items(), INTEGERS)
    results = search_top_k(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        30,
        shard_rows=30,
        queries_per_block=8,
    )
    assert_rows(results, plainly.top_k(vectors, range(-200, 200, 20), 30))


def test_exact_search_handles_edge_case_rows(spark):
    valid_vectors = {1: [2**30 + 1, 1], 2: [2**30 + 1], 3: [], 4: [1, 1, 1]}
    edge_cases = [(4, [1, 1, 1]), (4, [5]), (None, [9]), (5, None), (6, [1, None])]
    vectors_df = literal_table(
        spark,
        [(*row, "x") for row in [*valid_vectors.items(), *edge_cases]],
        f"{INTEGERS}, score string",
    )
    assert_rows(
        search_top_k(vectors_df, vectors_df, 20),
        plainly.top_k(valid_vectors, valid_vectors, 20),
    )
    overflow_df = literal_table(spark, [(1, [2**62])], INTEGERS)
    assert_rows(
        search_top_k(overflow_df, overflow_df, 1, skip_own_id=False),
        [(1, 1, 1, 2**63 - 1)],
    )


def test_bounds_prune_distant_clusters_and_high_initial_threshold_prunes_all():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.integers(-1000, 1000, (32, 4)), 128, axis=0) + rng.integers(
        -5, 5, (4096, 4)
    )
    ids = np.arange(len(points))
    query_vectors = points[::256]
    tree = Ball.around(points, ids, leaf_rows=32)

    def run_search(kth_score: int) -> tuple[int, TopKResults]:
        top_k = TopKResults(
            np.full(len(query_vectors), kth_score),
            np.full(len(query_vectors), len(ids)),
            5,
        )
        return branch_and_bound(tree, ids, points, query_vectors, None, top_k), top_k

    n_scores, top_k = run_search(-(2**63))
    assert (top_k.scores == -np.sort(-query_vectors @ points.T)[:, :5]).all()
    assert (
        n_scores < 0.3 * len(query_vectors) * len(points) and run_search(10**9)[0] == 0
    )


def test_robust_prune_keeps_one_edge_per_direction_and_higher_alpha_adds_long_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [-3, 0], [9, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 1, 0, -1]])
    assert robust_prune(
        points, node, candidates, GraphSettings(degree=4, alphas=(1,))
    ).tolist() == [[1, 3, 0, 0]]
    assert robust_prune(
        points, node, candidates, GraphSettings(degree=4, alphas=(1, 1.2))
    ).tolist() == [[1, 3, 4, 0]]


@pytest.mark.parametrize("folder_name", ["odd_corpus", "medium_market"])
def test_graph_recall_on_full_tables(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    table = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    ).drop_null()
    vectors = np.array(table["embedding"].to_pylist(), float)
    is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    assert (
        recall(
            queries.graph_neighbours(spark, data_dir),
            table["vec_id"].to_numpy()[is_valid],
            vectors[is_valid],
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "varied lengths", "a third in one tight cluster"]
)
def test_graph_recall_on_difficult_distributions(spark, folder, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 1, (4000, 64))
    if shape == "varied lengths":
        vectors *= rng.lognormal(0, 0.7, (len(vectors), 1))
    elif shape != "uniform":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors_df = literal_table(spark, enumerate(vectors.tolist()), DOUBLES)
    GraphIndex(folder).build(vectors_df, shard_rows=2000)
    results = GraphIndex(folder).search(
        vectors_df.where("vec_id % 20 = 0"), 20, queries_per_block=100
    )
    assert recall(results, np.arange(len(vectors)), vectors) > 0.95


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_small_graph_with_edge_case_rows_returns_all_candidates(
    spark, folder, shard_rows
):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [1.0, 2.0],
        3: [-1e150],
        4: [0.0, 1e-150, 3.0],
        8: [1.0, 2.0],
    }
    edge_cases = [
        (1, [1.0, 2.0]),
        (1, [7.0]),
        (None, [9.0]),
        (5, None),
        (6, [0.0]),
        (7, []),
        (9, [float("nan")]),
    ]
    vectors_df = literal_table(
        spark,
        [(*row, "x") for row in [*valid_vectors.items(), *edge_cases]],
        f"{DOUBLES}, part string",
    )
    results = (
        GraphIndex(folder)
        .build(vectors_df, shard_rows=shard_rows)
        .search(vectors_df, 20)
    )
    assert_rows(results, plainly.top_k(valid_vectors, valid_vectors, 20))
