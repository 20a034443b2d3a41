"""Test top-k vector search against brute-force inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_task_failures, with_conflicting_columns
from throng.llm import vector_search
from throng.llm.ball_tree import NO_ID, NO_SCORE, BallTree, BestResults
from throng.llm.vector_search import quantize, top_inner_products


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, vector array<bigint>")
    )


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = (
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
        )
        top_k = sorted(pair for pair in candidates if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        )


def test_search_prunes_clusters_and_shared_kth_score_improves_pruning():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (32, 8)).repeat(100, axis=0) + rng.integers(
        -20, 20, (3200, 8)
    )
    tree = BallTree.build(np.arange(3200), points, leaf_size=32)
    queries = points[::40]
    expected_scores = -np.sort(-(queries @ points.T))[:, :5]
    product_counts = []
    for lower_bounds in (np.full(80, NO_SCORE), expected_scores[:, -1]):
        top_k = BestResults(5, lower_bounds, np.full(80, NO_ID))
        product_counts.append(tree.search(queries, top_k))
        assert (top_k.scores == expected_scores).all()
    assert product_counts[1] < product_counts[0] < 0.5 * len(queries) * len(points)


def test_multi_round_sharded_search_handles_ties_and_task_retries(spark, monkeypatch):
    for name, value in {
        "MAX_SHARD_SIZE": 200,
        "BLOCK_SIZE": 20,
        "WAVE_GROWTH": 3,
    }.items():
        monkeypatch.setattr(vector_search, name, value)
    points = np.random.default_rng(2).integers(-3, 4, (1500, 5))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-700))
    df = with_task_failures(create_vectors_df(spark, vectors.items()))
    actual = top_inner_products(df.where("vec_id % 20 = 0"), df, 7).collect()
    assert sorted(actual) == list(brute_force_top_k(vectors, range(-700, 800, 20), 7))


def test_handles_edge_case_vectors(spark):
    valid = {
        1: [2**31 - 1, 1],
        2: [2**31 - 1, 2],
        3: [2**31 - 1, 3],
        4: [],
        5: [0, 0],
        6: [-1],
        7: [1, 1, 5],
    }
    df = create_vectors_df(
        spark,
        [
            *valid.items(),
            (6, [-1]),
            (8, None),
            (9, [1, None]),
            (10, [2**62]),
            (None, [1]),
        ],
    )
    assert sorted(top_inner_products(df, df, 20).collect()) == list(
        brute_force_top_k(valid, valid, 20)
    )
    assert top_inner_products(df.limit(0), df, 1).collect() == []
    assert top_inner_products(df, df.limit(0), 1).collect() == []
    with pytest.raises(ValueError):
        top_inner_products(df, df, 0)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert [row[0] for row in df.select(quantize(F.col("vector"), 64)).collect()] == [
        [32, -1],
        [],
        *[None] * 4,
    ]
