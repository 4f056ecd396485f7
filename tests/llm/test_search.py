import math

import numpy as np
import pytest

from eventmart.llm.mtree import MTree
from eventmart.llm.queries import nearest_embeddings
from eventmart.llm.search import quantize, top_inner_products
from eventmart.operators.frames import from_rows
from tests.llm.corpora import run_reference_sql


def make_embeddings_df(spark, rows):
    return from_rows(spark, rows, "vec_id bigint, embedding array<double>").selectExpr(
        "*", "1 AS vector", "2 AS shard"
    )


@pytest.mark.parametrize(
    ("spread", "width", "page_size"),
    [(2, 3, 4), (300, 16, 8), (1, 2, 2), (10**8, 5, 64)],
)
def test_mtree_matches_brute_force_with_ties(spread, width, page_size):
    vectors = np.random.default_rng(spread).integers(-spread, spread, (400, width))
    rows, scores, _ = MTree(vectors, page_size).search(vectors[:60], 5, np.arange(60))
    for query_id, products in enumerate(vectors[:60] @ vectors.T):
        expected = [
            row for row in np.argsort(-products, kind="stable") if row != query_id
        ][:5]
        assert (
            rows[query_id].tolist() == expected
            and scores[query_id].tolist() == products[expected].tolist()
        )


def test_mtree_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 24))
    points = centroids[rng.integers(0, 60, 6000)] + rng.normal(
        scale=0.05, size=(6000, 24)
    )
    vectors = np.floor(
        1000 * points / np.linalg.norm(points, axis=1, keepdims=True)
    ).astype(np.int64)
    assert (
        MTree(vectors, 32).search(vectors[:100], 5, np.arange(100))[2]
        < 0.2 * 100 * 6000
    )


def test_edge_cases_match_brute_force(spark):
    valid = [[0.5, 0.5, 0.0]] * 20 + np.random.default_rng(0).normal(
        size=(60, 3)
    ).tolist()
    valid = dict(
        enumerate(
            [*valid, [], [0.0] * 3, [1.0], [-0.001] * 5000, [1e5, -1e5, 3.0]], start=-7
        )
    )
    invalid = [None, [1.0, None, 1.0], [math.nan] * 3, [math.inf, 0.0, 0.0], [1e30] * 3]
    vectors = quantize(
        make_embeddings_df(
            spark,
            [*valid.items(), (0, valid[0]), (None, [9.0]), *enumerate(invalid, 200)],
        )
    )
    expected = []
    for query_id, query in valid.items():
        products = {
            vec_id: sum(
                math.floor(256 * x) * math.floor(256 * y) for x, y in zip(query, vector)
            )
            for vec_id, vector in valid.items()
            if vec_id != query_id
        }
        top_ids = sorted(products, key=lambda vec_id: (-products[vec_id], vec_id))[:5]
        expected += [
            (query_id, rank, vec_id, products[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    result = top_inner_products(
        vectors, vectors, 5, shard_rows=20, block_rows=30, page_size=4
    )
    assert sorted(result.collect()) == expected


def test_fewer_than_k_candidates(spark):
    pair_df = quantize(make_embeddings_df(spark, [(0, [1.0]), (1, [-1.0])]))
    assert sorted(top_inner_products(pair_df, pair_df, 5, shard_rows=1).collect()) == [
        (0, 1, 1, -65536),
        (1, 1, 0, -65536),
    ]
    empty_df = quantize(make_embeddings_df(spark, []))
    assert (
        top_inner_products(empty_df, pair_df, 5).collect()
        == top_inner_products(pair_df, empty_df, 5).collect()
        == []
    )


def test_sample_matches_reference_sql(spark, large_sample_dir):
    expected = run_reference_sql(large_sample_dir, "nearest_embeddings")
    assert sorted(nearest_embeddings(spark, large_sample_dir).collect()) == expected
