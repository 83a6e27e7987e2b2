"""Tests for exact and approximate vector search against brute-force results."""

import math

import numpy as np
import pytest

from reelcast.llm import queries, queries_sql
from reelcast.llm.bit_sliced_search import BitSlicedIndex, top_inner_products
from reelcast.llm.collision_search import (
    CollisionIndex,
    CollisionParams,
    nearest_by_cosine,
)
from tests.llm.corpus import read_parquet_rows, create_df, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (0, [1.0, 0.0]),
    (7, [2.0, 0.0]),
    (5, [2.0, 0.0]),
    (5, [2.0, 0.0]),
    (2, [-0.5]),
    (3, [0.0, 0.0]),
    (4, []),
    (6, [3.0, 0.0, 4.0]),
    (10, None),
    (11, [1.0, None]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def create_vectors_df(spark, rows):
    return create_df(spark, rows, "vec_id bigint, embedding array<double>")


def reference_top_k(scores, query_idx: int, k: int) -> list[int]:
    return sorted(
        (idx for idx in range(len(scores)) if idx != query_idx),
        key=lambda idx: (-scores[idx], idx),
    )[:k]


def cosine_similarities(matrix: np.ndarray, query_idx: int) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1)
    return (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])


@pytest.mark.parametrize(
    "shape", [(1, 3), (2, 1), (63, 2), (64, 5), (65, 64), (1000, 17)]
)
@pytest.mark.parametrize("spread", [0, 0.001, 1, 1e12])
def test_bit_sliced_index_returns_exact_top_k(shape, spread):
    matrix = np.random.default_rng(1).normal(0, spread, shape)
    index = BitSlicedIndex(matrix, 1024)
    quantized = np.floor(matrix * 1024).astype(np.int64).astype(object)
    for query_idx in range(0, len(matrix), 97):
        scores = quantized @ quantized[query_idx]
        indices, actual_scores = index.search(
            matrix[query_idx], np.arange(len(matrix)) != query_idx, 10
        )
        assert dict(zip(indices.tolist(), actual_scores)) == {
            idx: scores[idx] for idx in reference_top_k(scores, query_idx, 10)
        }


def test_exact_search_handles_duplicate_vectors_across_blocks(spark):
    matrix = np.random.default_rng(2).normal(0, 0.1, (600, 8))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 4 = 0"),
        k=7,
        components_per_block=64 * 70,
    )
    scores = np.floor(matrix * 1024).astype(int) @ np.floor(matrix * 1024).astype(int).T
    assert collect_sorted_rows(result_df) == [
        (query_idx, rank, idx, scores[query_idx, idx])
        for query_idx in range(0, 600, 4)
        for rank, idx in enumerate(reference_top_k(scores[query_idx], query_idx, 7), 1)
    ]


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(create_vectors_df(spark, EDGE_CASE_VECTORS))
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id IN (0, 10, 11, 12, 13)"), scale=2
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 6, 12),
        (0, 2, 5, 8),
        (0, 3, 7, 8),
        (0, 4, 3, 0),
        (0, 5, 4, 0),
        (0, 6, 2, -2),
    ]


def test_exact_top_matches_agree_with_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_top_matches(spark, medium_data),
        medium_data,
        queries_sql.EXACT_TOP_MATCHES,
    )


@pytest.mark.parametrize("n_components", [2, 3, 16, 64, 200])
def test_collision_index_has_high_recall_and_verifies_few_candidates(n_components):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(8000, n_components)) * rng.uniform(0.1, 10, (8000, 1))
    index = CollisionIndex(matrix, CollisionParams())
    hits = 0
    for query_idx in range(60):
        indices, _ = index.search(
            matrix[query_idx], np.arange(len(matrix)) != query_idx, 5
        )
        hits += len(
            set(indices)
            & set(reference_top_k(cosine_similarities(matrix, query_idx), query_idx, 5))
        )
    assert hits / 300 >= 0.95
    assert index.n_verified / 60 < (0.15 if n_components <= 64 else 0.5) * len(matrix)


def test_approximate_search_breaks_ties_by_id_across_blocks(spark):
    matrix = np.random.default_rng(4).normal(size=(300, 8))
    matrix[::3] = matrix[0]
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    result_df = nearest_by_cosine(
        vectors_df, vectors_df.filter("vec_id = 6"), components_per_block=64 * 40
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [0, 3, 9, 12, 15]


def test_approximate_search_handles_edge_case_vectors(spark):
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, [*EDGE_CASE_VECTORS, (8, [0.0, 1e300])])
    )
    result_df = nearest_by_cosine(
        vectors_df, vectors_df.filter("vec_id IN (0, 3, 4, 10, 11, 12, 13)"), k=9
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 5, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 6, 0.6),
        (0, 4, 8, 0.0),
        (0, 5, 2, -1.0),
    ]


def test_approximate_neighbours_have_high_recall_and_exact_scores(spark, medium_data):
    rows = sorted(
        read_parquet_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    index_by_id = {row["vec_id"]: idx for idx, row in enumerate(rows)}
    matrix = np.array([row["embedding"] for row in rows])
    actual_rows = collect_sorted_rows(
        queries.approximate_neighbours(spark, medium_data)
    )
    assert [row[:2] for row in actual_rows] == [
        (query_id, rank)
        for query_id in index_by_id
        if query_id % 50 == 0
        for rank in range(1, 6)
    ]
    hits = 0
    for query_id, _, neighbour_id, score in actual_rows:
        exact_scores = cosine_similarities(matrix, index_by_id[query_id])
        assert score == pytest.approx(
            exact_scores[index_by_id[neighbour_id]], abs=1e-14
        )
        hits += index_by_id[neighbour_id] in reference_top_k(
            exact_scores, index_by_id[query_id], 5
        )
    assert hits / len(actual_rows) >= 0.95


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_cosine])
def test_search_returns_no_rows_for_empty_input_or_self_match(spark, search):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    assert (
        search(empty_df, single_row_df).count()
        == search(single_row_df, empty_df).count()
        == search(single_row_df, single_row_df).count()
        == 0
    )
