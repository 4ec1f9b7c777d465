"""Tests for top-k search against a brute-force reference implementation."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm.ball_tree import NO_SCORE, Ball, search
from starloom.llm.jobs import nearest_embeddings
from starloom.llm.top_k import TopKSearch, quantise
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import make_dataframe, run_definition, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
INT64_MAX = 2**63 - 1


def brute_force_top_k(queries, vectors, k: int) -> list[tuple]:
    def rank_neighbours(query_id: int, query: list[int]) -> list[tuple]:
        dot_products = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, INT64_MAX), -INT64_MAX), vec_id)
            for score, vec_id in dot_products
        )[:k]
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]

    return [row for query in queries for row in rank_neighbours(*query)]


def test_ball_tree_prunes_and_shared_kth_score_improves_pruning():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.integers(-1_000, 1_000, (64, 8)), 250, axis=0
    ) + rng.integers(-20, 20, (16_000, 8))
    ids = np.arange(len(vectors))
    queries = vectors[::400]
    root = Ball(ids, vectors)
    expected = -np.sort(-(queries @ vectors.T))[:, :5]

    def run_search(lower_bounds):
        return search(root, np.full(len(queries), -1), queries, lower_bounds, 5)

    unbounded = run_search(np.full(len(queries), NO_SCORE))
    bounded = run_search(expected[:, -1])
    assert (unbounded.scores == expected).all() and (bounded.scores == expected).all()
    assert bounded.products < unbounded.products < len(queries) * len(vectors) * 0.6


@pytest.mark.usefixtures("cluster_plans")
def test_handles_ties_and_duplicate_vectors_across_shards_and_blocks(spark):
    rng = random.Random(2)
    rows = [
        (n, [2, 2, -1] if n % 3 == 0 else [rng.randint(-3, 3) for _ in range(3)])
        for n in range(6_000)
    ]
    queries = [*rows[::200], (-1, [0, 0, 0])]
    result_df = TopKSearch(7, 600, 10).neighbours(
        make_dataframe(spark, queries, VECTOR_SCHEMA),
        make_dataframe(spark, rows, VECTOR_SCHEMA),
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 7))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (3, [-5, 1, 9]),
        (4, [2**31 + 1, 2**31 - 1]),
        (5, [INT64_MAX, INT64_MAX]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    vectors_df = with_clashing_columns(
        make_dataframe(spark, [*rows, rows[0], *invalid_rows], VECTOR_SCHEMA)
    )
    assert_same_rows(
        TopKSearch().neighbours(vectors_df, vectors_df),
        brute_force_top_k(rows, [*rows, rows[0]], 10),
    )


@pytest.mark.parametrize(
    ("queries", "vectors"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_candidate_pairs(spark, queries, vectors):
    assert (
        TopKSearch()
        .neighbours(
            make_dataframe(spark, queries, VECTOR_SCHEMA),
            make_dataframe(spark, vectors, VECTOR_SCHEMA),
        )
        .isEmpty()
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [
        [0.5, -0.0001, 0.9999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    result_df = make_dataframe(
        spark, [(vector,) for vector in vectors], "v array<float>"
    ).select(quantise(col("v")))
    assert [vector for (vector,) in collect_rows(result_df)] == [
        [512, -1, 1023],
        [],
        None,
        None,
        None,
        None,
    ]


def test_sample_data_matches_sql_definition(spark, data_dir):
    source_dir = f"{data_dir}/sf0.1"
    assert_same_rows(
        nearest_embeddings(spark, source_dir),
        run_definition(nearest_embeddings, source_dir),
    )
