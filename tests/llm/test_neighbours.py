"""Tests for the quantised block nearest-neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import with_conflicting_columns
from tests.llm.plain import run_reference_sql
from tests.rows import make_df
from tillbook.llm import neighbours, queries
from tillbook.llm.tables import read_table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            results.append((query_id, rank, vec_id, -float(neg_score)))
    return results


def edge_case_vectors(num_vectors: int, dim: int) -> np.ndarray:
    """Generate vectors with widely varying norms, many duplicates and gaps below int8 resolution."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(num_vectors, dim)) * 10.0 ** rng.integers(
        -2, 2, (num_vectors, 1)
    )
    vectors[::3] = 30 * rng.normal(size=dim)
    vectors[1::5] = vectors[0] + 1e-4 * rng.normal(size=vectors[1::5].shape)
    return vectors


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_score_bounds_contain_exact_score(width):
    vectors = edge_case_vectors(200, width)
    block = neighbours.quantise(np.arange(200), vectors)
    lower, upper = neighbours.score_bounds(block, block)
    assert block.codes.dtype == np.int8
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper - lower < 0.06 * np.outer(block.norms, block.norms)).all()


@pytest.mark.parametrize("block_rows", [5, 60, 2048])
def test_search_matches_brute_force_for_any_block_size(
    as_if_large, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 16)
    rows = list(enumerate(edge_case_vectors(400, 12).tolist(), -100))
    result_df = neighbours.search(
        make_df(VECTORS_SCHEMA, rows[::4]), make_df(VECTORS_SCHEMA, rows), 9
    )
    assert rows_of(result_df) == rows_of(brute_force_top_k(rows[::4], rows, 9))


def test_search_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0]),
        (3, [1.0, 0.0]),
        (4, [3.0]),
        (5, [2.0]),
    ]
    valid_rows += [(6, [1.0] * 5000), (7, [1e-30, 3e38])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*valid_rows * 2, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    df = with_conflicting_columns(make_df(VECTORS_SCHEMA, rows))
    assert rows_of(neighbours.search(df, df, 20)) == rows_of(
        brute_force_top_k(valid_rows, valid_rows, 20)
    )


def test_search_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_df(VECTORS_SCHEMA, [(1, [1.0]), (2, [2.0])])
    empty_df = make_df(VECTORS_SCHEMA, [])
    assert neighbours.search(vectors_df, empty_df, 3).collect() == []
    assert neighbours.search(empty_df, vectors_df, 3).collect() == []


def test_query_has_full_recall(spark, large_data):
    embeddings = read_table(spark, large_data, "embeddings").toArrow()
    expected = run_reference_sql(queries.nearest_neighbours, embeddings=embeddings)
    assert_same_rows(queries.nearest_neighbours(spark, large_data), expected)
