"""Tests for exact top-k inner product search over vectors bucketed by norm."""

import math

import numpy as np
import pytest

from skytally.llm import inner_products, queries
from skytally.llm.inner_products import (
    Vectors,
    quantise,
    search_block,
    top_inner_products,
)
from tests.compare import assert_rows
from tests.llm.brute_force import top_products
from tests.llm.corpora import read_sample_rows, table, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    directions = (
        rng.normal(size=(20, 6))[rng.integers(20, size=count)]
        + rng.normal(size=(count, 6)) / 10
    )
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * 100 * rng.lognormal(0, spread, (count, 1))).astype(np.int64)


def test_sample_matches_brute_force(spark, sample_dir):
    embeddings = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = [(i, [math.floor(256 * x) for x in vector]) for i, vector in embeddings]
    expected = top_products([row for row in vectors if row[0] % 50 == 0], vectors, 5)
    assert_rows(queries.inner_product_search(spark, sample_dir), expected)


@pytest.mark.parametrize("routing_steps", [3, inner_products.MAX_ROUTING_STEPS])
def test_multiple_blocks_with_varied_norms_match_brute_force(
    spark, monkeypatch, routing_steps
):
    monkeypatch.setattr(inner_products, "MAX_ROUTING_STEPS", routing_steps)
    vectors = list(
        enumerate(
            make_clustered_vectors(600, 1.0).tolist()
            + [[90, 0, 0, 0, 0, 5]] * 300
            + [[0] * 6] * 10
        )
    )
    result_df = top_inner_products(
        table(spark, vectors[::7], SCHEMA),
        table(spark, vectors, SCHEMA),
        4,
        block_rows=100,
    )
    assert_rows(result_df, top_products(vectors[::7], vectors, 4))


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_norm_and_coordinate_pruning_reduce_candidates_without_changing_results(
    monkeypatch, spread
):
    values = make_clustered_vectors(5000, spread)
    pair_counts = []
    vectors = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    original_prune = inner_products._prune_by_coordinates

    def prune_spy(query_vectors, cosines, bucket):
        result = original_prune(query_vectors, cosines, bucket)
        pair_counts.append((len(result[0]), len(query_vectors.ids) * len(bucket.ids)))
        return result

    monkeypatch.setattr(inner_products, "_prune_by_coordinates", prune_spy)
    top_k = search_block(vectors.take(slice(0, 30)), np.full(30, -(2**63)), vectors, 3)
    rows = list(enumerate(values.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in top_products(rows[:30], rows, 3)
    ]
    assert list(zip(top_k.queries, top_k.ids, top_k.scores)) == expected
    assert (
        0
        < sum(candidates for candidates, _ in pair_counts)
        < 0.2 * sum(total for _, total in pair_counts)
    )


@pytest.mark.parametrize("copies", [2, 3, 6])
@pytest.mark.parametrize("count", [4, 500, 2000])
def test_duplicate_query_rows_do_not_displace_neighbours(count, copies):
    ids = np.append(np.zeros(copies - 1, np.int64), np.arange(count))
    values = np.random.default_rng(0).choice([-9, 9], (count, 32))[ids]
    vectors = Vectors(ids, values, np.linalg.norm(values, axis=1))
    rows = list(zip(ids.tolist(), values.tolist()))
    query_slice = slice(copies - 1, copies + 1)
    top_k = search_block(vectors.take(query_slice), np.full(2, -(2**63)), vectors, 5)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in top_products(rows[query_slice], rows, 5)
    ]
    assert list(zip(top_k.queries, top_k.ids, top_k.scores)) == expected


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [-5]),
        (4, []),
        (5, [1, 1, 7]),
        (5, [1, 1, 7]),
    ]
    df = with_conflicting_columns(
        table(spark, [*valid_rows, (None, [9]), (6, None), (7, [1, None])], SCHEMA)
    )
    assert_rows(
        top_inner_products(df, df, 9, block_rows=2),
        top_products(valid_rows[:-1], valid_rows, 9),
    )


def test_only_finite_vectors_are_quantised(spark):
    vectors = [[0.5, -0.001], [1.0, None], [math.nan], [-math.inf], None, []]
    df = table(spark, [(vector,) for vector in vectors], "v array<float>").select(
        quantise("v", 256)
    )
    assert [row[0] for row in df.collect()] == [[128, -1], None, None, None, None, []]


def test_empty_input_returns_no_rows_and_overflow_raises(spark):
    empty_df = table(spark, [], SCHEMA)
    huge_df = table(spark, [(1, [2**40]), (2, [2**40])], SCHEMA)
    assert (
        top_inner_products(empty_df, huge_df, 1).collect()
        == top_inner_products(huge_df, empty_df, 1).collect()
        == []
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(huge_df, huge_df, 1)
