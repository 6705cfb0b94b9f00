import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns
from usage_ledger.llm import inner_products, queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.inner_products import (
    top_singular_vectors,
    search_block,
    top_inner_products,
)
from usage_ledger.llm.vectors import Grid

RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int = 5) -> list[tuple]:
    results = []
    for query_id, query in rows:
        if query_id % query_stride == 0:
            scores = sorted(
                (-sum(a * b for a, b in zip(query, vector)), i)
                for i, vector in rows
                if i != query_id
            )
            results += [
                (query_id, rank, i, -score)
                for rank, (score, i) in enumerate(scores[:k], 1)
            ]
    return sorted(results)


def test_handles_edge_case_vectors_ties_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (-2, [0.0, 0.0]),
        (3, [1.0]),
        (4, []),
    ]
    valid_rows += [(15, [1e7, 0.0]), (16, [0.0, 1e7])]
    invalid_rows = [
        (6, None),
        (8, [None, 1.0]),
        (10, [math.nan, 1.0]),
        (12, [math.inf, 1.0]),
        (None, [1.0]),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(
            valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        )
    )
    result_df = top_inner_products(
        vectors.filter("vec_id % 2 = 0"), vectors, k=7, grid=Grid(256)
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        [(i, [math.floor(256 * x) for x in v]) for i, v in valid_rows], 2, 7
    )
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0
    assert top_inner_products(vectors.limit(0), vectors).count() == 0


def test_scores_large_values_exactly_and_raises_only_on_overflow_in_top_k(spark):
    large_value = 2.0**100
    rows = [
        (0, [1, 1, 1]),
        (1, [large_value, -large_value, 7]),
        (2, [2**63, -1, 0]),
        (3, [-(2**63), 0, 0]),
        (4, [-large_value, 0, 0]),
    ]
    vectors = spark.createDataFrame(
        [(i, [*map(float, v)]) for i, v in rows], "vec_id long, embedding array<float>"
    )
    result_df = top_inner_products(vectors.filter("vec_id = 0"), vectors, k=3)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 7),
        (0, 3, 3, -(2**63)),
    ]
    with pytest.raises(SparkRuntimeException, match="vectors 0 and 4"):
        top_inner_products(vectors.filter("vec_id = 0"), vectors, k=4).collect()


def test_prunes_blocks_of_low_norm_vectors(spark, monkeypatch):
    def search_block_with_norm_check(query_ids, query_vectors, ids, vectors, *args):
        assert not len(query_ids) or np.abs(vectors).max() > 50
        return search_block(query_ids, query_vectors, ids, vectors, *args)

    monkeypatch.setattr(inner_products, "search_block", search_block_with_norm_check)
    matrix = np.random.default_rng(0).integers(-50, 50, (1_000, 3))
    matrix[::5] *= 100
    rows = list(enumerate(matrix.tolist()))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        vectors.filter("vec_id % 7 = 0"), vectors, block_numbers=300
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(rows, 7)


@pytest.mark.parametrize("spread", [2, 1_000_000])
def test_handles_many_blocks_with_varying_norms_and_heavily_duplicated_vector(
    spark, spread
):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-spread, spread, (900, 6)) * rng.integers(1, 20, (900, 1))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, block_numbers=600
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(rows, 5)


def test_skewed_id_does_not_create_oversized_blocks(spark, monkeypatch):
    def search_block_with_size_check(query_ids, query_vectors, ids, *args):
        assert len(ids) < 200
        return search_block(query_ids, query_vectors, ids, *args)

    monkeypatch.setattr(inner_products, "search_block", search_block_with_size_check)
    rows = [(i if i < 300 else 1, [i % 17 - 8, i % 23 - 11]) for i in range(900)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    result_df = top_inner_products(
        vectors.filter("vec_id % 5 = 0"), vectors, block_numbers=200
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(rows, 5)


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_exact_scores = inner_products._exact_scores
    scales = 0.85 ** np.arange(32) * rng.uniform(50, 400, (5_000, 1))
    vectors = (rng.normal(size=(5_000, 32)) * scales).astype(int)
    monkeypatch.setattr(
        inner_products,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[1]))
        or original_exact_scores(*args),
    )
    rotation = top_singular_vectors(vectors, 0.9)
    _, _, scores = search_block(
        -1 - np.arange(50), vectors[:50], np.arange(5_000), vectors, rotation, 5
    )
    assert (
        scores.tolist()
        == (-np.sort(-(vectors[:50] @ vectors.T))[:, :5]).ravel().tolist()
    )
    assert sum(scored_counts) < 0.05 * 50 * 5_000


def test_nearest_vectors_query_matches_brute_force_and_duckdb(spark, data_dir):
    embeddings = collect_sorted_rows(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector in embeddings]
    result_df = queries.nearest_vectors(spark, data_dir)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows, 50
    )
    assert_same_rows(
        result_df, run_duckdb_query(data_dir, queries.reference_sql("nearest_vectors"))
    )
