import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, run_duckdb_query
from tests.llm.corpus import (
    make_embeddings_df,
    sort_rows,
    collect_sorted_rows,
    write_input_table,
    make_invalid_vector_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import queries
from usage_ledger.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    nearest_entries,
    walsh_hadamard,
)


def reference_nearest_centroid(
    subvector: list[int], codebook: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def reference_codes(rows: list[tuple]) -> list[tuple]:
    """Compute the expected product quantization output using brute-force search in pure Python."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = -(-max(len(v) for _, v, _ in rows) // 8)
    quantized = [
        [math.floor(4096 * x) for x in v] + [0] * (8 * sub_dim - len(v))
        for _, v, _ in rows
    ]
    codebook_values, assignments = [], []
    for subspace in range(8):
        subvectors = [
            v[subspace * sub_dim : (subspace + 1) * sub_dim] for v in quantized
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            nearest = [reference_nearest_centroid(v, codebook)[1] for v in subvectors]
            clusters = [
                [v for v, i in zip(subvectors, nearest) if i == index] or [centroid]
                for index, centroid in enumerate(codebook)
            ]
            codebook = [
                [sum(column) // len(cluster) for column in zip(*cluster)]
                for cluster in clusters
            ]
        codebook_values += [x for centroid in codebook for x in centroid]
        assignments.append(
            [reference_nearest_centroid(v, codebook) for v in subvectors]
        )
    encoded = [
        (
            "".join(f"{i:02x}" for _, i in row_assignments),
            sum(d for d, _ in row_assignments),
        )
        for row_assignments in zip(*assignments)
    ]
    error_by_label = Counter()
    digest = hashlib.sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for row, (_, error) in zip(rows, encoded):
        error_by_label[row[2]] += error
    return sort_rows(
        (
            row[0],
            code,
            *(x if x < 2**63 else None for x in (error, error_by_label[row[2]])),
            digest,
        )
        for row, (code, error) in zip(rows, encoded)
    )


@pytest.mark.parametrize("size", [1, 2, 8, 32])
def test_walsh_hadamard_is_orthogonal_and_sequency_ordered(size):
    basis = walsh_hadamard(np.eye(size, dtype=np.int64))
    assert (basis @ basis.T).tolist() == (size * np.eye(size)).tolist()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(size))


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(0, 9), st.sampled_from([1, 1_000, 2**27, 2**31, 2**90]))
def test_pruned_search_matches_brute_force(data, dim, max_abs):
    matrix_strategy = st.lists(
        st.lists(st.integers(-max_abs, max_abs), min_size=dim, max_size=dim),
        min_size=1,
        max_size=12,
    )
    subvectors = data.draw(matrix_strategy)
    codebook = data.draw(matrix_strategy)
    indexes, distances, _ = nearest_entries(
        np.array(subvectors, object), np.array(codebook, object)
    )
    assert list(zip(distances, indexes)) == [
        reference_nearest_centroid(subvector, codebook) for subvector in subvectors
    ]


@pytest.mark.parametrize("width, step", [(17, 1), (96, 1), (96, 2**70), (128, 1_000)])
def test_long_subvectors_with_tied_centroids_match_brute_force(width, step):
    subvectors = (
        np.random.default_rng(0).integers(0, 2, (80, width)).astype(object) * step
    )
    codebook = np.vstack([subvectors[:10], subvectors[5::-1]])
    indexes, distances, num_terms = nearest_entries(subvectors, codebook)
    assert list(zip(distances, indexes)) == [
        reference_nearest_centroid(subvector, codebook.tolist())
        for subvector in subvectors.tolist()
    ]
    assert num_terms < len(codebook) * walsh_hadamard(subvectors).size


def test_prunes_most_distance_terms_when_adjacent_components_are_correlated():
    subvectors = (
        np.random.default_rng(0).integers(-100, 100, (2_000, 16)).cumsum(axis=1)
    )
    assert nearest_entries(subvectors, subvectors[:64])[2] < 64 * subvectors.size / 5


@pytest.mark.parametrize("count, largest", [(3, 1.0), (60, 1.0), (60, 2.0**100)])
def test_query_handles_invalid_rows_ties_small_inputs_and_large_components(
    spark, tmp_path, count, largest
):
    vectors = (np.random.default_rng(0).integers(-2, 2, (count, 21)) / 4096).tolist()
    rows = [(count - i, v, [1, 2, None][i % 3]) for i, v in enumerate(vectors)]
    rows += [rows[0], (1, [], 1), (None, [largest, -0.25], 3), (99, [largest * 1.5], 3)]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows + make_invalid_vector_rows())
    )
    result_df = queries.vector_codes(
        spark, write_input_table(embeddings_df, tmp_path, "embeddings")
    )
    assert collect_sorted_rows(result_df, *result_df.columns) == reference_codes(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.vector_codes(
            spark,
            write_input_table(make_embeddings_df(spark, []), tmp_path, "embeddings"),
        ).collect()
        == []
    )


def test_reconstruction_error_matches_reported_error_and_decreases_with_training(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 6)).astype(np.float32)
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [(i, v, 0) for i, v in enumerate(vectors.tolist())])
    )
    total_errors = []
    for rounds in (0, 3):
        codebooks = fit_codebooks(embeddings_df, parts=2, entries=200, rounds=rounds)
        decoded_rows = collect_sorted_rows(
            decode_vectors(encode_vectors(embeddings_df, codebooks), codebooks),
            "vec_id",
            "error",
            "decoded",
        )
        residual_norms = np.linalg.norm(
            vectors - [row[2] for row in decoded_rows], axis=1
        )
        assert np.allclose(
            residual_norms,
            np.sqrt([row[1] for row in decoded_rows]) / 4096,
            rtol=0,
            atol=2 / 4096,
        )
        total_errors.append(sum(row[1] for row in decoded_rows))
    assert total_errors[1] < 0.7 * total_errors[0]


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.vector_codes(spark, data_dir),
        run_duckdb_query(data_dir, queries.reference_sql("vector_codes")),
    )
