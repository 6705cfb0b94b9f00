import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_embeddings_df,
    sort_rows,
    collect_sorted_rows,
    write_input_table,
    make_invalid_vector_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.vectors import Grid
from usage_ledger.llm.whitening import (
    fit_whitening,
    identity_error,
    squared_sums,
    whiten,
)

RESULT_SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double"


def center_vectors(vectors: list[list[float]], scale: int) -> np.ndarray:
    """Return ``n * x - S`` as arbitrary-precision integers, where ``S`` is the sum of the ``n`` quantized vectors ``x``."""
    dim = max(map(len, vectors))
    quantized = np.array(
        [[math.floor(scale * x) for x in v] + [0] * (dim - len(v)) for v in vectors],
        object,
    )
    return len(quantized) * quantized - quantized.sum(axis=0)


def reference_covariance(deviations: np.ndarray) -> np.ndarray:
    """Compute the covariance matrix from pairwise products of dimensions, using exact fractions."""
    return np.array(
        [
            [float(Fraction(x, len(deviations) ** 3)) for x in row]
            for row in deviations.T @ deviations
        ]
    )


@pytest.mark.parametrize("mean, spread", [(0, 100), (0, 2**40), (2**60, 3), (0, 2**61)])
def test_covariance_is_exact_regardless_of_magnitude_and_partitioning(
    spark, mean, spread
):
    vectors = (
        np.random.default_rng(0).integers(-spread, spread, (200, 5)) + mean
    ).tolist()
    embeddings_df = spark.createDataFrame(
        [(v,) for v in vectors], "embedding array<long>"
    )
    for num_partitions in (1, 7):
        model = fit_whitening(embeddings_df.repartition(num_partitions), grid=Grid(16))
        assert (
            model.covariance.tolist()
            == reference_covariance(center_vectors(vectors, 16)).tolist()
        )
    expected = [
        (d if d < 10**38 else None,)
        for d in (center_vectors(vectors, 16) ** 2).sum(axis=1)
    ]
    assert collect_sorted_rows(whiten(embeddings_df, model), "deviation") == sort_rows(
        expected
    )
    assert identity_error(whiten(embeddings_df, model)) < 1e-12


@pytest.mark.parametrize("bits", range(20, 33))
def test_squared_sums_are_exact_across_double_and_long_limits(bits):
    offsets = 2**bits - np.random.default_rng(bits).integers(0, 9, (31, 4))
    dimensions = list(offsets.T.astype(object))
    expected = [
        sum(values**2)
        for values in dimensions + [a + b for a, b in combinations(dimensions, 2)]
    ]
    actual = squared_sums(offsets).tolist()
    assert actual == expected and all(isinstance(total, int) for total in actual)


def test_model_whitens_held_out_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(8_000, 4)) @ rng.normal(size=(4, 4)) + 5).tolist()
    embeddings_df = make_embeddings_df(
        spark, [(i, v, 0) for i, v in enumerate(vectors)]
    )
    model = fit_whitening(embeddings_df.filter("vec_id % 2 = 0"))
    holdout_df = embeddings_df.filter("vec_id % 2 = 1")
    covariance = np.cov(
        [row.whitened for row in whiten(holdout_df, model).collect()],
        rowvar=False,
        bias=True,
    )
    assert identity_error(whiten(holdout_df, model)) == pytest.approx(
        np.abs(covariance - np.eye(4)).max()
    )
    assert 0.001 < np.abs(covariance - np.eye(4)).max() < 0.1


def test_handles_invalid_rows_equal_eigenvalues_and_zero_variance(spark):
    valid_rows = [
        (1, [1.0, 0.0, 0.0], 0),
        (1, [-1.0], None),
        (None, [0.0, 1.0], 0),
        (2, [0.0, -1.0], 0),
        *[(3, [], 1)] * 4,
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, valid_rows + make_invalid_vector_rows())
    )
    model = fit_whitening(embeddings_df, grid=Grid(2))
    assert (model.variances.tolist(), model.explained.tolist()) == (
        [1, 1, 0],
        [0.5, 0.5, 0],
    )
    actual = collect_sorted_rows(
        whiten(embeddings_df, model), "vec_id", "deviation", "whitened"
    )
    assert [(i, d, math.hypot(*w), w[2]) for i, d, w in actual] == sort_rows(
        (i, 256 * any(v), 2 * any(v), 0) for i, v, _ in valid_rows
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(7, [0.5], 0)], [(7, 1, 1, 0, 0, 0, 1, 0)])]
)
def test_query_handles_zero_or_one_valid_vector(spark, tmp_path, rows, expected):
    input_dir = write_input_table(
        make_embeddings_df(spark, rows + make_invalid_vector_rows()),
        tmp_path,
        "embeddings",
    )
    assert queries.whitened_vectors(spark, input_dir).collect() == expected


def test_query_preserves_deviation_that_overflows_long(spark, tmp_path):
    vectors = [[-(2.0**30)], [1.0], [2.0**30]]
    input_dir = write_input_table(
        make_embeddings_df(spark, [(i, v, 0) for i, v in enumerate(vectors)]),
        tmp_path,
        "embeddings",
    )
    low, middle, high = (center_vectors(vectors, 1024) ** 2).sum(axis=1)
    actual = collect_sorted_rows(
        queries.whitened_vectors(spark, input_dir),
        "vec_id",
        "deviation",
        "wide_deviation",
    )
    assert actual == [(0, None, low), (1, middle, middle), (2, None, high)]


def test_query_matches_eigendecomposition_of_reference_covariance(spark, data_dir):
    ids, vectors = zip(
        *collect_sorted_rows(
            read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    deviations = center_vectors(vectors, 1024)
    n = len(ids)
    eigenvalues, eigenvectors = np.linalg.eigh(reference_covariance(deviations))
    whitened = (deviations / n).astype(float) @ (eigenvectors / np.sqrt(eigenvalues))[
        :, :-9:-1
    ]

    result_df = queries.whitened_vectors(spark, data_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"{RESULT_SCHEMA}, identity_error double, wide_deviation decimal(38,0)"
    )
    actual = collect_sorted_rows(result_df, *result_df.columns[:7])
    squared_norms = (deviations**2).sum(axis=1)
    assert [row[:4] for row in actual] == [
        (i, c, n, d) for i, d in zip(ids, squared_norms) for c in range(1, 9)
    ]
    coordinates, explained, error = (
        np.array([row[4:] for row in actual]).reshape(n, 8, 3).transpose(2, 0, 1)
    )
    assert np.allclose(
        coordinates,
        whitened * np.sign(coordinates[0] * whitened[0]),
        rtol=0,
        atol=1e-10,
    )
    assert (
        np.allclose(explained, eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12)
        and error.max() < 1e-12
    )
