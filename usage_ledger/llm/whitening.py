"""PCA whitening for embeddings, using a covariance matrix derived from variances alone.

By the polarisation identity, ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``, so the covariance needs only
sums of squares: of each centred dimension, and of each pairwise sum of dimensions. In floating point the
subtraction would suffer catastrophic cancellation. Here the vectors are quantized to integers and the sums
are exact, so each covariance is rounded once and does not depend on partitioning.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.frames import named
from usage_ledger.llm.vectors import (
    DECIMAL_DIGITS,
    Grid,
    count_rows_and_dimensions,
    to_decimals_or_nulls,
    aggregate_exact_sums,
    magnitude,
    map_vectors,
    matrix_to_list_array,
    int_dtype_for_bound,
    filter_finite_vectors,
)


@dataclass(frozen=True)
class ExactMean:
    """The mean of ``n`` vectors, stored exactly as ``whole + remainder / n``."""

    n: int
    whole: np.ndarray
    remainder: np.ndarray

    def offsets(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the integer part of the mean from each vector."""
        dtype = int_dtype_for_bound(magnitude(matrix) + magnitude(self.whole))
        return matrix.astype(dtype, copy=False) - self.whole.astype(dtype)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of ``directions`` are unit eigenvectors of ``covariance``, and ``variances`` holds
    their eigenvalues in descending order.
    """

    grid: Grid
    centre: ExactMean
    covariance: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (np.trace(self.covariance) or 1)


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    grid: Grid = Grid(1 << 16),
    vector_col: str = "embedding",
) -> WhiteningModel:
    """Quantize the vectors to ``grid`` and fit the top ``components`` principal components (all by default).

    Vectors that are null or contain a null or non-finite entry are ignored, shorter vectors are zero-padded,
    and duplicate rows are all counted. Each eigenvector is signed so that its largest-magnitude entry is
    positive. Repeated eigenvalues get an arbitrary but deterministic basis of their eigenspace, and
    eigenvalues too small to distinguish from 0 in double precision are set to 0.
    An empty DataFrame yields a model with no components.
    """
    vectors = filter_finite_vectors(df, vector_col).select(named(vector_col))
    n, num_dims = count_rows_and_dimensions(vectors, vector_col)
    sums = aggregate_exact_sums(vectors, grid, num_dims, (num_dims,), _column_sums)
    mean = ExactMean(n, sums // max(n, 1), sums % max(n, 1))
    packed_shape = (num_dims * (num_dims + 1) // 2,)
    sum_squares = aggregate_exact_sums(
        vectors,
        grid,
        num_dims,
        packed_shape,
        lambda matrix: squared_sums(mean.offsets(matrix)),
    )
    covariance = covariance_from_squared_sums(sum_squares, mean)

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues, eigenvectors = (
        eigenvalues[::-1][:components],
        eigenvectors[:, ::-1][:, :components],
    )
    tolerance = num_dims * np.finfo(float).eps * eigenvalues.max(initial=0)
    signs = [np.sign(max(eigenvector, key=abs)) for eigenvector in eigenvectors.T]
    return WhiteningModel(
        grid,
        mean,
        covariance,
        eigenvectors * signs,
        np.where(eigenvalues > tolerance, eigenvalues, 0),
    )


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix.astype(
        int_dtype_for_bound(len(matrix) * magnitude(matrix)), copy=False
    ).sum(axis=0)


def squared_sums(offsets: np.ndarray) -> np.ndarray:
    """Return the sum of squares of each dimension, followed by that of each pairwise sum of dimensions ``i < j``."""
    bound = len(offsets) * (2 * magnitude(offsets)) ** 2
    # Doubles multiply faster than longs and remain exact as long as every sum stays below 2 ** 53.
    dimensions = np.ascontiguousarray(
        offsets.T, float if bound < 2**53 else int_dtype_for_bound(bound)
    )
    pair_sums = (dimensions[i] + dimensions[i + 1 :] for i in range(len(dimensions)))
    return np.concatenate(
        [_squared_row_norms(dimensions), *map(_squared_row_norms, pair_sums)]
    ).astype(int_dtype_for_bound(bound), copy=False)


def _squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def covariance_from_squared_sums(
    sum_squares: np.ndarray, mean: ExactMean
) -> np.ndarray:
    """Compute the population covariance matrix (divisor ``n``) from the aggregated ``squared_sums``."""
    n = mean.n
    remainder = mean.remainder
    num_dims = len(mean.whole)
    i, j = np.triu_indices(num_dims, 1)
    # Variances scaled by n ** 2. The remainder terms correct for centring on the integer part of the mean.
    scaled_var = n * sum_squares[:num_dims] - remainder**2
    scaled_pair_var = n * sum_squares[num_dims:] - (remainder[i] + remainder[j]) ** 2
    covariance = np.diag((scaled_var / n**2).astype(float))
    covariance[i, j] = covariance[j, i] = (
        scaled_pair_var - scaled_var[i] - scaled_var[j]
    ) / (2 * n**2)
    return covariance


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Replace the vector column with ``whitened`` and ``deviation`` columns, without a shuffle.

    ``deviation`` is the squared distance from the mean, scaled by ``n ** 2`` to make it an integer. It would
    overflow a long at a few million vectors, so it is an exact decimal that is null only beyond 38 digits.
    Coordinates along zero-variance components are 0.

    Rows whose vector is null or contains a null or non-finite entry are dropped, and empty input yields empty
    output. Shorter vectors are zero-padded; a vector longer than any seen during fitting raises an error.
    """
    mean = model.centre
    mean_fraction = (mean.remainder / mean.n).astype(float)
    projection = model.directions / np.sqrt(
        np.where(model.variances > 0, model.variances, np.inf)
    )

    def whiten_batch(matrix: np.ndarray):
        offsets = mean.offsets(matrix)
        # Unlike matmul, einsum rounds each row the same way regardless of the other rows in the batch.
        whitened = np.einsum(
            "ij,jk->ik", offsets.astype(float) - mean_fraction, projection
        )
        return matrix_to_list_array(whitened), to_decimals_or_nulls(
            _scaled_squared_distances(offsets, mean)
        )

    output_schema = f"whitened array<double>, deviation decimal({DECIMAL_DIGITS}, 0)"
    return map_vectors(
        df, vector_col, model.grid, len(mean.whole), output_schema, whiten_batch
    )


def _scaled_squared_distances(offsets: np.ndarray, mean: ExactMean) -> np.ndarray:
    """Sum ``(n * offset - remainder) ** 2`` per row, expanding the square to minimise big-integer arithmetic."""
    n, max_offset = mean.n, magnitude(offsets)
    offsets = offsets.astype(
        int_dtype_for_bound(offsets.shape[1] * max_offset * max(max_offset, n)),
        copy=False,
    )
    squared_norms = _squared_row_norms(offsets)
    cross_terms = offsets @ mean.remainder.astype(offsets.dtype)
    return (
        n**2 * squared_norms.astype(object)
        - 2 * n * cross_terms.astype(object)
        + sum(mean.remainder**2)
    )


def identity_error(df: DataFrame, whitened_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity; 0 for empty input."""

    def accumulate_moments(batches):
        gram = 0
        for batch in filter(len, batches):
            coordinates = batch.column(0).flatten().to_numpy()
            augmented = np.column_stack(
                [np.ones(len(batch)), coordinates.reshape(len(batch), -1)]
            )
            gram = gram + augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(np.size(gram)), "total": np.ravel(gram).astype(float)}
        )

    partial_sums = df.select(named(whitened_col).alias("whitened")).mapInArrow(
        accumulate_moments, "cell long, total double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if len(totals) <= 1:
        return 0.0
    moments = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())
