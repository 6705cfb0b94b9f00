"""Product quantization of vectors, with codeword search in the Walsh-Hadamard domain.

Each vector is split into subvectors, and each subvector is replaced by the index of its nearest codeword.
The Walsh-Hadamard transform needs only additions and scales every squared distance by the transform length.
Partial distance search accumulates over the coefficients in sequency order and prunes a codeword once it exceeds
the best distance so far (Lu, Pan and Sun, 2000). The search uses only integers, so codes are deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import make_binary_array, map_chunks, get_string_buffers
from usage_ledger.llm.frames import named
from usage_ledger.llm.vectors import (
    Grid,
    count_rows_and_dimensions,
    aggregate_exact_sums,
    to_longs_or_nulls,
    magnitude,
    map_vectors,
    matrix_to_list_array,
    int_dtype_for_bound,
    filter_finite_vectors,
)
from usage_ledger.session import materialize

MAX_CODEBOOK_SIZE = 256


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Compute the Walsh-Hadamard transform of each row, zero-padded to a power of two.

    Row ``s`` of the result holds the coefficients of sequency ``s`` (``s`` sign changes), one column per input row.
    """
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    spectra = np.zeros((size, 1, len(rows)), rows.dtype)
    spectra[: rows.shape[1], 0] = rows.T
    # Merge adjacent blocks until one remains. Each Walsh function yields two, by appending itself or its negation.
    # An even function ends with its starting sign, so repeating it gives the lower sequency; for an odd one, the higher.
    while len(spectra) > 1:
        left, right = spectra[0::2], spectra[1::2]
        right[:, 1::2] *= -1
        spectra = np.stack([left + right, left - right], axis=2).reshape(
            len(left), 2 * left.shape[1], len(rows)
        )
    return spectra[0]


def _coefficient_slices(size: int) -> Iterator[slice]:
    """Yield the slices of coefficients to sum between pruning checks.

    Slices start at length 1 and grow to 25% of the coefficients already summed. Long subvectors then need few
    checks, and sum at most 25% more terms than with a check after every coefficient.
    """
    start = 0
    while start < size:
        end = start + max(start // 4, 1)
        yield slice(start, end)
        start = end


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each subvector's nearest codeword index and squared distance, and the total number of terms summed.

    Ties go to the lowest index.
    """
    width = parts.shape[1]
    dtype = int_dtype_for_bound(
        2 * (width * (magnitude(parts) + magnitude(entries))) ** 2 + 1
    )
    spectra = walsh_hadamard(parts.astype(dtype, copy=False))
    codeword_spectra = walsh_hadamard(entries.astype(dtype))

    # The codeword closest in the first coefficient provides the initial upper bound on the distance.
    initial_guess = np.abs(spectra[0, :, None] - codeword_spectra[0]).argmin(axis=1)
    nearest = initial_guess.copy()
    min_distances = ((spectra - codeword_spectra[:, initial_guess]) ** 2).sum(axis=0)
    n_terms = spectra.size
    for index, codeword in enumerate(codeword_spectra.T):
        active = np.flatnonzero(initial_guess != index)
        wins_ties = (index < nearest).astype(np.int64)
        margin = (min_distances + wins_ties)[active]
        for coeff_slice in _coefficient_slices(len(spectra)):
            if not len(active):
                break
            diffs = spectra[coeff_slice].take(active, axis=1)
            diffs -= codeword[coeff_slice, None]
            margin -= (
                diffs[0] ** 2
                if len(diffs) == 1
                else np.einsum("ij,ij->j", diffs, diffs)
            )
            n_terms += diffs.size
            (unpruned,) = (margin > 0).nonzero()
            active = active[unpruned]
            margin = margin[unpruned]
        min_distances[active] += wins_ties[active] - margin
        nearest[active] = index
    return nearest, min_distances // len(spectra), n_terms


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace. ``entries[part, index]`` is a codeword, quantized to integers by ``grid``."""

    grid: Grid
    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def assign(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's codeword indexes, one per subspace, and its squared quantization error."""
        subvectors = np.hsplit(matrix, len(self.entries))
        indexes, distances, _ = zip(
            *map(nearest_entries, subvectors, self.entries), strict=True
        )
        dtype = int_dtype_for_bound(sum(map(magnitude, distances)))
        return np.column_stack(indexes), sum(
            subspace_distances.astype(dtype) for subspace_distances in distances
        )

    def tallies(self, matrix: np.ndarray) -> np.ndarray:
        """For each subspace and codeword, return the sum of the assigned subvectors followed by their count."""
        matrix = matrix.astype(
            int_dtype_for_bound(len(matrix) * magnitude(matrix)), copy=False
        )
        accumulators = np.zeros(_accumulator_shape(self.entries), matrix.dtype)
        for acc, subvectors, indexes in zip(
            accumulators, np.hsplit(matrix, len(accumulators)), self.assign(matrix)[0].T
        ):
            np.add.at(
                acc,
                indexes,
                np.column_stack(
                    [subvectors, np.ones(len(subvectors), subvectors.dtype)]
                ),
            )
        return accumulators


def _accumulator_shape(entries: np.ndarray) -> tuple[int, int, int]:
    return *entries.shape[:2], entries.shape[2] + 1


def fit_codebooks(
    df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    grid: Grid = Grid(4096),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Train codebooks on all vectors with Lloyd's algorithm, initialized from those with the ``entries`` smallest ids.

    Each iteration is a single pass that shuffles only per-codeword sums. A codeword is updated to the mean of
    its assigned subvectors, rounded down, or left unchanged if it has none.

    Vectors that are null or contain a null or non-finite component are ignored, and duplicate rows are each
    counted. Null ids sort last, and ties on id are broken by vector. Vectors are zero-padded to a common length
    divisible by ``parts``. With fewer than ``entries`` vectors there is one codeword per vector, so empty
    input produces empty codebooks.
    """
    if not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(f"a codebook has between 1 and {MAX_CODEBOOK_SIZE} entries")
    valid_df = filter_finite_vectors(df, vector_col).select(
        named(id_col).alias("id"), named(vector_col).alias("vector")
    )
    valid_df = materialize(valid_df)
    subvector_width = -(-count_rows_and_dimensions(valid_df, "vector")[1] // parts)
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
    )
    codebooks = Codebooks(
        grid,
        np.stack(np.hsplit(grid.matrix(seed_vectors, parts * subvector_width), parts)),
    )
    for _ in range(rounds):
        totals = aggregate_exact_sums(
            valid_df.select("vector"),
            grid,
            codebooks.width,
            _accumulator_shape(codebooks.entries),
            codebooks.tallies,
        )
        sums, counts = totals[..., :-1], totals[..., -1:]
        centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), codebooks.entries
        )
        if np.array_equal(centroids, codebooks.entries):
            break
        codebooks = Codebooks(grid, centroids)
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Replace each vector with its ``code`` (one byte per subspace) and squared quantization ``error`` in grid units.

    Ties go to the lowest codeword index. The error is exact, or null if it overflows a long. Rows whose
    vector is null or contains a null or non-finite component are dropped, and empty input produces empty
    output. Vectors shorter than the codebook width are zero-padded; longer ones raise an error.
    """

    def encode(matrix: np.ndarray):
        indexes, errors = codebooks.assign(matrix)
        offsets = np.arange(len(matrix) + 1) * len(codebooks.entries)
        return make_binary_array(
            indexes.astype(np.uint8).ravel(), offsets
        ), to_longs_or_nulls(errors)

    return map_vectors(
        df,
        vector_col,
        codebooks.grid,
        codebooks.width,
        "code binary, error long",
        encode,
    )


def decode_vectors(
    df: DataFrame, codebooks: Codebooks, code_col: str = "code"
) -> DataFrame:
    """Replace each code with the ``decoded`` vector in the original units. Rows with a null code are dropped."""
    # Add half a grid step to correct the average bias from flooring during quantization.
    codewords = (
        (codebooks.entries - codebooks.grid.shift).astype(float) + 0.5
    ) / codebooks.grid.scale

    def decode(codes: pa.Array):
        indexes = get_string_buffers(codes)[0].reshape(len(codes), len(codewords))
        return [
            matrix_to_list_array(
                codewords[np.arange(len(codewords)), indexes].reshape(
                    len(codes), codebooks.width
                )
            )
        ]

    encoded_df = df.filter(named(code_col).isNotNull())
    return map_chunks(
        encoded_df, code_col, [named(code_col)], "decoded array<double>", lambda: decode
    )
