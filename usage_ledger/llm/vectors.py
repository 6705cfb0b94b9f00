"""Embedding vectors as integer matrices, with exact arithmetic at any magnitude.

Values use int64 where a bound rules out overflow, and Python's arbitrary-precision integers otherwise.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import make_list_array, map_chunks
from usage_ledger.llm.frames import named

LONG_MAX = (1 << 63) - 1
DECIMAL_DIGITS = 38
_MAX_BATCH_ELEMENTS = 1 << 19
_DIGIT_BITS = 32
# Well above the float32 range, but small enough that sums of squares don't overflow a double.
_MAX_COMPONENT = 1e100


class Grid(NamedTuple):
    """Quantizes a component ``x`` to the integer ``floor(scale * x) + shift``."""

    scale: int = 1
    shift: int = 0

    def matrix(self, vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
        """Quantize the vectors into a matrix with one row each. Vectors shorter than ``width`` are zero-padded."""
        lengths = pc.list_value_length(vectors).to_numpy()
        if lengths.max(initial=0) > width:
            raise ValueError(
                f"a vector has {lengths.max()} components, where at most {width} are expected"
            )
        values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
        scaled = np.floor(values.astype(float) * self.scale)
        if (max_abs := np.abs(scaled).max(initial=0)) > _MAX_COMPONENT:
            raise OverflowError(
                f"a component of {max_abs:g} is too large to be squared"
            )
        dtype = int_dtype_for_bound(2 * (int(max_abs) + abs(self.shift)))
        matrix = np.zeros((len(lengths), width), dtype)
        if values.dtype.kind == "i":
            quantized = values.astype(dtype) * self.scale
        else:
            quantized = list(map(int, scaled)) if dtype is object else scaled
        matrix[np.arange(width) < lengths[:, None]] = quantized
        return matrix + self.shift


def int_dtype_for_bound(bound: int | float) -> type:
    """Return the fastest dtype that can hold every integer from ``-bound`` to ``bound``."""
    return np.int64 if bound < LONG_MAX else object


def magnitude(numbers: np.ndarray) -> int:
    return int(np.abs(numbers).max(initial=0))


def to_longs_or_nulls(numbers: np.ndarray) -> pa.Array:
    """Convert non-negative integers to an Arrow array of longs, with null on overflow."""
    overflows = numbers > LONG_MAX
    return pa.array(np.where(overflows, 0, numbers).astype(np.int64), mask=overflows)


def to_decimals_or_nulls(numbers: np.ndarray) -> pa.Array:
    """Convert non-negative arbitrary-precision integers to Spark's widest decimal type, with null on overflow."""
    overflows = numbers >= 10**DECIMAL_DIGITS
    return pa.array(np.where(overflows, None, numbers), pa.decimal128(DECIMAL_DIGITS))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return make_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def filter_finite_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Keep rows whose vector is non-null and has no null, infinite or NaN component."""
    return df.filter(
        F.forall(named(vector_col), lambda x: F.abs(x.cast("double")) < float("inf"))
    )


def count_rows_and_dimensions(df: DataFrame, vector_col: str) -> tuple[int, int]:
    """Return the row count and the maximum vector length."""
    n_rows, width = df.agg(F.count("*"), F.max(F.size(named(vector_col)))).first()
    return n_rows, width or 0


def _split_batches(
    batches: Iterable[pa.RecordBatch], _column: int, width: int
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_MAX_BATCH_ELEMENTS // max(width, 1), 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def map_vectors(
    df: DataFrame,
    vector_col: str,
    grid: Grid,
    width: int,
    result_schema: str,
    batch_fn: Callable[[np.ndarray], Sequence],
) -> DataFrame:
    """Replace the vector column with the ``result_schema`` columns that ``batch_fn`` computes per quantized batch.

    Rows without a finite vector are dropped.
    """

    def init_task():
        return lambda vectors: batch_fn(grid.matrix(vectors, width))

    valid_df = filter_finite_vectors(df, vector_col)
    return map_chunks(
        valid_df,
        vector_col,
        [named(vector_col)],
        result_schema,
        init_task,
        partial(_split_batches, width=width),
    )


def aggregate_exact_sums(
    vectors_df: DataFrame,
    grid: Grid,
    width: int,
    shape: tuple[int, ...],
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn`` over a single-column DataFrame of finite vectors, as arbitrary-precision integers.

    Each task aggregates its partition and emits the totals as signed 32-bit digits. Spark sums each digit position
    separately to avoid overflow, and the data collected to the driver depends on ``shape``, not on the row count.
    """
    base = 1 << _DIGIT_BITS

    def sum_partition(batches):
        totals = np.zeros(shape, object).ravel()
        for chunk in _split_batches(batches, 0, width):
            totals += (
                batch_fn(grid.matrix(chunk.column(0), width)).ravel().astype(object)
            )
        for place in count():
            cells = np.flatnonzero(totals)
            if not len(cells):
                return
            digits = (totals + base // 2) % base - base // 2
            totals = (totals - digits) // base
            columns = [
                cells,
                np.full(len(cells), place),
                digits[cells].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["cell", "place", "digit"])

    partial_sums_df = vectors_df.toDF("vector").mapInArrow(
        sum_partition, "cell long, place long, digit long"
    )
    cells, places, sums = (
        partial_sums_df.groupBy("cell", "place").agg(F.sum("digit")).toArrow().columns
    )
    totals = np.zeros(shape, object).ravel()
    np.add.at(
        totals,
        cells.to_numpy(),
        sums.to_numpy().astype(object) * base ** places.to_numpy().astype(object),
    )
    return totals.reshape(shape)
