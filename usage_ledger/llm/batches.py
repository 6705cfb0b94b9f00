"""Helpers for running NumPy code over text columns in Spark tasks, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from usage_ledger.llm.frames import columns_except, named

CHUNK_BYTES = 4 << 20
_BYTES_PER_ROW = 64


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return F.make_valid_utf8(text.cast("string"))


def text_chunks(
    batches: Iterable[pa.RecordBatch], text: int | str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches at row boundaries into chunks of about ``max_bytes`` of text."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch.column(text))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + _BYTES_PER_ROW
        )
        if len(row_sizes):
            target_bytes = row_sizes.sum() / -(-row_sizes.sum() // max_bytes)
            chunk_ids = (np.cumsum(row_sizes) - row_sizes) // target_bytes
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(row_sizes)]
            ):
                yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    text: str,
    result_ddl: str,
    init_task: Callable[[], Callable[..., Sequence]],
    inputs: Sequence[Column] = (),
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the text column with the columns declared in ``result_ddl``, without a shuffle.

    ``init_task`` runs once per task. It returns a function that takes a chunk's texts and any additional
    ``inputs`` as Arrow arrays, and returns one sequence per result column.
    """
    chunker = partial(text_chunks, max_bytes=max_bytes)
    return map_chunks(
        docs,
        text,
        [sanitize_utf8(named(text)), *inputs],
        result_ddl,
        init_task,
        chunker,
    )


def map_chunks(
    df: DataFrame,
    replaced_col: str,
    inputs: Sequence[Column],
    result_ddl: str,
    init_task: Callable[[], Callable[..., Sequence]],
    chunker: Callable[
        [Iterable[pa.RecordBatch], int], Iterable[pa.RecordBatch]
    ] = lambda batches, _: batches,
) -> DataFrame:
    """Replace a column with the ``result_ddl`` columns, computed from ``inputs``.

    ``chunker`` splits the record batches into chunks based on the first input column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = columns_except(df, replaced_col, *result_schema.names)
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *result_schema.fields]
    )
    result_types = to_arrow_schema(result_schema).types
    names = schema.names
    input_start = len(passthrough_cols)

    def process_batches(batches):
        process_chunk = init_task()
        for chunk in chunker(batches, input_start):
            values = zip(
                process_chunk(*chunk.columns[input_start:]), result_types, strict=True
            )
            arrays = [
                v.cast(dtype) if isinstance(v, pa.Array) else pa.array(v, dtype)
                for v, dtype in values
            ]
            yield pa.RecordBatch.from_arrays(
                [*chunk.columns[:input_start], *arrays], names
            )

    columns = [*map(named, passthrough_cols), *inputs]
    return df.select(
        *(column.alias(f"c{i}") for i, column in enumerate(columns))
    ).mapInArrow(process_batches, schema)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts.

    The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (space, and tab through carriage return). A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets. Nulls are treated as empty strings."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``get_string_buffers``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_list_array(
    values: np.ndarray, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=is_null
    )
