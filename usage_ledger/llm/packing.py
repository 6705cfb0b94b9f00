"""Pack documents into full training sequences with balanced compute cost.

With attention restricted to each document piece, a piece's cost has one term that is linear in its
length and one that is quadratic. Pieces are assigned greedily from longest to shortest, each to the
lowest-cost sequence that still has capacity for it.

This algorithm is sequential, so documents are first hash-partitioned into pools of a few megabytes. Each pool
is a random sample of the corpus and is tokenized and packed independently, so token ids are never shuffled.
"""

import heapq
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import (
    make_binary_array,
    lengths_to_offsets,
    sanitize_utf8,
)
from usage_ledger.llm.frames import named, get_shuffle_partitions
from usage_ledger.llm.token_ids import TokenEncoder
from usage_ledger.operators.joins import broadcast_if_small
from usage_ledger.session import materialize

ID_TYPE = np.dtype("<u4")
POOL_BYTES = 4 << 20
_BYTES_PER_ROW = 16
_MAX_POOLS_PER_TASK = 32


class Piece(NamedTuple):
    document: int
    start: int
    length: int


@dataclass
class PackedSequence:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    cost: float = 0
    pieces: list[Piece] = field(default_factory=list)


def transformer_cost(length: int, hidden_size: int = 768) -> float:
    """Estimate a piece's cost in units of one token's matmuls: ``24 d**2`` per token and ``2 d`` per token pair."""
    return length + length**2 / (12 * hidden_size)


def balance(
    lengths: Sequence[int], capacity: int, cost: Callable[[int], float], min_cut: int
) -> list[PackedSequence]:
    """Bin-pack documents of the given lengths into a near-minimal number of sequences, balancing their cost.

    A piece that fits in no sequence is split to fill the largest gap, if both parts have at least ``min_cut`` tokens.
    Otherwise it starts a new sequence. Ties in length or cost go to the earlier piece or sequence.
    """
    pending = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    sequences = [
        PackedSequence(capacity) for _ in range(math.ceil(sum(lengths) / capacity))
    ]
    # Piece lengths never increase, so a sequence remains a candidate until it is assigned a piece.
    candidates_by_cost = [(0, seq_index) for seq_index in range(len(sequences))]
    others_by_space = []
    while pending:
        length = -pending[0][0]
        while others_by_space and -others_by_space[0][0] >= length:
            seq_index = heapq.heappop(others_by_space)[1]
            heapq.heappush(candidates_by_cost, (sequences[seq_index].cost, seq_index))
        if candidates_by_cost:
            seq_index, packed_length = heapq.heappop(candidates_by_cost)[1], length
        elif (
            others_by_space
            and (packed_length := min(-others_by_space[0][0], length - min_cut))
            >= min_cut
        ):
            seq_index = heapq.heappop(others_by_space)[1]
        else:
            seq_index, packed_length = len(sequences), length
            sequences.append(PackedSequence(capacity))

        _, doc_index, start = heapq.heappop(pending)
        if packed_length < length:
            heapq.heappush(
                pending, (packed_length - length, doc_index, start + packed_length)
            )
        seq = sequences[seq_index]
        seq.pieces.append(Piece(doc_index, start, packed_length))
        seq.cost += cost(packed_length)
        seq.room -= packed_length
        heapq.heappush(others_by_space, (-seq.room, seq_index))
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    cost: Callable[[int], float] = transformer_cost,
    min_cut: int = 16,
    pool_bytes: int = POOL_BYTES,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``cost``, ``token_ids`` and ``pieces``.

    Each document is encoded with ``tokenizer``, a serialized ``tokenizers`` model, and followed by ``end_id``.
    ``token_ids`` holds little-endian 32-bit ids, padded to ``capacity`` unless their count is a power of two.
    Each entry in ``pieces`` maps ``length`` ids of ``doc_id``, from ``start`` within its ``doc_tokens`` ids, to
    ``offset`` in the sequence. If ``min_cut`` equals ``capacity``, only documents longer than a sequence are split.

    Sequence ids are assigned round-robin across pools, in descending cost within each pool, so a batch of consecutive
    ids has no straggler. The highest ids have gaps. Ties are broken by a hash of id and text, so the result is
    independent of the input partitioning unless the duplicates of one row exceed the pool size.

    A null or empty text yields only the end id, and long texts are not truncated. Null ids and duplicate rows
    are treated as ordinary documents, other columns are ignored, and empty input yields no sequences.
    """
    if min(capacity, min_cut) < 1:
        raise ValueError("capacity and min_cut must be at least 1")
    texts = docs.select(
        named(doc_id).alias("doc_id"),
        F.coalesce(sanitize_utf8(named(text)), F.lit("")).alias("text"),
    )
    pooled, num_pools = _assign_pools(
        texts.withColumn("key", F.xxhash64("doc_id", "text", F.lit(seed))), pool_bytes
    )
    encoder = TokenEncoder(tokenizer)
    end_token = np.array([end_id], ID_TYPE)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("key")
        tokens = [
            np.concatenate([ids, end_token])
            for ids in encoder.encode_all(pool["text"].combine_chunks())
        ]
        sequences = sorted(
            balance(list(map(len, tokens)), capacity, cost, min_cut),
            key=lambda seq: -seq.cost,
        )
        columns = {
            "sequence_id": np.arange(len(sequences)) * num_pools
            + pool["pool"][0].as_py(),
            "n_tokens": [capacity - seq.room for seq in sequences],
            "cost": [float(seq.cost) for seq in sequences],
            "token_ids": _build_padded_ids(sequences, tokens, capacity, pad_id),
            "pieces": _build_piece_lists(
                sequences, tokens, pool["doc_id"].combine_chunks()
            ),
        }
        return pa.table(columns)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    piece_type = f"struct<doc_id: {id_type}, start: long, length: long, doc_tokens: long, offset: long>"
    schema = f"sequence_id long, n_tokens long, cost double, token_ids binary, pieces array<{piece_type}>"
    # Pools are few and expensive, so distribute them evenly across tasks.
    num_tasks = max(
        min(num_pools, get_shuffle_partitions(docs.sparkSession)),
        math.ceil(num_pools / _MAX_POOLS_PER_TASK),
    )
    return (
        pooled.repartitionById(num_tasks, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def _assign_pools(texts: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Add each row's ``pool``. Hot keys, whose duplicates exceed the pool size, are salted by source partition."""
    size = F.sum(F.octet_length("text") + F.lit(_BYTES_PER_ROW)).alias("bytes")
    key_sizes = materialize(
        texts.groupBy("key").agg(size, F.count("*").alias("repeats"))
    )
    is_hot = (F.col("bytes") > pool_bytes) & (F.col("repeats") > 1)
    total_bytes, num_hot_keys = key_sizes.agg(
        F.sum("bytes"), F.count_if(is_hot)
    ).first()
    num_pools = max(round((total_bytes or 0) / pool_bytes), 1)
    salt = F.lit(None)
    if num_hot_keys:
        texts = texts.withColumn("origin", F.spark_partition_id())
        texts = texts.join(broadcast_if_small(key_sizes.filter(is_hot)), "key", "left")
        salt = F.when(is_hot, F.col("origin"))
    pool_id = F.pmod(F.xxhash64("key", salt), F.lit(num_pools)).cast("int")
    return texts.select("doc_id", "text", "key", pool_id.alias("pool")), num_pools


def _build_padded_ids(
    sequences: list[PackedSequence],
    tokens: list[np.ndarray],
    capacity: int,
    pad_id: int,
) -> pa.Array:
    segments, sizes = [], []
    for seq in sequences:
        num_tokens = capacity - seq.room
        sizes.append(num_tokens if num_tokens.bit_count() == 1 else capacity)
        segments += [
            tokens[doc_index][start : start + length]
            for doc_index, start, length in seq.pieces
        ]
        segments.append(np.full(sizes[-1] - num_tokens, pad_id, ID_TYPE))
    data = np.concatenate(segments, dtype=ID_TYPE).view(np.uint8)
    return make_binary_array(data, lengths_to_offsets(sizes) * ID_TYPE.itemsize).cast(
        pa.binary()
    )


def _build_piece_lists(
    sequences: list[PackedSequence], tokens: list[np.ndarray], doc_ids: pa.Array
) -> pa.Array:
    doc_indices, starts, lengths = np.array(
        [piece for seq in sequences for piece in seq.pieces]
    ).T
    list_offsets = lengths_to_offsets([len(seq.pieces) for seq in sequences])
    token_offsets = lengths_to_offsets(lengths)
    fields = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": np.array(list(map(len, tokens)))[doc_indices],
        "offset": token_offsets[:-1]
        - np.repeat(token_offsets[list_offsets[:-1]], np.diff(list_offsets)),
    }
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )
