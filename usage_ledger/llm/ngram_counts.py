"""Compute corpus-wide n-gram counts and join them back to the texts that contain them.

One row per token would shuffle many times the corpus size, and the full n-gram table does not fit on
one machine. Texts are therefore stored in blocks of one to two million tokens. Each block sends its
distinct n-grams and their counts, compressed, to the shards that own them. Each shard sums the counts
and responds to each block with the totals, in request order. A frequent n-gram costs one entry per block.

The numbers of blocks and shards both grow with the corpus, so an all-to-all exchange would be quadratic. Above
``MAX_FAN_OUT`` shards, messages are routed through levels of relays, as in a butterfly network. A relay aggregates
the requests for its hash range, splits them into narrower ranges, and later routes the totals back.

N-gram orders are counted sequentially, so only one order's shuffle data is on disk at a time.
N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import (
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    split_words,
    text_chunks,
)
from usage_ledger.llm.frames import get_shuffle_partitions
from usage_ledger.session import materialize

BLOCK_BYTES = 10 << 20
TOKENS_PER_SHARD = 1 << 20
MAX_FAN_OUT = 512
_TOKEN_BATCH_SIZE = 1 << 18
_REQUEST_SCHEMA = "receiver long, sender long, gaps binary, counts binary"
_RESPONSE_SCHEMA = "receiver long, sender long, totals binary, n_distinct long"

# Sentinel tokens for the start and end of a text. Words never contain a space, so these cannot collide with one.
_BEGIN, _END = " begin", " end"


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after splitting them into byte planes (byte shuffle)."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        compressor.compress(p.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([bytes([width]), *parts, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : packed[0]] = planes.T
    return value_bytes.view("<u8").ravel()


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each of ``keys`` in that array.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits
    of its hash. A stable sort then fixes the few keys that this leaves out of order.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        correction = np.argsort(sorted_keys, kind="stable")
        order = order[correction]
        sorted_keys = sorted_keys[correction]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys[is_first], inverse


@dataclass(frozen=True)
class Block:
    """Consecutive texts, each with an end token. Per order, ``slots`` indexes the n-gram ending at each token."""

    lengths: np.ndarray
    is_training: np.ndarray
    slots: list[np.ndarray]

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def shifted(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = fill_value
        return lagged

    def parts(self) -> Iterator[tuple[slice, "Block"]]:
        """Split the block into batches of whole texts to limit the memory used by per-token operations."""
        offsets = self.offsets
        boundaries = np.flatnonzero(np.diff(offsets[:-1] // _TOKEN_BATCH_SIZE)) + 1
        for start, end in pairwise([0, *boundaries, len(self.lengths)]):
            slots = [
                order_slots[offsets[start] : offsets[end]] for order_slots in self.slots
            ]
            yield slice(start, end), Block(
                self.lengths[start:end], self.is_training[start:end], slots
            )


def read_block(row: dict, orders: Sequence[int]) -> tuple[Block, list[np.ndarray]]:
    """Deserialize a block with slots for ``orders``. Also return, per order, the sorted hashes the slots index."""
    block = Block(
        unpack(row["lengths"]).astype(np.int64),
        unpack(row["is_training"]).astype(bool),
        [],
    )
    vocabulary = np.frombuffer(row["vocabulary"], "<u8")
    ids = unpack(row["tokens"]).astype(np.int32)
    hashes, keys = vocabulary[ids], []
    for order in range(1, max(orders) + 1):
        if order > 1:
            (padding,) = hash_strings(pa.array([_BEGIN * (order - 1)]))
            hashes = splitmix64(
                block.shifted(hashes, padding) * np.uint64(3) + vocabulary[ids]
            )
        if order in orders:
            unique_hashes, slots = unique_with_inverse(
                hashes if order > 1 else vocabulary
            )
            keys.append(unique_hashes)
            block.slots.append(slots if order > 1 else slots[ids])
    return block, keys


@dataclass(frozen=True)
class Network:
    """A butterfly network whose node ids have ``levels`` digits in base ``fan_out``. The last level holds the shards.

    A message starts at a random node id, and each hop replaces one more digit with that of its target shard.
    Each node therefore has at most ``fan_out`` receivers, about as many senders, and about one shard of data.
    """

    fan_out: int
    levels: int

    @classmethod
    def reaching(cls, num_shards: int, max_fan_out: int = MAX_FAN_OUT) -> "Network":
        levels = max(math.ceil(math.log(num_shards, max_fan_out)), 1)
        return cls(min(math.ceil(num_shards ** (1 / levels)), max_fan_out), levels)

    def questions(
        self, keys: np.ndarray, counts: np.ndarray, sender: int, level: int
    ) -> pa.RecordBatch:
        """Build one request per receiver from sorted keys and counts. Blocks are level 0. Keys are delta-encoded."""
        stride = self.fan_out ** (self.levels - level - 1)
        shard = (
            (keys >> np.uint64(32)) * np.uint64(self.fan_out**self.levels)
            >> np.uint64(32)
        ).view(np.int64)
        shard_prefix = shard // stride
        sender_suffix = (
            sender if level else int(splitmix64(np.array([sender], np.uint64))[0])
        ) % stride
        parts = [
            slice(a, b)
            for a, b in pairwise(
                [0, *np.flatnonzero(np.diff(shard_prefix)) + 1, len(keys)]
            )
        ]
        columns = {
            "receiver": [
                int(shard_prefix[part.start]) * stride + sender_suffix for part in parts
            ],
            "sender": [sender] * len(parts),
            "gaps": [
                compress_ints(np.diff(keys[part], prepend=np.uint64(0)))
                for part in parts
            ],
            "counts": [compress_ints(counts[part]) for part in parts],
        }
        return pa.record_batch(columns)

    def relay(self, level: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that merges the requests to a node at ``level`` and forwards them to the next level."""

        def forward_requests(questions: pa.Table) -> pa.Table:
            merged = _MergedRequests(questions)
            return pa.table(
                self.questions(
                    merged.keys,
                    merged.counts(),
                    questions["receiver"][0].as_py(),
                    level,
                )
            )

        return forward_requests


@dataclass(frozen=True)
class CorpusCounts:
    """Materialized blocks and their responses, plus the counts of training texts, tokens and distinct tokens."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    texts: int
    tokens: int
    distinct_tokens: int

    def per_block(
        self, func: Callable[[pa.Array, Block, list[np.ndarray]], pa.Table], schema
    ) -> DataFrame:
        """Call ``func`` with each batch's passthrough rows, its tokens, and per order each token's training count."""
        orders = range(1, self.order + 1)

        def process_block(block_table: pa.Table, answers: pa.Table) -> pa.Table:
            block = read_block(block_table.drop_columns("rows").to_pylist()[0], orders)[
                0
            ]
            totals = [
                _decode_totals(answers.filter(pc.equal(answers["order"], order)))
                for order in orders
            ]
            rows = block_table["rows"].combine_chunks().flatten()
            return pa.concat_tables(
                func(rows[row_slice], part, list(map(np.take, totals, part.slots)))
                for row_slice, part in block.parts()
            )

        # The groups are few but expensive, so fix the task count instead of letting their size in bytes decide it.
        num_tasks = get_shuffle_partitions(self.blocks.sparkSession)
        blocks, responses = (
            df.repartition(num_tasks, "block").groupBy("block")
            for df in (self.blocks, self.answers)
        )
        return blocks.cogroup(responses).applyInArrow(process_block, schema)


def count_ngrams(
    texts: DataFrame,
    order: int,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> CorpusCounts:
    """Count n-grams up to ``order`` in the training rows of ``texts``, which has columns (row, is_training, text).

    ``row`` is a struct that is passed through for the caller. Blocks are materialized before any message
    refers to their ids, so a retried task sees the same blocks.
    """
    row_type = texts.schema["row"].dataType.simpleString()
    schema = f"rows array<{row_type}>, lengths binary, is_training binary, vocabulary binary, tokens binary, "
    schema += "n_tokens long, training_texts long, training_tokens long"

    def build_blocks(batches):
        yield from map(_serialize_block, text_chunks(batches, "text", block_bytes))
        # Python workers are reused, and later stages need this memory for NumPy rather than Arrow.
        pa.default_memory_pool().release_unused()

    blocks = materialize(
        texts.mapInArrow(build_blocks, schema).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    sums = blocks.agg(
        *map(F.sum, ("n_tokens", "training_texts", "training_tokens"))
    ).first()
    total_tokens, training_texts, training_tokens = (value or 0 for value in sums)
    num_shards = max(
        math.ceil(total_tokens / TOKENS_PER_SHARD),
        get_shuffle_partitions(texts.sparkSession),
    )
    network = Network.reaching(num_shards, max_fan_out)
    responses = [
        _count_ngrams_of_order(blocks, n, network) for n in range(1, order + 1)
    ]
    distinct_tokens = responses[0].agg(F.sum("n_distinct")).first()[0] or 0
    all_responses = reduce(DataFrame.unionByName, responses)
    return CorpusCounts(
        blocks, all_responses, order, training_texts, training_tokens, distinct_tokens
    )


def _count_ngrams_of_order(
    blocks: DataFrame, order: int, network: Network
) -> DataFrame:
    """Return each block's responses for one n-gram order, materialized so the request shuffles can be freed."""

    def build_requests(batches):
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block, (keys,) = read_block(row, [order])
                counts = np.bincount(
                    block.slots[0][np.repeat(block.is_training, block.lengths)],
                    minlength=len(keys),
                )
                yield network.questions(keys, counts, row["block"], level=0)

    def group_by_receiver(messages: DataFrame):
        return messages.repartition(
            get_shuffle_partitions(blocks.sparkSession), "receiver"
        ).groupBy("receiver")

    levels = [
        group_by_receiver(
            blocks.drop("rows").mapInArrow(build_requests, _REQUEST_SCHEMA)
        )
    ]
    for level in range(1, network.levels):
        levels.append(
            group_by_receiver(
                levels[-1].applyInArrow(network.relay(level), _REQUEST_SCHEMA)
            )
        )
    responses = levels.pop().applyInArrow(_answer_requests, _RESPONSE_SCHEMA)
    for requests in reversed(levels):
        responses = requests.cogroup(group_by_receiver(responses)).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )
    return (
        materialize(responses)
        .withColumnRenamed("receiver", "block")
        .withColumn("order", F.lit(order))
    )


def _serialize_block(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(chunk["text"]))
    hashes = np.append(hash_strings(words.vocabulary), hash_strings(pa.array([_END])))
    ids = np.insert(words.ids, words.offsets[1:], len(words.vocabulary))
    # Assign small ids to frequent words so they compress well.
    by_frequency = np.argsort(-np.bincount(ids), kind="stable")
    lengths = np.diff(words.offsets) + 1
    is_training = chunk["is_training"].to_numpy(zero_copy_only=False)
    columns = {
        "rows": pa.ListArray.from_arrays([0, len(chunk)], chunk["row"]),
        "lengths": [compress_ints(lengths)],
        "is_training": [compress_ints(is_training)],
        "vocabulary": [hashes[by_frequency].astype("<u8").tobytes()],
        "tokens": [compress_ints(np.argsort(by_frequency)[ids])],
        "n_tokens": [len(ids)],
        "training_texts": [int(is_training.sum())],
        "training_tokens": [int(lengths[is_training].sum())],
    }
    return pa.record_batch(columns)


class _MergedRequests:
    """The deduplicated n-grams from all requests sent to one node."""

    def __init__(self, questions: pa.Table):
        request_keys = [
            np.cumsum(unpack(deltas)) for deltas in questions["gaps"].to_pylist()
        ]
        self.questions = questions
        self.offsets = lengths_to_offsets(list(map(len, request_keys)))
        self.keys, self.slots = unique_with_inverse(np.concatenate(request_keys))

    def counts(self) -> np.ndarray:
        partial_counts = np.concatenate(
            list(map(unpack, self.questions["counts"].to_pylist()))
        )
        return np.bincount(self.slots, partial_counts).astype(np.int64)

    def answers(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Build one response per sender, with totals in request order. Only the first carries ``n_distinct``."""
        packed = [
            compress_ints(totals[self.slots[start:end]])
            for start, end in pairwise(self.offsets)
        ]
        columns = {
            "receiver": self.questions["sender"],
            "sender": self.questions["receiver"],
            "totals": packed,
        }
        return pa.table(
            columns | {"n_distinct": [n_distinct] + [0] * (len(packed) - 1)}
        )


def _answer_requests(questions: pa.Table) -> pa.Table:
    merged = _MergedRequests(questions)
    totals = merged.counts()
    return merged.answers(totals, int(np.count_nonzero(totals)))


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _MergedRequests(questions).answers(
        _decode_totals(answers), pc.sum(answers["n_distinct"]).as_py()
    )


def _decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the responses to one block or relay into the corpus-wide count of each requested n-gram."""
    return np.concatenate(
        list(map(unpack, answers.sort_by("sender")["totals"].to_pylist()))
    ).view(np.int64)
