"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimate of each
order. The interpolation weights are bucketed by context frequency and fitted by
expectation-maximisation on leave-one-out counts: each training text in turn is removed from the counts
and predicted from the remaining texts.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import sanitize_utf8
from usage_ledger.llm.frames import named, eager_shuffle_cleanup
from usage_ledger.llm.ngram_counts import (
    BLOCK_BYTES,
    MAX_FAN_OUT,
    Block,
    CorpusCounts,
    count_ngrams,
)

# A context's bucket is the number of bounds that its count reaches; bucket 0 is an unseen context.
BUCKET_BOUNDS = np.array([1, 2, 3, 5, 10, 30, 100, 1_000, 10_000, 100_000, 1_000_000])
MAX_ORDER = 4
_NUM_BUCKETS = len(BUCKET_BOUNDS) + 1
# Held-out tokens are grouped by each estimate's rounded log2 ratio to the largest, clipped at this many levels.
_QUANTIZATION_LEVELS = 20


class _CorpusTotals(NamedTuple):
    texts: int
    tokens: int
    distinct_tokens: int


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train on the rows that aren't ``held_out``, then score every row.

    Texts are tokenized into ASCII-lowercased words plus one end token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-half unigrams), ``score`` (under the model) and ``perplexity``.

    A null or empty text has only the end token, and long texts are not truncated. A null ``held_out`` is treated
    as false. Duplicate rows are counted and scored separately, and empty input returns no rows. With no training
    rows, every token is the unknown word and has probability 1.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    held_out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        F.struct(named(doc_id).alias("doc_id")).alias("row"),
        (~held_out).alias("is_training"),
        sanitize_utf8(named(text)).alias("text"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        corpus = count_ngrams(texts, order, block_bytes, max_fan_out)
        weights = learn_weights(corpus)
    totals = _CorpusTotals(corpus.texts, corpus.tokens, corpus.distinct_tokens)

    def score_block(rows: pa.Array, block: Block, counts: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _estimate_probabilities(
            block, counts, totals.texts, totals.tokens, totals.distinct_tokens
        )
        model_probs = sum(
            weights[buckets, i] * estimate for i, estimate in enumerate(estimates)
        )
        base_probs = (counts[0] + 0.5) / (
            totals.tokens + 0.5 * (totals.distinct_tokens + 1)
        )
        starts = block.offsets[:-1]
        columns = {
            "doc_id": rows.field("doc_id"),
            "held_out": ~block.is_training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), totals.tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), starts),
            "score": np.add.reduceat(np.log10(model_probs), starts),
        }
        return pa.table(columns)

    schema = f"doc_id {texts.schema['row'].dataType['doc_id'].dataType.simpleString()}, held_out boolean, "
    schema += "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return corpus.per_block(score_block, schema).withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _estimate_probabilities(
    block: Block, counts: list[np.ndarray], n_texts, tokens, distinct_tokens: int
):
    """Return each token's bucket and its probability under the uniform distribution and each n-gram order.

    Every token except the end token has a successor, so a context's count is the previous token's n-gram count.
    """
    buckets = np.zeros(len(counts[0]), np.int32)
    estimates = [
        np.float64(1 / (distinct_tokens + 1)),
        counts[0] / np.maximum(tokens, 1),
    ]
    for lower_order_counts, ngram_counts in zip(counts, counts[1:]):
        context_counts = block.shifted(lower_order_counts, n_texts)
        buckets = buckets * _NUM_BUCKETS + sum(
            (context_counts >= bound).view(np.int8) for bound in BUCKET_BOUNDS
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
    return buckets, estimates


def _aggregate_leave_one_out(
    block: Block, counts: list[np.ndarray], totals: _CorpusTotals
) -> pa.Table:
    """Quantize the training tokens' leave-one-out estimates and return the token count and sums per grid cell."""
    train_indices = np.flatnonzero(np.repeat(block.is_training, block.lengths))
    text_ids = np.repeat(np.arange(len(block.lengths)), block.lengths)
    for count, slots in zip(counts, block.slots, strict=True):
        # Sorting by (n-gram, position) makes an n-gram's occurrences within one text a contiguous run.
        occurrences = np.sort(
            slots[train_indices].astype(np.int64) << 32 | train_indices
        )
        positions = occurrences & 0xFFFFFFFF
        run_lengths = np.diff(
            np.flatnonzero(
                np.diff(
                    occurrences - positions | text_ids[positions], prepend=-1, append=-1
                )
            )
        )
        count[positions] -= np.repeat(run_lengths, run_lengths)
    remaining_tokens = totals.tokens - block.lengths[text_ids]
    buckets, estimates = _estimate_probabilities(
        block, counts, totals.texts - 1, remaining_tokens, totals.distinct_tokens
    )

    # The weights depend only on the ratios between a token's estimates.
    estimates = [estimates[0], *(estimate[train_indices] for estimate in estimates[1:])]
    max_estimate = reduce(np.maximum, estimates)
    cells = buckets[train_indices].astype(np.int64)
    ratios = [(estimate / max_estimate).astype(np.float32) for estimate in estimates]
    for ratio in ratios:
        cells = cells * (_QUANTIZATION_LEVELS + 1) + np.rint(
            -np.log2(np.maximum(ratio, 2.0**-_QUANTIZATION_LEVELS))
        ).astype(np.int8)
    encoded_cells = pa.array(cells).dictionary_encode()
    cell_indices = encoded_cells.indices.to_numpy()
    sums = {
        f"sum_{i}": np.bincount(cell_indices, ratio).astype(float)
        for i, ratio in enumerate(ratios)
    }
    return pa.table(
        {"cell": encoded_cells.dictionary, "tokens": np.bincount(cell_indices), **sums}
    )


def learn_weights(corpus: CorpusCounts) -> np.ndarray:
    """Learn each bucket's interpolation weights in one pass over the training tokens.

    Tokens are reduced to their mean estimates per cell of a fixed grid, which bounds the data collected to the driver.
    """
    totals = _CorpusTotals(corpus.texts, corpus.tokens, corpus.distinct_tokens)
    sum_cols = [f"sum_{i}" for i in range(corpus.order + 1)]
    schema = ", ".join(
        ["cell long, tokens long", *(f"{name} double" for name in sum_cols)]
    )
    cells = corpus.per_block(
        lambda _, block, counts: _aggregate_leave_one_out(block, counts, totals), schema
    )
    histogram = cells.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ("tokens", *sum_cols))
    )
    histogram = histogram.toArrow().sort_by("cell")
    grid_shape = (
        _NUM_BUCKETS ** (corpus.order - 1),
        *[_QUANTIZATION_LEVELS + 1] * (corpus.order + 1),
    )
    buckets = np.unravel_index(histogram["cell"].to_numpy(), grid_shape)[0]
    estimates = np.column_stack(
        [
            histogram[name].to_numpy() / histogram["tokens"].to_numpy()
            for name in sum_cols
        ]
    )

    # An order with an unseen context has no estimate, so it gets zero weight.
    context_buckets = (
        np.indices([_NUM_BUCKETS] * (corpus.order - 1))
        .reshape(corpus.order - 1, grid_shape[0])
        .T
    )
    active_mask = np.column_stack(
        [
            np.ones(grid_shape[0]),
            np.full(grid_shape[0], corpus.tokens > 0),
            context_buckets > 0,
        ]
    )
    return fit_interpolation_weights(
        buckets, estimates, histogram["tokens"].to_numpy(), active_mask
    )


def fit_interpolation_weights(
    buckets: np.ndarray,
    estimates: np.ndarray,
    tokens: np.ndarray,
    active_mask: np.ndarray,
    rounds: int = 200,
) -> np.ndarray:
    """Fit the weights by EM to maximise held-out likelihood, with a pseudocount of one per active component."""
    weights = active_mask / active_mask.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (
            tokens / np.maximum(responsibilities.sum(axis=1), np.finfo(float).tiny)
        )[:, None]
        expected_counts = active_mask + np.column_stack(
            [
                np.bincount(buckets, component, len(active_mask))
                for component in responsibilities.T
            ]
        )
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < 1e-4:
            break
    return weights
