import math
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    sort_rows,
    ascii_lower,
    make_docs_from_texts,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from usage_ledger.llm import language_model, ngram_counts, queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.language_model import (
    BUCKET_BOUNDS,
    fit_interpolation_weights,
    score_texts,
)
from usage_ledger.llm.ngram_counts import (
    MAX_FAN_OUT,
    Network,
    unique_with_inverse,
    compress_ints,
    unpack,
)

RESULT_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


def trigrams(text: str | None) -> list[tuple]:
    tokens = [0, 0, *split_on_whitespace(ascii_lower(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_scores(rows: list[tuple], weights: np.ndarray) -> list[tuple]:
    """Score ``(doc_id, held_out, text)`` rows with an in-memory reference implementation of the model."""
    train_ngrams = [
        ngram for _, held_out, text in rows if not held_out for ngram in trigrams(text)
    ]
    ngram_freqs = Counter(ngram[i:] for ngram in train_ngrams for i in range(3))
    context_freqs = Counter(ngram[i:2] for ngram in train_ngrams for i in range(3))
    train_tokens = len(train_ngrams)
    vocab_size = len({ngram[2] for ngram in train_ngrams})
    bounds = BUCKET_BOUNDS.tolist()

    def interpolate_probability(ngram: tuple) -> float:
        bigram_bucket, trigram_bucket = (
            bisect_right(bounds, context_freqs[ngram[i:2]]) for i in (1, 0)
        )
        estimates = [
            ngram_freqs[ngram[i:]] / max(context_freqs[ngram[i:2]], 1)
            for i in (2, 1, 0)
        ]
        return weights[bigram_bucket * (len(bounds) + 1) + trigram_bucket] @ [
            1 / (vocab_size + 1),
            *estimates,
        ]

    def score_document(ngrams: list[tuple]) -> tuple:
        base_score = sum(
            math.log10(
                (ngram_freqs[ngram[2:]] + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
            )
            for ngram in ngrams
        )
        n_known = sum(ngram_freqs[ngram[2:]] > 0 for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            train_tokens,
            base_score,
            sum(math.log10(interpolate_probability(ngram)) for ngram in ngrams),
        )

    return sort_rows(
        (i, held_out, *score_document(trigrams(text))) for i, held_out, text in rows
    )


@pytest.fixture
def weights(monkeypatch) -> list[np.ndarray]:
    """Capture the interpolation weights of each model trained during the test."""
    captured = []
    original_learn_weights = language_model.learn_weights
    monkeypatch.setattr(
        language_model,
        "learn_weights",
        lambda corpus: captured.append(original_learn_weights(corpus)) or captured[-1],
    )
    return captured


def assert_scores_close(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-9
    )


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 5, 3])
def test_edge_case_rows_match_reference_with_many_blocks_and_up_to_three_routing_levels(
    spark, weights, monkeypatch, max_fan_out
):
    monkeypatch.setattr(ngram_counts, "TOKENS_PER_SHARD", 2_000)
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    actual = collect_sorted_rows(
        score_texts(
            docs, F.col("doc_id") % 4 == 1, block_bytes=500, max_fan_out=max_fan_out
        ),
        *RESULT_COLUMNS,
    )
    assert_scores_close(
        actual,
        reference_scores(
            [
                (i, i is not None and i % 4 == 1, text)
                for i, text, *_ in make_edge_case_rows()
            ],
            weights[0],
        ),
    )
    assert np.allclose(weights[0].sum(axis=1), 1)


@pytest.mark.parametrize("shards", [1, 76, 512, 4_529, 150_929, 15_092_900])
def test_fan_out_stays_bounded_up_to_100_tb_scale(shards):
    network = Network.reaching(shards)
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64))
    assert shards <= network.fan_out**network.levels < 1.1 * shards + 1
    sender, first_key = 7, keys[0]
    for level in range(network.levels):
        requests = network.questions(keys, np.ones(len(keys), int), sender, level)
        assert len(requests) <= network.fan_out <= MAX_FAN_OUT
        sender = requests["receiver"][-1].as_py()
        keys = np.cumsum(unpack(requests["gaps"][-1].as_py()))
    assert (
        keys[-1] > first_key
        and sender == (int(keys[-1]) >> 32) * network.fan_out**network.levels >> 32
    )


def test_handles_empty_training_set_and_empty_input(spark):
    docs = make_docs_from_texts(spark, ["a b", None])
    assert collect_sorted_rows(score_texts(docs, F.lit(True)), *RESULT_COLUMNS) == [
        (0, True, 3, 0, 0, 0, 0),
        (1, True, 1, 0, 0, 0, 0),
    ]
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_higher_order_lowers_perplexity_when_context_is_predictive(spark, order):
    docs = make_docs_from_texts(spark, ["a b a c " * (5 + i % 3) for i in range(30)])
    perplexity = (
        score_texts(docs, F.col("doc_id") == 0, order)
        .filter("held_out")
        .first()
        .perplexity
    )
    assert perplexity == pytest.approx({1: 3.3, 2: 1.55, 4: 1.15}[order], rel=0.1)


def reference_weights(texts: list[str]) -> np.ndarray:
    """Fit interpolation weights with EM on unrounded, per-token leave-one-document-out estimates."""
    corpus = list(map(trigrams, texts))
    bounds = BUCKET_BOUNDS.tolist()

    def count_ngrams(ngrams) -> Counter:
        return Counter(
            (end, ngram[i:end]) for ngram in ngrams for i in range(3) for end in (2, 3)
        )

    corpus_counts = count_ngrams(ngram for ngrams in corpus for ngram in ngrams)
    buckets = []
    estimates = []
    uniform_prob = 1 / (len({ngram[2] for ngrams in corpus for ngram in ngrams}) + 1)
    for ngrams in corpus:
        doc_counts = count_ngrams(ngrams)
        for ngram in ngrams:
            context_freqs, ngram_freqs = (
                [
                    corpus_counts[end, ngram[i:end]] - doc_counts[end, ngram[i:end]]
                    for i in (2, 1, 0)
                ]
                for end in (2, 3)
            )
            buckets.append(
                bisect_right(bounds, context_freqs[1]) * (len(bounds) + 1)
                + bisect_right(bounds, context_freqs[2])
            )
            estimates.append(
                [
                    uniform_prob,
                    *(
                        ngram_freq / max(context_freq, 1)
                        for ngram_freq, context_freq in zip(ngram_freqs, context_freqs)
                    ),
                ]
            )
    component_mask = [
        [1, 1, bigram_bucket > 0, trigram_bucket > 0]
        for bigram_bucket in range(len(bounds) + 1)
        for trigram_bucket in range(len(bounds) + 1)
    ]
    return fit_interpolation_weights(
        np.array(buckets),
        np.array(estimates),
        np.ones(len(buckets)),
        np.array(component_mask),
    )


def test_weights_from_binned_tokens_match_unrounded_leave_one_out_weights(
    spark, data_root, weights
):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    rows = [
        (i, i % 5 == 1, text) for i, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    actual = collect_sorted_rows(
        score_texts(docs, F.col("doc_id") % 5 == 1), *RESULT_COLUMNS
    )
    exact_weights = reference_weights(
        [text for _, held_out, text in rows if not held_out]
    )
    assert np.abs(weights[0] - exact_weights).max() < 0.005
    assert np.allclose(
        [row[6] for row in actual],
        [row[6] for row in reference_scores(rows, exact_weights)],
        rtol=0.001,
    )


def test_expectation_maximization_recovers_known_mixture():
    estimates = np.array([[0.8, 0.1], [0.2, 0.9]])
    token_counts = estimates @ [0.3, 0.7] * 1e6
    (mixture,) = fit_interpolation_weights(
        np.zeros(2, int), estimates, token_counts, np.ones((1, 2))
    )
    assert mixture == pytest.approx([0.3, 0.7], abs=0.01)


@pytest.mark.parametrize("numbers", [[], [0], [255, 256], [2**64 - 1, 3]])
def test_integer_compression_round_trips(numbers):
    assert unpack(compress_ints(np.array(numbers, np.uint64))).tolist() == numbers


def test_unique_with_inverse_distinguishes_hashes_differing_only_in_low_bits():
    keys = np.array([5, 2**63 + 1, 4, 5, 2**63, 0], np.uint64)
    unique_keys, inverse = unique_with_inverse(keys)
    assert (
        unique_keys.tolist() == sorted(set(keys.tolist()))
        and unique_keys[inverse].tolist() == keys.tolist()
    )


def test_scores_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, weights
):
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, data_dir), *RESULT_COLUMNS
    )
    assert_scores_close(
        actual,
        reference_scores(
            [(i, zlib.crc32(str(i).encode()) % 5 == 1, text) for i, text in texts],
            weights[0],
        ),
    )
    assert sum(row[6] - row[5] for row in actual if row[1]) > 0
