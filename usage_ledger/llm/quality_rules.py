"""Quality filtering with a learned decision list, using only built-in Spark expressions.

Sequential covering (incremental reduced-error pruning, Fürnkranz and Widmer 1994) learns rules such
as ``symbols_per_word > 0.41 AND mean_word_length <= 6.2`` from labelled documents. The rules compile to
one ordered ``CASE`` expression, so filtering takes a single scan and reports why each document was rejected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.columns import with_column_no_pushdown
from usage_ledger.llm.frames import (
    WORD_PATTERN,
    bounded_sample,
    bind_once,
    named,
    unique_column_name,
    with_result_columns,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_START_BITS = 32

# Features available to rules, as (numerator, denominator) counts. A zero denominator yields 0.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to Spark columns or NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> Column:
    """Return a struct of word, character and line counts for the full text. Null is treated as empty."""
    text = F.coalesce(text, F.lit(""))

    def build_stats(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(F.struct(words.alias("words"), lines.alias("lines")), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as longs, with a hash in the high bits and the start index in the low bits. Only
    those with a duplicate hash are then compared as strings, so a hash collision never counts as a repeat.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + i) for i in range(REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), pack_ngram
    )
    candidates = _filter_duplicate_items(
        packed_ngrams, lambda packed: F.shiftright(packed, _START_BITS)
    )
    starts = _filter_duplicate_items(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda i: F.sequence(i, i + REPEAT_WINDOW - 1))
            )
        )
    )


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array items whose ``key`` is not unique. ``key`` must be the items' leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: key(x).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            ),
        )

    return bind_once(F.sort_array(items), keep_duplicates)


def _fails_base_filter(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )


def _build_features(stats: Column) -> dict[str, Column]:
    return {
        name: F.coalesce(F.try_divide(stats[num], stats[den]), F.lit(0.0))
        for name, (num, den) in FEATURES.items()
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents similar to those with a quality label of 0.

    The rules are fitted on at most ``max_labels`` labelled documents, sampled by a hash of their ids.
    The base filter is applied ahead of the rules, so documents that fail it are excluded from training.
    Labels with a null id or quality are ignored, duplicate labels count once, and a document with
    conflicting labels is treated as good. Returns no rules if there are no bad examples.
    """
    valid_labels = labels.select(
        named(id_col).alias("id"), named(quality_col).cast("int").alias("quality")
    ).dropna()
    label_sample = bounded_sample(
        valid_labels.groupBy("id").agg((F.max("quality") == 0).alias("bad")),
        F.col("id"),
        max_labels,
    )
    labelled_df = docs.select(
        named(id_col).alias("id"), named(text_col).alias("text")
    ).join(F.broadcast(label_sample), "id")
    stats_df = with_column_no_pushdown(
        labelled_df, "counts", text_statistics(F.col("text"))
    )
    feature_cols = [
        value.alias(name) for name, value in _build_features(F.col("counts")).items()
    ]
    filtered_df = stats_df.filter(~_fails_base_filter(F.col("counts")))
    train_df = filtered_df.select(
        F.xxhash64("id").alias("order"), "bad", *feature_cols
    ).distinct()
    train_rows = train_df.orderBy(*train_df.columns).limit(max_labels).collect()
    features = {name: np.array([row[name] for row in train_rows]) for name in FEATURES}
    return sequential_covering(
        features, np.array([row["bad"] for row in train_rows], bool)
    )


def sequential_covering(
    features: dict[str, np.ndarray],
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> list[Rule]:
    """Grow a rule on two thirds of the rows, prune it on the rest, remove the rows it covers, and repeat.

    Stops at the first rule that covers fewer than ``min_covered`` bad rows or has a precision below
    ``min_precision``. Ties between conditions are broken by feature order.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(is_bad), bool)
    while (is_bad & remaining).sum() >= min_covered:
        rank_in_class = np.where(
            is_bad, np.cumsum(is_bad & remaining), np.cumsum(~is_bad & remaining)
        )
        prune_mask = remaining & (rank_in_class % 3 == 0)
        rule = _prune_rule(
            _grow_rule(features, is_bad, remaining & ~prune_mask),
            features,
            is_bad,
            prune_mask,
            remaining,
        )
        covered = remaining & _matches(rule, features)
        if not rule or (covered & is_bad).sum() < max(
            min_covered, min_precision * covered.sum()
        ):
            break
        # Keep only the last bound for each feature and direction, since it is the tightest.
        rules.append(
            tuple(
                {
                    (condition.feature, condition.above): condition
                    for condition in rule
                }.values()
            )
        )
        remaining &= ~covered
    return rules


def _matches(rule: Rule, features):
    return (
        reduce(and_, (condition.holds(features) for condition in rule))
        if rule
        else True
    )


def _grow_rule(
    features: dict[str, np.ndarray], is_bad: np.ndarray, mask: np.ndarray
) -> Rule:
    """Greedily add the condition with the highest FOIL gain until the rule covers no good rows."""
    rule: Rule = ()
    while (mask & ~is_bad).any() and (mask & is_bad).any():
        splits = (
            split
            for name in features
            for split in _find_best_splits(name, features[name][mask], is_bad[mask])
        )
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & condition.holds(features)
    return rule


def _find_best_splits(feature: str, values: np.ndarray, is_bad: np.ndarray):
    """Yield (gain, condition) for the best ``>`` and ``<=`` splits. Thresholds are midpoints of observed values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_points = np.flatnonzero(np.diff(values) > 0)
    if not len(split_points):
        return
    upper_side = (
        True,
        cumulative_bad[-1] - cumulative_bad[split_points],
        len(values) - split_points - 1,
    )
    for above, n_bad, n_covered in (
        upper_side,
        (False, cumulative_bad[split_points], split_points + 1),
    ):
        gains = n_bad * (
            np.log2(np.maximum(n_bad, 1) / n_covered) - np.log2(is_bad.mean())
        )
        best = split_points[gains.argmax()]
        yield gains.max(), Condition(
            feature, above, float(values[best] + values[best + 1]) / 2
        )


def _prune_rule(
    rule: Rule, features: dict[str, np.ndarray], is_bad: np.ndarray, *masks: np.ndarray
) -> Rule:
    """Return the rule prefix that is most precise on the first mask. Break ties by later masks, then shortest prefix."""

    def smoothed_precisions(candidate: Rule) -> list[float]:
        covered = [mask & _matches(candidate, features) for mask in masks]
        return [((mask & is_bad).sum() + 1) / (mask.sum() + 2) for mask in covered]

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precisions,
        default=(),
    )


def first_matching_rule(rules: Sequence[Rule], stats: Column) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    features = _build_features(stats)
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _matches(rule, features), " AND ".join(map(str, rule))
        )
    return case_expr


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text_col: str = "text"
) -> DataFrame:
    """Add each document's text statistics, ``base_failed``, the learned ``rule`` that rejects it, and ``kept``.

    The base filter rejects texts with fewer than 50 words or with over half of their words in repeated n-grams.
    A null or empty text therefore has counts of 0 and is rejected. Each row is evaluated independently and
    without truncation, and empty input produces empty output.
    """
    stats_col = unique_column_name(docs, "counts")
    stats = F.col(stats_col)
    base_failed = _fails_base_filter(stats)
    rule = first_matching_rule(rules, stats)
    results = {name: stats[name] for name in REPORTED_STATISTICS}
    results |= {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return with_result_columns(
        with_column_no_pushdown(docs, stats_col, text_statistics(named(text_col))),
        results,
        stats_col,
    )
