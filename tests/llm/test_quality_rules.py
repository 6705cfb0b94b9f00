from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from usage_ledger.llm import queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.quality_rules import (
    REPORTED_STATISTICS,
    Condition,
    apply_quality_rules,
    learn_quality_rules,
    sequential_covering,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    labels = spark.createDataFrame(
        [(20, 1), (20, 1), (20, 0), (None, 0), (3, None), (0, 0), (99, 0)], LABEL_SCHEMA
    )
    result_df = apply_quality_rules(docs, learn_quality_rules(docs, labels))
    expected = [
        (i, *reference_statistics(text), not reference_statistics(text)[-1])
        for i, text, *_ in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", *REPORTED_STATISTICS, "base_failed", "kept"
    ) == sort_rows(expected)
    assert (
        learn_quality_rules(docs, labels.limit(0))
        == learn_quality_rules(docs.limit(0), labels)
        == []
    )
    assert apply_quality_rules(docs.limit(0), []).count() == 0


def test_base_filter_boundary_values(spark):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(25) + " x" * 25,
        make_distinct_words(25) + " x" * 26,
    ]
    actual = collect_sorted_rows(
        apply_quality_rules(make_docs_from_texts(spark, texts), []), "doc_id", "kept"
    )
    assert [kept for _, kept in actual] == [False, True, True, False]


def test_repetition_counts_are_exact_for_small_vocabularies(spark):
    rng = np.random.default_rng(0)
    vocabulary = ["a", "b", "ab", "A", "é", "\u00a0", "ba"]
    texts = [" ".join(rng.choice(vocabulary[: 1 + i % 7], i % 60)) for i in range(420)]
    actual = collect_sorted_rows(
        apply_quality_rules(make_docs_from_texts(spark, texts), []),
        "doc_id",
        *REPORTED_STATISTICS,
        "base_failed",
    )
    assert actual == [(i, *reference_statistics(text)) for i, text in enumerate(texts)]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word = F.col("id").cast("string")
    by_hash = spark.range(400_000).groupBy(
        F.shiftleft(F.xxhash64(word, F.lit("x"), F.lit("y")), 32)
    )
    word_a, word_b, *_ = (
        by_hash.agg(F.collect_list(word).alias("words"))
        .filter("size(words) > 1")
        .first()["words"]
    )
    texts = [f"{word_a} x y {word_b} x y", f"{word_a} x y {word_b} x y {word_a} x y"]
    assert collect_sorted_rows(
        apply_quality_rules(make_docs_from_texts(spark, texts), []),
        "doc_id",
        "n_repeat_words",
    ) == [(0, 0), (1, 6)]


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    train_features, held_out_features = (
        {name: rng.random(3_000) for name in "abc"} for _ in range(2)
    )

    def get_true_labels(features):
        return ((features["a"] > 0.6) & (features["b"] <= 0.3)) | (features["c"] > 0.9)

    rules = sequential_covering(
        train_features, get_true_labels(train_features) ^ (rng.random(3_000) < 0.02)
    )
    rejected = np.any(
        [
            np.all([condition.holds(held_out_features) for condition in rule], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (rejected == get_true_labels(held_out_features)).mean() > 0.98
    assert len(rules) <= 6


def test_reports_first_matching_rule_without_python_udfs(spark):
    rules = [
        (Condition("capital_share", True, 0.5),),
        (Condition("symbols_per_word", True, 0.5),),
    ]
    noisy_text = generate_text(0, 60).replace(" ", "## ")
    result_df = apply_quality_rules(
        make_docs_from_texts(
            spark, [noisy_text.upper(), noisy_text, generate_text(0, 60)]
        ),
        rules,
    )
    assert collect_sorted_rows(result_df, "doc_id", "rule") == [
        (0, "capital_share > 0.5"),
        (1, "symbols_per_word > 0.5"),
        (2, None),
    ]
    plan = result_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("regexp_extract_all(coalesce(text") <= 3
        and "EvalPython" not in plan
        and "InArrow" not in plan
    )


def test_query_matches_reference_statistics_and_rules_generalize_to_held_out_labels(
    spark, data_dir
):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    expected = [
        (i, *reference_statistics(text))
        for i, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(
            queries.quality_verdicts(spark, data_dir),
            "doc_id",
            *REPORTED_STATISTICS,
            "base_failed",
        )
        == expected
    )

    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 != 0"))
    held_out_df = (
        apply_quality_rules(docs, rules)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .filter("NOT base_failed")
    )
    assert set(collect_sorted_rows(held_out_df, "kept", "quality")) == {
        (False, 0),
        (True, 1),
    }
