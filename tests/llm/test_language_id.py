import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import language_id, queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.language_id import (
    extract_block_ngrams,
    identify_languages,
    build_language_filters,
    assign_text_blocks,
)


def reference_ngrams(text: str) -> list[str]:
    padded_words = [
        f" {word.lower()} " for word in regex.findall(r"[\p{L}\p{M}]+", text)
    ]
    ngrams = [
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    return [ngram for ngram in ngrams if ngram != " "]


def generate_cjk_text(seed: int, num_words: int, first: int = 0x4E00) -> str:
    code_points = first + np.random.default_rng(seed).integers(0, 5_000, (num_words, 6))
    return " ".join("".join(map(chr, word)) for word in code_points)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    predictions = identify_languages(docs, build_language_filters(docs)).collect()
    expected_undetermined = [
        (i, not any(map(str.isalpha, text or "")))
        for i, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected_undetermined)
    assert {row.lang_pred for row in predictions} <= {"en", "de", "fr", "und"}
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    untrained_filters = build_language_filters(docs.limit(0))
    assert set(
        collect_sorted_rows(
            identify_languages(docs, untrained_filters), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert identify_languages(docs.limit(0), untrained_filters).count() == 0


def test_identifies_more_than_eight_languages_with_noisy_labels(spark):
    letters = "abcdefghijklmnopqrstuvwxyzαβγδεжзий漢字語"
    rng = np.random.default_rng(0)
    syllables_by_lang = {
        f"l{i}": ["".join(rng.choice(list(letters), 2)) for _ in range(12)]
        for i in range(11)
    }
    rows = [
        (0, generate_text(seed, 200, syllables), lang if seed else "l0", "s", 0)
        for lang, syllables in syllables_by_lang.items()
        for seed in range(25)
    ]
    filters = build_language_filters(documents(spark, rows))
    test_df = make_docs_from_texts(
        spark,
        [
            generate_text(99, 12, syllables).upper()
            for syllables in syllables_by_lang.values()
        ],
    )
    assert [
        lang
        for _, lang in collect_sorted_rows(
            identify_languages(test_df, filters), "doc_id", "lang_pred"
        )
    ] == list(syllables_by_lang)


def test_shares_match_exact_ngram_set_membership(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    train_df = docs.filter("doc_id % 5 = 0")
    test_df = docs.filter("doc_id % 25 = 1")
    counts = defaultdict(Counter)
    for lang, text in collect_sorted_rows(train_df, "lang", "text"):
        counts[lang].update(reference_ngrams(text))
    filters = build_language_filters(train_df)
    totals = {lang: counts[lang].total() for lang in filters.languages}
    frequencies = [
        {ngram: count / total for ngram, count in counts[lang].items()}
        for lang, total in totals.items()
    ]
    typical_ngrams = [
        {
            ngram
            for ngram in freqs
            if freqs[ngram] >= 0.2 * max(other.get(ngram, 0) for other in frequencies)
        }
        for freqs in frequencies
    ]
    doc_ngrams = [
        reference_ngrams(text)
        for _, text in collect_sorted_rows(test_df, "doc_id", "text")
    ]
    expected = np.array(
        [
            [
                np.mean([ngram in vocab for ngram in ngrams])
                for vocab in frequencies + typical_ngrams
            ]
            for ngrams in doc_ngrams
        ]
    )
    actual = np.array(
        [
            shares
            for _, shares in collect_sorted_rows(
                identify_languages(test_df, filters), "doc_id", "shares"
            )
        ]
    )
    assert np.abs(actual - expected).mean() < max(filters.false_positive_rates) <= 0.01
    assert np.abs(actual - expected).max() < 0.03
    train_predictions = identify_languages(train_df, filters).collect()
    assert all(
        row.shares[filters.languages.index(row.lang)] == 1 for row in train_predictions
    )


def test_filters_scale_with_ngram_count_and_scores_correct_for_false_positives(spark):
    train_df = make_docs_from_texts(spark, [generate_cjk_text(0, 30_000)])
    unseen_df = make_docs_from_texts(spark, [generate_cjk_text(1, 3_000, first=0x7000)])
    for rate, min_pages in ((0.01, 80), (0.5, 13)):
        filters = build_language_filters(train_df, false_positive_rate=rate)
        assert (
            filters.page_count >= min_pages
            and 0.7 * rate < filters.false_positive_rates[0] < 1.02 * rate
        )
        assert identify_languages(train_df, filters).first().score == 1
        assert identify_languages(unseen_df, filters).first().score < 0.03


def test_non_broadcast_path_matches_broadcast_path(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_NGRAMS_PER_GROUP", 2_000)
    docs = with_conflicting_columns(
        documents(
            spark,
            [*make_edge_case_rows(), (50, generate_cjk_text(0, 500), "zh", "s", 0)],
        )
    )
    filters = build_language_filters(docs)
    columns = ("doc_id", "lang_pred", "score", "shares")
    non_broadcast_df = identify_languages(docs, filters, max_broadcast_bytes=0)
    broadcast_df = identify_languages(docs, filters)
    assert filters.page_count > 1 and non_broadcast_df.columns == broadcast_df.columns
    assert collect_sorted_rows(non_broadcast_df, *columns) == collect_sorted_rows(
        broadcast_df, *columns
    )


def test_non_broadcast_path_handles_untrained_filters_non_alphabetic_text_and_empty_input(
    spark,
):
    docs = make_docs_from_texts(spark, ["some words", "12 34", None])
    trained_filters = build_language_filters(docs)
    untrained_filters = build_language_filters(docs.limit(0))
    for filters, expected_lang in ((trained_filters, "en"), (untrained_filters, "und")):
        result_df = identify_languages(
            docs.repartition(8, "doc_id"), filters, max_broadcast_bytes=-1
        )
        assert collect_sorted_rows(result_df, "doc_id", "lang_pred") == [
            (0, expected_lang),
            (1, "und"),
            (2, "und"),
        ]
    assert (
        identify_languages(
            docs.limit(0), trained_filters, max_broadcast_bytes=-1
        ).collect()
        == []
    )


def test_deduplicates_ngrams_within_block(spark):
    texts = [generate_text(seed, 100) for seed in range(300)]
    ngrams_df = extract_block_ngrams(
        assign_text_blocks(make_docs_from_texts(spark, texts).coalesce(1))
    )
    assert ngrams_df.count() == len(
        {ngram for text in texts for ngram in reference_ngrams(text)}
    )


def test_breaks_ties_by_training_size_and_raises_on_too_many_languages(spark):
    docs = documents(
        spark, [(0, "same words", lang, "s", 0) for lang in ("aa", "zz", "zz", "zzz")]
    )
    assert set(
        collect_sorted_rows(
            identify_languages(docs, build_language_filters(docs)), "lang_pred", "score"
        )
    ) == {("zz", 1)}
    with pytest.raises(ValueError, match="more than 2 languages"):
        build_language_filters(docs, max_languages=2)


def test_languages_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "lang")
    )
    predictions = collect_sorted_rows(
        queries.languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in predictions] == [
        (i, zlib.crc32(str(i).encode()) % 5 == 0) for i in labels
    ]
    assert (
        np.mean([lang == labels[i] for i, held_out, lang in predictions if held_out])
        > 0.96
    )
