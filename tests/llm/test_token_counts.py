import json
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import queries, token_counts
from usage_ledger.llm.frames import read_table, read_vocabulary
from usage_ledger.llm.token_counts import (
    EDITS_TYPE,
    Edit,
    TokenCounter,
    TokenTree,
    count_tokens,
    recount_tokens,
    replacement_edits,
    build_token_trees,
)

VOCABULARY = read_vocabulary(queries.RANK_FILE)
TOKEN_COUNTER = TokenCounter(VOCABULARY)
FRAGMENTS_STRATEGY = st.lists(
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "'",
            "s",
            "ll",
            "word",
            "7",
            "é",
            "漢",
            "!",
            "\u00a0",
            "ab " * 60,
        ]
    )
)


def whole(text: str | None) -> int:
    return len(TOKEN_COUNTER.encoding.encode_ordinary(text or ""))


def apply_edits(text: str, edits: list[Edit]) -> str:
    for start, end, insert in reversed(edits):
        text = text[:start] + insert + text[end:]
    return text


@settings(deadline=None, max_examples=200)
@given(
    FRAGMENTS_STRATEGY,
    st.lists(
        st.lists(st.tuples(st.floats(0, 1), st.integers(0, 700), FRAGMENTS_STRATEGY)),
        max_size=4,
    ),
)
def test_incremental_count_matches_full_encoding_after_arbitrary_edits(
    initial_fragments, revisions
):
    text = "".join(initial_fragments) * 3
    tree = TokenTree.of(text, TOKEN_COUNTER)
    for revision in revisions:
        edits, end = [], 0
        for relative_offset, length, insert in revision:
            start = end + int(relative_offset * (len(text) - end))
            edits.append(
                Edit(start, end := min(start + length, len(text)), "".join(insert))
            )
        text = apply_edits(text, edits)
        assert tree.edit(edits) <= len(text)
        tree = TokenTree.restore(text, tree.store(), TOKEN_COUNTER)
        assert (tree.total, tree.text) == (whole(text), text)


@pytest.mark.parametrize("file", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_valid_split_points_preserve_token_count_even_next_to_edits(monkeypatch, file):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 1)
    counter = TokenCounter(read_vocabulary(file))
    rng = random.Random(0)
    fragments = [
        *" \n\x1c\u00a0\u3000'.…，é的是之のさ½7😀\U00010940\u0301",
        "re",
        "ll",
        "s",
        "the",
        "20",
        '":',
    ]
    for _ in range(3_000):
        text = "".join(rng.choices(fragments, k=20))
        tree = TokenTree.of(text, counter)
        offsets = sorted(rng.choices(range(len(text) + 1), k=6))
        assert tree.total == counter(text)
        inserts = [
            "".join(rng.choices(fragments, k=size))
            for size in rng.choices([0, 1, 30], k=3)
        ]
        edits = list(map(Edit, offsets[::2], offsets[1::2], inserts))
        tree.edit(edits)
        assert (tree.text, tree.total) == (
            apply_edits(text, edits),
            counter(apply_edits(text, edits)),
        )


def generate_cjk_text(punctuation: str) -> str:
    return "".join(
        random.Random(0).choices(
            [*map(chr, range(0x4E00, 0x4E40)), *punctuation], k=61_600
        )
    )


@pytest.mark.parametrize(
    "text",
    [
        generate_text(0, 12_000),
        generate_cjk_text("，。"),
        generate_cjk_text(""),
        json.dumps([{"k": i} for i in range(7_000)], separators=",:"),
    ],
    ids=["prose", "clauses", "one pre-token", "minified"],
)
def test_edits_reencode_only_nearby_text_with_or_without_spaces(text):
    for num_edits in (1, 20, 200):
        tree = TokenTree.of(text, TOKEN_COUNTER)
        edits = [Edit(i, i + 2, "改") for i in range(99, 60_000, 60_000 // num_edits)]
        assert tree.edit(edits) < min(600 * num_edits, len(text))
        assert tree.total == whole(apply_edits(text, edits))


def test_long_insertions_split_leaves_and_keep_tree_size_bounded():
    tree = TokenTree.of(generate_text(0, 200), TOKEN_COUNTER)
    for seed in range(40):
        tree.edit([Edit(10, 10, generate_text(seed, 500))])
    assert max(map(len, tree.leaves)) < 600 and tree.width < len(tree.text) / 100
    assert tree.total == whole(tree.text)


def test_rejects_tree_built_for_different_text_or_vocabulary(spark):
    serialized_tree = TokenTree.of("the the", TOKEN_COUNTER).store()
    for text, counter in (
        ("x,y;z.w", TOKEN_COUNTER),
        ("the the", TokenCounter(read_vocabulary("byte_bpe_multi_50k.tiktoken"))),
    ):
        with pytest.raises(ValueError, match="another text"):
            TokenTree.restore(text, serialized_tree, counter)
    docs = make_docs_from_texts(spark, ["the the", "x,y;z.w"]).withColumn(
        "tree", F.lit(serialized_tree)
    )
    assert collect_sorted_rows(
        count_tokens(docs, VOCABULARY, tree="tree"), "n_tokens", "tree_reused"
    ) == [(2, True), (7, False)]


def test_reuses_stored_trees_for_edge_case_rows_and_builds_trees_for_new_documents(
    spark,
):
    trees = build_token_trees(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), VOCABULARY
    )
    rows = [*make_edge_case_rows(), (3, "no longer the same", "en", "s", 0)]
    docs = with_conflicting_columns(documents(spark, rows))
    counts_df = recount_tokens(
        docs, trees, VOCABULARY, replacement_edits(F.col("text"), "no")
    )
    expected = [
        (row[0], whole((row[1] or "").replace("no", "")), row != rows[-1])
        for row in rows
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens_edited", "tree_reused"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "text",
    [
        "ab" * 3_000 + "c",
        " " * 9_000 + "x",
        "é漢" * 2_500,
        re.sub(r"\W", "", generate_text(0, 2_000)),
    ],
)
def test_long_pre_token_counts_match_tiktoken(text):
    assert TOKEN_COUNTER(text) == whole(text)


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    counts_df = count_tokens(
        docs, VOCABULARY, replacement_edits(F.col("text"), "no|wh", "<>")
    )
    expected = [
        (i, whole(text), whole(re.sub("no|wh", "<>", text or "")))
        for i, text, *_ in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_tokens", "n_tokens_edited"
    ) == sort_rows(expected)
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_stored_tree_accepts_new_edits_and_clamps_out_of_range_steps(spark):
    text = generate_text(0, 300)
    docs_with_trees = count_tokens(
        make_docs_from_texts(spark, [text]), VOCABULARY
    ).withColumn("text", F.lit(text))
    edit_steps = F.from_json(
        F.lit(
            '[{"keep": -1, "delete": 2}, null, {"keep": 99999, "delete": 5, "insert": "!"}]'
        ),
        EDITS_TYPE,
    )
    row = count_tokens(
        docs_with_trees, VOCABULARY, edit_steps, tree="token_tree"
    ).first()
    assert (row.n_edits, row.edited_text, row.n_tokens_edited) == (
        2,
        text[2:] + "!",
        whole(text[2:] + "!"),
    )


def test_query_matches_full_encoding_before_and_after_edits(spark, data_dir):
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (i, whole(text), whole(re.sub(queries.NOISE_PATTERN, "", text)))
        for i, text in texts
    ]
    counts_df = queries.token_counts(spark, data_dir)
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_tokens", "n_tokens_edited")
        == expected
    )
    assert set(collect_sorted_rows(counts_df.filter("n_edits > 0"), "tree_reused")) == {
        (True,)
    }


def test_dense_edits_reencode_affected_region_once(spark):
    text = generate_text(0, 2_000)
    row = count_tokens(
        make_docs_from_texts(spark, [text]),
        VOCABULARY,
        replacement_edits(F.col("text"), " ", "  "),
    ).first()
    assert (
        row.n_edits > 1_000
        and row.recounted_chars == len(row.edited_text) == len(text) + row.n_edits
    )
