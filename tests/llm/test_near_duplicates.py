import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    ascii_lower,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from usage_ledger.llm import near_duplicates, queries, set_join
from usage_ledger.llm.components import connected_components
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.near_duplicates import (
    min_shared_bands,
    circulant_minhash_signatures,
    drop_near_duplicates,
    near_duplicate_groups,
    generate_permutations,
    shingle_sets,
)
from usage_ledger.llm.set_join import compare_tiles, find_candidate_pairs

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_shingles(text: str | None) -> set:
    words = split_on_whitespace(ascii_lower(text))
    return (
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def is_near_duplicate(a: set, b: set) -> bool:
    return bool(a) and 4 * (overlap := len(a & b)) >= 3 * (len(a) + len(b) - overlap)


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    sets, labels = [reference_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, a in enumerate(sets):
        for j in range(i):
            if labels[i] != labels[j] and is_near_duplicate(a, sets[j]):
                labels = [labels[j] if g == labels[i] else g for g in labels]
    ids = {
        g: [row[0] for row, h in zip(rows, labels) if h == g and row[0] is not None]
        for g in set(labels)
    }
    min_ids = {g: min(members, default=None) for g, members in ids.items()}
    return sort_rows(
        (row[0], len(a), min_ids[g], row[0] == min_ids[g])
        for row, a, g in zip(rows, sets, labels)
    )


def make_sequential_text(start: int, num_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + num_shingles + 4))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (40, "ONE", "en", "s", 3),
        (41, "", "en", "s", 0),
        (None, "a b c d e", "en", "s", 9),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_components([row[:2] for row in rows])
    assert collect_sorted_rows(near_duplicate_groups(docs), *RESULT_COLUMNS) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id")) == Counter(
        row[:1] for row in expected if row[3]
    ) - Counter([(20,)])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_groups_threshold_cases_chains_shared_passages_and_large_cluster(spark):
    rng = random.Random(0)
    passage = generate_text(0, 100)
    base_words = split_on_whitespace(generate_text(1, 150))
    texts = [
        make_sequential_text(0, 75),
        make_sequential_text(0, 100),
        make_sequential_text(1_000, 74),
        make_sequential_text(1_000, 100),
    ]
    texts += [make_sequential_text(2_000 + 12 * i, 100) for i in range(30)]
    texts += [
        f"{passage} {generate_text(100 + i, rng.randint(10, 60))}" for i in range(150)
    ]
    for i in range(200):
        edited_positions = set(rng.sample(range(150), rng.randint(0, 7)))
        texts.append(
            " ".join(
                f"e{i}" if position in edited_positions else word
                for position, word in enumerate(base_words)
            )
        )
    rng.shuffle(texts)
    assert collect_sorted_rows(
        near_duplicate_groups(make_docs_from_texts(spark, texts)), *RESULT_COLUMNS
    ) == brute_force_components(list(enumerate(texts)))


def make_templated_pages(count: int, slots: int, header_words: int) -> list[str]:
    """Generate pages with a shared header followed by one of three boilerplate passages per slot."""
    rng = random.Random(0)
    boilerplate = [
        [generate_text(3 * slot + i, 30) for i in range(3)] for slot in range(slots)
    ]
    return [
        " ".join([generate_text(99, header_words), *map(rng.choice, boilerplate)])
        for _ in range(count)
    ]


@pytest.mark.parametrize("count, slots, header_words", [(1_000, 12, 60), (500, 9, 250)])
def test_templated_pages_need_few_exact_comparisons(
    spark, monkeypatch, count, slots, header_words
):
    texts = make_templated_pages(count, slots, header_words)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    expected = brute_force_components(list(enumerate(texts)))
    assert (
        collect_sorted_rows(
            near_duplicate_groups(make_docs_from_texts(spark, texts)), *RESULT_COLUMNS
        )
        == expected
    )
    assert (
        not all(row[3] for row in expected)
        and sum(pair_counts) < 0.02 * count * (count - 1) / 2
    )


def test_skewed_shingle_is_tiled_and_skips_pairs_within_largest_component(
    spark, monkeypatch
):
    def checked_compare_tiles(rows, percent):
        cells = (
            rows.to_pandas()
            .assign(in_main=lambda df: df.root == 0)
            .groupby(["cell", "is_smaller"])
            .in_main
        )
        assert cells.size().max() < 50 and cells.any().groupby("cell").sum().max() < 2
        return compare_tiles(rows, percent)

    monkeypatch.setattr(set_join, "compare_tiles", checked_compare_tiles)
    rows = [(i, 0 if i < 300 else i, [*range(20), 100 + i]) for i in range(400)]
    pairs = find_candidate_pairs(
        spark.createDataFrame(rows, "node long, root long, shingles array<long>"),
        75,
        20,
    )
    assert collect_sorted_rows(pairs, "a", "b") == [
        (a, b) for a in range(400) for b in range(max(a + 1, 300), 400)
    ]


def test_deduplication_avoids_shuffling_unique_rows(spark):
    deduplicated_df = drop_near_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "string(id % 3) AS text")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("seed, members_per_passage", [(0, 1), (1, 1), (2, 8)])
def test_prefix_filtering_keeps_all_cross_component_edges(
    spark, seed, members_per_passage
):
    rng = random.Random(seed)
    passages = [
        set(rng.sample(range(14), rng.randint(1, 12))) | {100 + i} for i in range(120)
    ]
    sets = [
        {
            10 * passage + i
            for passage in passage_ids
            for i in range(members_per_passage)
        }
        for passage_ids in passages
    ]
    nodes = spark.createDataFrame(
        [(i, i // 3, sorted(s)) for i, s in enumerate(sets)],
        "node long, root long, shingles array<long>",
    )
    candidates = {
        frozenset(pair[:2])
        for pair in find_candidate_pairs(nodes, 75, tile_rows=5).collect()
    }
    edges = {
        frozenset((i, j))
        for i in range(120)
        for j in range(i)
        if i // 3 != j // 3 and is_near_duplicate(sets[i], sets[j])
    }
    assert edges and edges <= candidates and len(candidates) < 3_000


def test_minhash_signatures_use_circulant_shifts_and_estimate_jaccard_similarity():
    permutations = initial_permutation, ranks = generate_permutations()
    sets = shingle_sets(
        pa.array([make_sequential_text(0, 3_000), make_sequential_text(750, 3_000)]), 5
    )
    signatures = circulant_minhash_signatures(sets, permutations, 1_024)
    positions = initial_permutation[sets[0] >> np.uint64(44)]
    assert [signatures[0, k] for k in (0, 1, 1_023)] == [
        np.roll(ranks, -k)[positions].min() for k in (0, 1, 1_023)
    ]
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(0.6, abs=0.05)
    assert min_shared_bands(0.75, 48, 4) == 3


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (chain[1], chain[0]),
    ]
    roots = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        "node",
        "root",
    )
    assert roots == [
        *((i, 0) for i in range(1, 100)),
        *((i, 400) for i in [*range(401, 450), 500]),
    ]


def test_query_matches_brute_force_comparison(spark, data_dir):
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicates(spark, data_dir), *RESULT_COLUMNS
    ) == brute_force_components(texts)
