import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import packing, queries
from usage_ledger.llm.frames import read_table, read_vocabulary
from usage_ledger.llm.packing import balance, pack_documents, transformer_cost
from usage_ledger.llm.token_ids import TokenEncoder

TOKENIZER_DEFINITION = read_vocabulary(queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_buffer(TOKENIZER_DEFINITION)
ENCODER = TokenEncoder(TOKENIZER_DEFINITION)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "s",
    " the",
    "the",
    "\u00a0",
    "\x85",
    "\x1c",
    "20",
    "é",
]


def ids_of(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def reference_balanced_packing(
    lengths: list[int], capacity: int, min_cut: int
) -> list[list[tuple]]:
    """Pack without heaps, recomputing every sequence's cost for each piece. A piece costs its length squared."""
    pending = [
        (d, start, min(capacity, n - start))
        for d, n in enumerate(lengths)
        for start in range(0, n, capacity)
    ]
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    while pending:
        pending.sort(key=lambda piece: (-piece[2], piece))
        doc_index, start, length = pending.pop(0)
        free_capacities = [
            capacity - sum(piece[2] for piece in pieces) for pieces in sequences
        ]
        if candidates := [
            pieces for pieces, free in zip(sequences, free_capacities) if free >= length
        ]:
            min(
                candidates, key=lambda pieces: sum(piece[2] ** 2 for piece in pieces)
            ).append((doc_index, start, length))
        elif (head_length := min(max(free_capacities), length - min_cut)) >= min_cut:
            sequences[free_capacities.index(max(free_capacities))].append(
                (doc_index, start, head_length)
            )
            pending.append((doc_index, start + head_length, length - head_length))
        else:
            sequences.append([(doc_index, start, length)])
    return sequences


def assert_tokens_packed_once(
    sequences: list, rows: list[tuple], capacity: int
) -> None:
    packed_tokens = Counter()
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == end_offset
            end_offset += piece.length
            indexed_tokens = enumerate(ids[piece.offset : end_offset], piece.start)
            packed_tokens.update(
                (piece.doc_id, piece.doc_tokens, *indexed_token)
                for indexed_token in indexed_tokens
            )
        assert sequence.n_tokens == end_offset <= capacity
        assert ids[end_offset:] == [0] * (
            0 if end_offset.bit_count() == 1 else capacity - end_offset
        )
        assert sequence.cost == pytest.approx(
            sum(transformer_cost(piece.length) for piece in sequence.pieces)
        )
    encoded = [(row[0], ids_of(row[1])) for row in rows]
    assert packed_tokens == Counter(
        (i, len(ids), *indexed_token)
        for i, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(texts):
    assert ENCODER.ranks and [
        [*ids, 1] for ids in ENCODER.encode_all(pa.array(texts))
    ] == list(map(ids_of, texts))


def test_encoder_handles_special_tokens_long_whitespace_and_other_tokenizer_types():
    for texts in (["a<|endoftext|>b", "a b"], ["a b" + " " * 1_100_000 + "x b"]):
        assert [[*ids, 1] for ids in ENCODER.encode_all(pa.array(texts))] == list(
            map(ids_of, texts)
        )
    word_bpe_definition = read_vocabulary("word_bpe_49k.json")
    expected = (
        Tokenizer.from_buffer(word_bpe_definition)
        .encode("Some  Words", add_special_tokens=False)
        .ids
    )
    assert (
        TokenEncoder(word_bpe_definition)
        .encode_all(pa.array(["Some  Words"]))[0]
        .tolist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 70), max_size=40), st.sampled_from([1, 3, 32]))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, min_cut):
    packed = balance(lengths, 32, lambda length: length**2, min_cut)
    assert [sequence.pieces for sequence in packed] == reference_balanced_packing(
        lengths, 32, min_cut
    )
    assert all(sequence.pieces for sequence in packed)


def test_balanced_packing_has_lower_cost_spread_than_concatenation():
    lengths = np.random.default_rng(0).integers(1, 1_200, 2_000)
    costs = [
        sequence.cost
        for sequence in balance(lengths.tolist(), 2048, transformer_cost, 1)
    ]
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    baseline_costs = np.bincount(
        boundaries[:-1] // 2048, transformer_cost(np.diff(boundaries))
    )
    assert len(costs) == len(baseline_costs) and np.ptp(costs) < 0.6 * np.ptp(
        baseline_costs[:-1]
    )
    assert max(costs) < max(baseline_costs)


def test_handles_edge_case_rows_across_pools_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_tokens_packed_once(
        pack_documents(docs, TOKENIZER_DEFINITION, 1, 100, pool_bytes=20_000).collect(),
        make_edge_case_rows(),
        100,
    )
    assert pack_documents(docs.limit(0), TOKENIZER_DEFINITION, 1).collect() == []


def test_power_of_two_length_sequence_is_not_padded(spark):
    (sequence,) = pack_documents(
        make_docs_from_texts(spark, ["one two", None]), TOKENIZER_DEFINITION, 1
    ).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == [*ids_of("one two"), 1]


def test_packing_of_equal_length_documents_is_independent_of_partitioning(spark):
    docs = make_docs_from_texts(spark, [generate_text(i % 9, 30) for i in range(300)])
    runs = [
        sorted(
            pack_documents(
                docs.repartition(n), TOKENIZER_DEFINITION, 1, 256, pool_bytes=9_000
            ).collect()
        )
        for n in (1, 7)
    ]
    assert runs[0] == runs[1]


def test_heavily_duplicated_row_is_distributed_across_pools(spark, monkeypatch):
    def checked_balance(lengths, *args):
        assert len(lengths) < 500
        return balance(lengths, *args)

    monkeypatch.setattr(packing, "balance", checked_balance)
    rows = [
        (min(i, 300), generate_text(min(i, 300), 10), "en", "web", 0)
        for i in range(1_500)
    ]
    docs = documents(spark, rows).repartition(30)
    assert_tokens_packed_once(
        pack_documents(docs, TOKENIZER_DEFINITION, 1, 128, pool_bytes=8_000).collect(),
        rows,
        128,
    )


def test_query_packs_every_document_with_minimal_padding(spark, data_dir):
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    ids = {i: ids_of(text) for i, text in texts}
    result = queries.packed_sequences(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes[:7]] == ["bigint"] * 7
    packed_counts = Counter()
    sequences = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_sorted_rows(result, *result.columns[:7]):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
        sequences[sequence_id] += range(offset, offset + length)
    assert packed_counts == {i: len(token_ids) for i, token_ids in ids.items()}
    assert all(
        sorted(positions) == list(range(min(len(positions), 2048)))
        for positions in sequences.values()
    )
    assert packed_counts.total() > 0.99 * 2048 * len(sequences)
