import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import queries
from usage_ledger.llm.double_array import DoubleArrayTrie
from usage_ledger.llm.frames import read_table, read_vocabulary
from usage_ledger.llm.pieces import PieceModel, decode_pieces, encode_pieces

MODEL_BYTES = read_vocabulary(queries.PIECE_FILE)
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)
MODEL = PieceModel.from_file(MODEL_BYTES)
PIECE_IDS = {
    surface: i for i, surface in enumerate(MODEL.surfaces.to_pylist()) if i > 258
}


def best_score(text: str) -> float:
    """Return the highest segmentation score by checking every piece at every position in the text."""
    data, best_scores = f" {text}".encode(), [0.0]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - 48, 0), end)
            if data[start:end] in PIECE_IDS
        ]
        candidate_scores = [
            best_scores[start] + MODEL.scores[PIECE_IDS[data[start:end]]]
            for start in starts
        ]
        best_scores.append(
            max(
                [
                    best_scores[-1] + MODEL.scores[MODEL.byte_ids[data[end - 1]]],
                    *candidate_scores,
                ]
            )
        )
    return best_scores[-1]


def build_unigram_proto(scores: dict[str, float]) -> bytes:
    """Build a protobuf-serialized unigram model with byte fallback and no normalisation."""

    def encode_field(field_number: int, value: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(value)]) + value

    pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{b:02X}>", 0, 6) for b in range(256)),
        *((p, s, 1) for p, s in scores.items()),
    ]
    piece_fields = (
        encode_field(
            1,
            encode_field(1, p.encode())
            + b"\x15"
            + struct.pack("<f", s)
            + bytes([0x18, t]),
        )
        for p, s, t in pieces
    )
    return (
        b"".join(piece_fields)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )


@settings(deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=60), st.binary(max_size=20))
def test_trie_matches_all_keys_without_false_positives(keys, noise):
    values = {key: i for i, key in enumerate(keys)}
    data = noise + b"".join(keys)
    matches = DoubleArrayTrie(values).matches(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    spans = [
        (a, b)
        for a in range(len(data))
        for b in range(a + 1, min(a + 4, len(data)) + 1)
    ]
    assert sorted(zip(*matches)) == [
        (a, b, values[data[a:b]]) for a, b in spans if data[a:b] in values
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text(min_size=1) | st.text("the anr▁\n漢", min_size=1),
        min_size=1,
        max_size=5,
    )
)
def test_segmentation_is_optimal_and_round_trips(texts):
    encoded = MODEL.encode(pa.array(texts))
    assert MODEL.decode(encoded).to_pylist() == texts
    assert [MODEL.scores[ids].sum() for ids in encoded.to_pylist()] == pytest.approx(
        list(map(best_score, texts))
    )


def test_unigram_ids_match_sentencepiece_when_pieces_span_spaces():
    pieces = [
        "▁",
        *"thernaobl.",
        "▁th",
        "the",
        "er",
        "an",
        "on▁",
        "n▁th",
        "ble",
        "re",
        "▁▁",
        "era",
        "▁an",
    ]
    model_proto = build_unigram_proto(
        dict(zip(pieces, np.random.default_rng(0).uniform(-9, -2, len(pieces))))
    )
    texts = [generate_text(seed, 30) + "  é" for seed in range(20)]
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert (
        PieceModel.from_file(model_proto).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_batch_encoding_across_lattice_slices_matches_single_text_encoding():
    texts = [
        None,
        "",
        *(generate_text(seed, 2_000) for seed in range(20)),
        "the" * 60_000,
        "last",
    ]
    assert MODEL.encode(pa.array(texts)).to_pylist() == [
        MODEL.encode(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]


def test_decode_handles_control_unknown_null_and_invalid_ids():
    word_id = REFERENCE_PROCESSOR.piece_to_id("▁word")
    id_lists = pa.array(
        [[1, word_id, 2], [None, -1, 99_999, word_id], [3 + 0xC3], [], None],
        pa.list_(pa.int32()),
    )
    assert MODEL.decode(id_lists).to_pylist() == ["word", "word", "\ufffd", "", None]


def test_round_trips_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    decoded_df = decode_pieces(encode_pieces(docs, MODEL), MODEL)
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "round_trip") == sort_rows(
        (*row[:2], True) for row in make_edge_case_rows()
    )
    assert collect_sorted_rows(
        decoded_df.filter("doc_id < 2"), "doc_id", "piece_ids", "n_pieces"
    ) == [(0, None, 0), (1, [], 0)]
    assert decode_pieces(encode_pieces(docs.limit(0), MODEL), MODEL).count() == 0


def test_query_output_decodes_with_sentencepiece_and_has_similar_piece_count(
    spark, data_dir
):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    ids = [
        ids
        for _, ids in collect_sorted_rows(
            queries.sentence_pieces(spark, data_dir), "doc_id", "piece_ids"
        )
    ]
    assert REFERENCE_PROCESSOR.decode(ids) == texts
    assert sum(map(len, ids)) == pytest.approx(
        sum(map(len, REFERENCE_PROCESSOR.encode(texts))), rel=0.03
    )


def test_segmentation_tie_break_prefers_longer_last_piece():
    model = PieceModel.from_file(
        build_unigram_proto({"▁": -0.5, "a": -1.5, "c": -1.5, "ab": -2.5, "bc": -2.5})
    )
    assert model.surfaces.take(
        model.encode(pa.array(["abc"])).flatten()
    ).to_pylist() == [b" ", b"a", b"bc"]
