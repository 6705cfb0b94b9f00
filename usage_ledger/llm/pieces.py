"""SentencePiece encoding (unigram Viterbi over a double-array trie) and decoding.

Texts are split at boundaries that no piece can span, so each part can be segmented independently without
changing the result. The parts in a chunk are deduplicated and solved in batches, one lattice column at a time.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.pandas.functions import arrow_udf

from usage_ledger.llm.batches import (
    make_binary_array,
    make_list_array,
    map_texts,
    lengths_to_offsets,
    segment_sums,
    get_string_buffers,
    text_chunks,
)
from usage_ledger.llm.double_array import DoubleArrayTrie
from usage_ledger.llm.frames import named, with_result_columns

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0
# A lattice uses about 100x the memory of its text; this much text per batch keeps it in the CPU cache.
_LATTICE_BYTES = 160 << 10
_DECODE_BATCH_SIZE = 256


class PieceModel:
    """A vocabulary of pieces with log scores, plus 256 byte-fallback pieces for out-of-vocabulary characters.

    Texts are not normalised. A space is prepended to each one, and pieces represent spaces as ``▁``.
    A literal marker character is encoded as bytes, so every text round-trips exactly.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: dict[int, float],
        byte_ids: Sequence[int],
    ):
        """``surfaces`` holds the decoded bytes of each id; ``scores`` holds the ids that the Viterbi search may use."""
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.trie = DoubleArrayTrie(
            {surfaces[piece_id]: piece_id for piece_id in scores}
        )
        self.byte_ids = np.array(byte_ids, np.int32)
        self.is_byte = np.isin(np.arange(len(surfaces)), self.byte_ids)
        self.scores = np.zeros(len(surfaces))
        self.scores[list(scores)] = list(scores.values())
        # Penalize an unknown character only once, on its UTF-8 lead byte.
        is_lead_byte = (np.arange(256) & 0xC0) != 0x80
        self.scores[self.byte_ids[is_lead_byte]] = (
            min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self.may_cut = np.tile(is_lead_byte, (256, 1))
        for piece_id in scores:
            for prev_byte, next_byte in pairwise(surfaces[piece_id]):
                self.may_cut[prev_byte, next_byte] = False

    @classmethod
    def from_file(cls, model_file: bytes) -> "PieceModel":
        """Load a serialized SentencePiece model, which must have byte fallback enabled.

        A unigram model's scores are already log probabilities. A BPE model stores only its merge
        order, which follows frequency, so log probabilities are estimated from rank using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        surfaces, scores, byte_ids = [], {}, {}
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not model.is_unused(piece_id):
                    scores[piece_id] = model.get_score(piece_id)
        if len(byte_ids) != 256:
            raise ValueError("the SentencePiece model has no byte fallback")
        if all(score.is_integer() for score in scores.values()):
            weights = 1 / np.arange(1, len(scores) + 1)
            scores = dict(
                zip(
                    sorted(scores, key=lambda piece_id: -scores[piece_id]),
                    np.log(weights / weights.sum()),
                )
            )
        return cls(surfaces, scores, [byte_ids[byte] for byte in range(256)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the piece ids of each text's best segmentation. Nulls stay null, and an empty text has no ids."""
        data, offsets = get_string_buffers(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = make_binary_array(data, boundaries).dictionary_encode()
        batches = text_chunks(
            [pa.record_batch({"part": parts.dictionary})], "part", _LATTICE_BYTES
        )
        encoded_batches = [
            self._viterbi(*get_string_buffers(batch["part"])) for batch in batches
        ]
        ids = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32())), *encoded_batches]
        ).take(parts.indices)
        text_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return make_list_array(ids.flatten().to_numpy(), text_offsets, texts.is_null())

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the best path through each part's lattice. Ties go to the path with the longer last piece."""
        part_index = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts, ends, ids = self.trie.matches(data, offsets[1:][part_index])
        positions = np.arange(len(data))
        starts = np.concatenate([positions, starts])
        ends = np.concatenate([positions + 1, ends])
        ids = np.concatenate([self.byte_ids[data], ids])

        columns = ends - offsets[part_index[starts]]
        order = np.argsort(
            columns.astype(np.min_scalar_type(columns.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        # Offset node ids by the part index so a part's end and the next part's start are separate nodes.
        sources = starts + part_index[starts]
        targets = ends + part_index[starts]
        scores = self.scores[ids]
        start_nodes = offsets[:-1] + np.arange(len(offsets) - 1)
        end_nodes = offsets[1:] + np.arange(len(offsets) - 1)
        best_scores = np.full(len(data) + len(start_nodes), -np.inf)
        best_scores[start_nodes] = 0
        for lo, hi in pairwise(lengths_to_offsets(np.bincount(columns)).tolist()):
            np.maximum.at(
                best_scores, targets[lo:hi], best_scores[sources[lo:hi]] + scores[lo:hi]
            )

        best_edges = np.flatnonzero(
            best_scores[sources] + scores == best_scores[targets]
        )
        backpointers = np.full(len(best_scores), -1)
        np.maximum.at(backpointers, targets[best_edges], best_edges)
        path_ids = np.full(len(data), -1, np.int32)
        edges = backpointers[end_nodes]
        while len(edges := edges[edges >= 0]):
            path_ids[starts[edges]] = ids[edges]
            edges = backpointers[sources[edges]]
        return make_list_array(
            path_ids[path_ids >= 0], lengths_to_offsets(path_ids >= 0)[offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids to text. Null or out-of-range ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        data, offsets = get_string_buffers(
            self.surfaces.take(pc.if_else(in_vocab, flat_ids, None))
        )
        texts = make_binary_array(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        decoded = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(
            decoded, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Replace the text column with ``piece_ids``, ``n_pieces``, ``n_byte_pieces`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. A null text has null ids, an empty text has
    an empty list, and both have 0 pieces. Ties between segmentations go to the one with the longer last piece.
    Each row is encoded independently and without truncation. Empty input yields empty output.
    """

    def encode_batch(texts: pa.Array):
        ids = model.encode(texts)
        offsets = ids.offsets.to_numpy()
        n_byte_pieces = segment_sums(model.is_byte[ids.values.to_numpy()], offsets)
        round_trip = pc.equal(model.decode(ids), texts.cast(pa.string())).fill_null(
            True
        )
        return ids, np.diff(offsets).astype(np.int64), n_byte_pieces, round_trip

    result_schema = (
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    )
    return map_texts(docs, text, result_schema, lambda: encode_batch)


def decode_pieces(
    encoded: DataFrame, model: PieceModel, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Add a ``text`` column by decoding each list of ids with ``PieceModel.decode``."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(start, _DECODE_BATCH_SIZE)
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [pa.array([], pa.string()), *map(model.decode, batches)]
        )

    return with_result_columns(encoded, {text: decode(named(ids).cast("array<int>"))})
