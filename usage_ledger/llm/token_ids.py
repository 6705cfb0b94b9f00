"""Encode text to token ids with any tokenizer that the ``tokenizers`` library can load."""

import json
from contextlib import suppress
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from usage_ledger.llm.batches import (
    make_binary_array,
    make_list_array,
    lengths_to_offsets,
    get_string_buffers,
)
from usage_ledger.llm.token_counts import PRE_TOKENIZER_PATTERN

# Byte-level vocabularies map these unprintable bytes to consecutive characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    For plain byte-level BPE, ``tiktoken`` returns identical ids about five times faster, so it is used for
    texts without special tokens. Both backends are initialized lazily, once per task.
    """

    def __init__(self, tokenizer_json: bytes):
        self.definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self.special = [token["content"] for token in config["added_tokens"]]
        self.ranks = _merge_ranks(
            config, Tokenizer.from_buffer(tokenizer_json), self.special
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(np.int64)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. If no token can span two words, each distinct word is encoded once."""
        data, offsets = get_string_buffers(texts)
        if not self.ranks or any(
            token.encode() in data.tobytes() for token in self.special
        ):
            return list(map(self, texts.to_pylist()))
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = make_binary_array(data, boundaries).dictionary_encode()

        # Encode the distinct words in long concatenated chunks, split only where adjacent words could merge.
        word_bytes, word_offsets = get_string_buffers(words.dictionary)
        chunks = make_binary_array(
            word_bytes, word_offsets[~_word_end_mask(word_bytes)[word_offsets]]
        ).cast(pa.large_string())
        ids = np.concatenate([np.zeros(0, np.uint32), *map(self, chunks.to_pylist())])
        ids_per_word = make_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        ).take(words.indices)
        return np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[np.searchsorted(boundaries, offsets[1:-1])],
        )

    def __call__(self, text: str) -> np.ndarray:
        if self.ranks and not any(token in text for token in self.special):
            # tiktoken's regex engine fails on a million consecutive spaces, so fall back to tokenizers.
            with suppress(ValueError):
                return self._by_rank.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where a space follows a visible ASCII character."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & (data[1:] == 0x20)
    return mask


def _merge_ranks(
    config: dict, tokenizer: Tokenizer, special_tokens: list[str]
) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is equivalent to merging by lowest id."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or model.get("type") != "BPE"
    ):
        return None
    if any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ):
        return None
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [
        vocab.get("".join(pair).replace(" ", ""), -1) for pair in model["merges"]
    ]
    if (
        len(vocab) != 256 + len(merged_ids)
        or model.get("ignore_merges")
        or any(a >= b for a, b in pairwise(merged_ids))
    ):
        return None
    if any(len(tokenizer.model.tokenize(token)) != 1 for token in vocab):
        return None
    unicode_to_byte = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
