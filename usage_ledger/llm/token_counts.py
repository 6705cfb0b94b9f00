"""Incremental token counting that avoids re-encoding the whole text after an edit.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each independently. A text is
therefore stored as leaves of whole pre-tokens in a segment tree whose nodes sum character and token
counts. An edit finds the affected leaves by character offset, re-encodes only those and the leaves
at its two ends, and propagates the new sums up to the root.

A leaf ends only where the two adjacent characters guarantee that no token spans them. That includes positions
inside the very long pre-tokens of scripts without spaces, so edits stay local in those scripts too.
"""

import base64
import heapq
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import map_texts
from usage_ledger.llm.frames import (
    named,
    row_key,
    materialize_for_shuffle_join,
    unique_column_name,
)
from usage_ledger.session import materialize

# Pre-tokenizer regex used by the byte-level BPE vocabularies.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_CHARS = 256
EDITS_TYPE = "array<struct<keep: int, delete: int, insert: string>>"

# Group 1 matches a character that ends a pre-token regardless of what follows the next character. This excludes
# whitespace and an apostrophe before a letter. The last alternative matches a character before a non-ASCII one,
# which can't be part of a contraction.
_LEAF_BOUNDARY = regex.compile(
    r"(\S(?=\s)|\p{L}(?=\P{L})|\p{N}(?=\P{N})|[^\s\p{L}\p{N}'](?=[\p{L}\p{N}]))|\S(?=[^\x00-\x7F])"
)
_LONG_TEXT_CHARS = 4096


class Edit(NamedTuple):
    """Replaces the characters in ``[start, end)`` with ``insert``."""

    start: int
    end: int
    insert: str


class TokenCounter:
    """Counts tokens using a vocabulary in tiktoken's rank format: one base64 token and its rank per line."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        self.joined_bytes = {
            pair
            for token in self.ranks
            if not token.isascii()
            for pair in pairwise(token)
        }
        self.fingerprint = xxhash.xxh3_64_intdigest(vocabulary)

    def digest(self, text: str) -> bytes:
        """Return a hash that identifies the text and the vocabulary."""
        return xxhash.xxh3_128_digest(text.encode(), self.fingerprint)

    def cut_leaves(self, text: str) -> list[str]:
        """Split the text into leaves of about ``LEAF_CHARS`` characters whose token counts sum to the text's."""
        leaves, start, position = [], 0, LEAF_CHARS - 1
        while match := _LEAF_BOUNDARY.search(text, position):
            position = match.end()
            if self._may_cut(
                text[position - 1], text[position], ends_pre_token=match.lastindex == 1
            ):
                leaves.append(text[start:position])
                start = position
                position = position + LEAF_CHARS - 1
        return [*leaves, text[start:]]

    def _may_cut(self, before: str, after: str, ends_pre_token: bool) -> bool:
        if ends_pre_token:
            # Libraries disagree on the category of characters that are newer than their Unicode tables.
            return unicodedata.category(before) != "Cn" != unicodedata.category(after)
        # Even inside a pre-token, BPE can't merge two bytes that are never adjacent in any token.
        return (before.encode()[-1], after.encode()[0]) not in self.joined_bytes

    def __call__(self, text: str) -> int:
        if len(text) <= _LONG_TEXT_CHARS:
            return len(self.encoding.encode_ordinary(text))
        return sum(
            (
                self(pre_token)
                if len(pre_token) <= _LONG_TEXT_CHARS
                else self._count_long(pre_token.encode())
            )
            for pre_token in regex.findall(PRE_TOKENIZER_PATTERN, text)
        )

    def _count_long(self, data: bytes) -> int:
        """Count the tokens in a very long pre-token using heap-based BPE merging.

        On such input tiktoken would take quadratic time or overflow the stack.
        """
        size = len(data)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_merge_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self.ranks.get(data[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_merge_candidate(start)
        n_tokens = size
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                n_tokens -= 1
                push_merge_candidate(prev_starts[start])
                push_merge_candidate(start)
        return n_tokens


class TokenTree:
    """A text and its segment tree. Node 1 is the root, and node ``i`` sums nodes ``2i`` and ``2i + 1``."""

    def __init__(
        self, leaves: list[str], leaf_tokens: list[int], counter: TokenCounter
    ):
        self.count = counter
        self._build(leaves, leaf_tokens)

    def _build(self, leaves: list[str], leaf_tokens: list[int]) -> None:
        self.width = 1 << (len(leaves) - 1).bit_length()
        padding = self.width - len(leaves)
        self.leaves = leaves + [""] * padding
        self.chars = [0] * self.width + [len(leaf) for leaf in self.leaves]
        self.tokens = [0] * self.width + leaf_tokens + [0] * padding
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    @classmethod
    def of(cls, text: str, counter: TokenCounter) -> "TokenTree":
        leaves = counter.cut_leaves(text)
        return cls(leaves, [counter(leaf) for leaf in leaves], counter)

    @classmethod
    def restore(
        cls, text: str, serialized: bytes, counter: TokenCounter
    ) -> "TokenTree":
        """Deserialize the output of ``store``. Raise ``ValueError`` if the text or vocabulary doesn't match."""
        digest = counter.digest(text)
        if not serialized.startswith(digest):
            raise ValueError(
                "the stored token tree belongs to another text or vocabulary"
            )
        chars, tokens = (
            np.frombuffer(serialized, "<i4", offset=len(digest)).reshape(2, -1).tolist()
        )
        return cls(
            [text[a:b] for a, b in pairwise(accumulate(chars, initial=0))],
            tokens,
            counter,
        )

    def store(self) -> bytes:
        """Serialize the text digest and the leaf counts. Internal nodes can be rebuilt from the leaves."""
        leaf_counts = np.array(
            [self.chars[self.width :], self.tokens[self.width :]], "<i4"
        )
        return self.count.digest(self.text) + leaf_counts.tobytes()

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def total(self) -> int:
        return self.tokens[1]

    def edit(self, edits: Sequence[Edit]) -> int:
        """Apply sorted, non-overlapping edits and return the number of characters re-encoded.

        No leaf is encoded twice, so the result never exceeds the length of the edited text.
        """
        encoded_chars, overflow_leaves = 0, {}
        for first, last, text in list(self._edited_regions(edits)):
            leaves = self.count.cut_leaves(text)
            n_slots = last - first + 1
            if len(leaves) > 2 * n_slots + 2:
                overflow_leaves[first], leaves = leaves, []
            for slot in range(n_slots):
                leaf = "".join(
                    leaves[
                        slot
                        * len(leaves)
                        // n_slots : (slot + 1)
                        * len(leaves)
                        // n_slots
                    ]
                )
                self._set_leaf(first + slot, leaf, self.count(leaf))
            encoded_chars += len(text)
        if overflow_leaves:
            self._widen(overflow_leaves)
        return encoded_chars

    def _edited_regions(self, edits: Sequence[Edit]) -> Iterator[tuple[int, int, str]]:
        """Yield (first leaf index, last leaf index, new text) for each group of edits that share leaves."""
        text, i = self.text, 0
        while i < len(edits):
            # Include one character on each side so both region boundaries fall between unchanged characters.
            first, position = self._leaf_at(edits[i].start - 1)
            last = first
            region_end = position + len(self.leaves[first])
            parts = []
            while i < len(edits) and edits[i].start <= region_end:
                parts += [text[position : edits[i].start], edits[i].insert]
                position, i = edits[i].end, i + 1
                if position >= region_end:
                    last, offset = self._leaf_at(position)
                    region_end = offset + len(self.leaves[last])
            yield first, last, "".join([*parts, text[position:region_end]])

    def _widen(self, new_leaves: dict[int, list[str]]) -> None:
        """Rebuild with new leaves after the given indexes, reusing existing counts and dropping empty leaves."""
        leaves_with_counts = []
        for index, leaf in enumerate(self.leaves):
            leaves_with_counts += (
                [(leaf, self.tokens[self.width + index])] if leaf else []
            )
            leaves_with_counts += [
                (new_leaf, self.count(new_leaf))
                for new_leaf in new_leaves.get(index, ())
            ]
        self._build(*map(list, zip(*leaves_with_counts, strict=True)))

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing ``position``, clamped to the text."""
        node = 1
        offset = 0
        position = max(min(position, self.chars[1] - 1), 0)
        while node < self.width:
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node - self.width, offset

    def _set_leaf(self, index: int, leaf: str, tokens: int) -> None:
        node = self.width + index
        self.leaves[index], self.chars[node], self.tokens[node] = (
            leaf,
            len(leaf),
            tokens,
        )
        while node := node // 2:
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def replacement_edits(text: Column, pattern: str, replacement: str = "") -> Column:
    """Build the edits that replace every match of ``pattern``, which must never produce an empty match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)

    def make_edit(before: Column, match: Column) -> Column:
        keep = F.length(before).alias("keep")
        delete = F.length(match).alias("delete")
        return F.struct(keep, delete, F.lit(replacement).alias("insert"))

    edits = F.zip_with(F.split(text, pattern), matches, make_edit)
    return F.when(
        text.rlike(pattern), F.filter(edits, lambda step: step["delete"].isNotNull())
    )


def build_token_trees(
    docs_df: DataFrame, vocabulary: bytes, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build a side table with each document's ``row_key``, ``n_tokens`` and ``token_tree``.

    It is about 5% of the corpus size and is materialized in the shared directory. See ``count_tokens`` for edge cases.
    """
    keyed_df = docs_df.select(
        row_key(doc_id, text).alias("row_key"), named(text).alias("text")
    )
    return materialize(
        count_tokens(keyed_df, vocabulary).select("row_key", "n_tokens", "token_tree")
    )


def recount_tokens(
    docs_df: DataFrame,
    trees_df: DataFrame,
    vocabulary: bytes,
    edits: Column,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run ``count_tokens`` on a subset of a corpus, reusing ``build_token_trees`` output. Missing trees are built."""
    key_col = unique_column_name(docs_df, "row_key")
    tree_col = unique_column_name(docs_df, "stored_tree")
    lookup_df = materialize_for_shuffle_join(
        trees_df.groupBy(F.col("row_key").alias(key_col)).agg(
            F.min("token_tree").alias(tree_col)
        )
    )
    joined_df = (
        docs_df.withColumn(key_col, row_key(doc_id, text))
        .join(lookup_df, key_col, "left")
        .drop(key_col)
    )
    return count_tokens(joined_df, vocabulary, edits, tree_col, text).drop(tree_col)


def count_tokens(
    docs_df: DataFrame,
    vocabulary: bytes,
    edits: Column | None = None,
    tree: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Count each text's tokens before and after applying its edits.

    ``edits`` is an array of (keep, delete, insert) steps, measured in code points and applied in one pass.
    ``tree`` names a column with the ``token_tree`` from a previous run, which avoids re-encoding the text.
    The text column is replaced by ``n_tokens``, ``n_edits``, ``n_tokens_edited``, ``recounted_chars``,
    ``tree_reused``, ``edited_text`` (null without edits) and the updated ``token_tree``. A tree built for a
    different text or vocabulary is ignored: the text is counted from scratch and ``tree_reused`` is false.

    A null text is treated as empty and has 0 tokens. Null steps are skipped, null or negative fields default
    to 0 or an empty string, and steps are clamped to the end of the text. Applying the edits encodes a text at
    most once, regardless of its length or the number of edits. Rows are processed independently, and empty
    input produces empty output.
    """

    def init_task():
        counter = TokenCounter(vocabulary)

        def count_batch(texts: pa.Array, edit_lists: pa.Array, trees: pa.Array):
            rows = zip(
                texts.fill_null("").to_pylist(),
                edit_lists.to_pylist(),
                trees.to_pylist(),
                strict=True,
            )
            return list(
                zip(*(_count_row_tokens(*row, counter) for row in rows), strict=True)
            )

        return count_batch

    input_cols = [
        (F.lit(None) if edits is None else edits).cast(EDITS_TYPE),
        (F.lit(None) if tree is None else named(tree)).cast("binary"),
    ]
    counts_schema = "n_tokens long, n_edits long, n_tokens_edited long, recounted_chars long, tree_reused boolean"
    return map_texts(
        docs_df,
        text,
        f"{counts_schema}, edited_text string, token_tree binary",
        init_task,
        input_cols,
    )


def _count_row_tokens(
    text: str,
    steps: list[dict] | None,
    stored_tree: bytes | None,
    counter: TokenCounter,
) -> tuple:
    tree_reused = bool(stored_tree) and stored_tree.startswith(counter.digest(text))
    tree = (
        TokenTree.restore(text, stored_tree, counter)
        if tree_reused
        else TokenTree.of(text, counter)
    )
    tokens_before = tree.total
    edits = list(_steps_to_edits(steps or (), len(text)))
    recounted_chars = tree.edit(edits)
    return (
        tokens_before,
        len(edits),
        tree.total,
        recounted_chars,
        tree_reused,
        tree.text if edits else None,
        tree.store(),
    )


def _steps_to_edits(steps: Sequence[dict | None], length: int) -> Iterator[Edit]:
    end = 0
    for step in filter(None, steps):
        start = min(end + max(step["keep"] or 0, 0), length)
        end = min(start + max(step["delete"] or 0, 0), length)
        yield Edit(start, end, step["insert"] or "")
