"""Detect and mask personal data (PII) with validated regexes and a skip-chain conditional random field (CRF).

Regexes match email addresses, IP addresses, card numbers and phone numbers. The CRF then labels the
remaining candidate tokens by their shape and context. Its skip edges link repeated and similar
tokens within a document, so a name, key or number that is recognised once is also detected where
it recurs without a cue. Additional edges link an email address to the name that it contains.
All other words are treated as non-PII and need no variable in the model.
"""

import json
import re
from bisect import bisect_right
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.batches import map_texts
from usage_ledger.llm.frames import named, sample_by_hash
from usage_ledger.llm.mentions import MENTION_PREFILTER_PATTERN, Mentions, find_mentions
from usage_ledger.llm.skip_chain import (
    EDGE_KINDS,
    NEXT,
    SAME,
    SIMILAR,
    SPELLS,
    UNKNOWN_LABEL,
    Graph,
    SkipChainCrf,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret", "name")
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_LABELS = {kind: label for label, kind in enumerate(KINDS, 1)}
_CHUNK_BYTES = 1 << 20

# Cue words that precede an entity, in English, German, French and Spanish.
_CUE_WORDS = {
    "secret": "token|secret|password|passwd|passwort|contraseña|key|bearer",
    "phone": "phone|tel|telefon|téléphone|teléfono|mobile|fax|call",
    "card": "card|visa|mastercard|karte|carte|tarjeta",
}
_CUE = re.compile(
    r"(?<![^\W_])(?:"
    + "|".join(f"(?P<{kind}>{words})" for kind, words in _CUE_WORDS.items())
    + r")"
    r"(?: (?:number|no|is|at|me|us))*\W{1,6}\Z",
    re.IGNORECASE,
)
_TOKEN_SEPARATOR = re.compile(r"[ ().-]{1,3}")

# An incomplete candidate matches without its capture group and is skipped, which keeps the search linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}

# Prior weights, which determine the label when the corpus has no evidence. Unary weights: feature -> (label, weight).
_PRIOR_BIAS = 4.0
_PRIOR_UNARY_WEIGHTS = {
    "bias": (0, _PRIOR_BIAS),
    **{f"cued-{kind}": (_LABELS[kind], 20.0) for kind in (*_CUE_WORDS, "name")},
}
_PRIOR_PAIRWISE_WEIGHTS = {NEXT: 3.5, SAME: 8.0, SIMILAR: 7.0, SPELLS: 0.0}
_PRIOR_SPELLING_WEIGHT = 12.0


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in match.split(".")
        )
    if kind == "card":
        return 14 <= len(digits := _extract_digits(match)) <= 19 and _passes_luhn(
            digits
        )
    return kind == "email" or 10 <= len(_extract_digits(match)) <= 15


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping regex matches of each kind that pass validation."""
    return [
        Span(kind, *match.span(), True)
        for kind, pattern in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match.lastindex and _is_valid_match(kind, match[0])
    ]


def build_document_graph(
    text: str, known_spans: list[Span]
) -> tuple[list[tuple[int, int]], Graph]:
    """Return the offsets of the candidate tokens and their CRF graph, with the labels from ``known_spans`` fixed."""
    mentions = find_mentions(
        text, [(span.start, span.end) for span in known_spans if span.kind == "email"]
    )
    offsets = mentions.places
    words = [text[start:end] for start, end in offsets]
    char_labels = bytearray(len(text))
    for span in known_spans:
        char_labels[span.start : span.end] = bytes([_LABELS[span.kind]]) * (
            span.end - span.start
        )
    # A regex match on only part of a credential must not determine the label of the whole token.
    labels = [
        (min if start in mentions.values else max)(char_labels[start:end])
        or UNKNOWN_LABEL
        for start, end in offsets
    ]

    runs: list[list[int]] = []
    for i, word in enumerate(words):
        same_type = (
            i > 0
            and word[0].isdigit() == words[i - 1][0].isdigit()
            and word.isalpha() == words[i - 1].isalpha()
        )
        if same_type and _TOKEN_SEPARATOR.fullmatch(
            text, offsets[i - 1][1], offsets[i][0]
        ):
            runs[-1].append(i)
        else:
            runs.append([i])
    features = []
    for run in runs:
        start, end = offsets[run[0]][0], offsets[run[-1]][1]
        run_feature, run_cues = _run_features(
            text[start:end], text[max(start - 40, 0) : start]
        )
        for i in run:
            shape_feature = f"{_word_shape(words[i])}|{run_feature}"
            cues = (
                [f"cued-{kind}"]
                if (kind := mentions.cued_kinds.get(offsets[i][0]))
                else run_cues
            )
            features.append(
                [
                    "bias",
                    shape_feature,
                    f"{shape_feature}|after {text[start - 1 : start]}",
                    *cues,
                ]
            )
    edges = [(i - 1, i, NEXT) for run in runs for i in run[1:]]
    skip_edges = _skip_edges(words, features, labels)
    return offsets, Graph(
        features, labels, edges + _spelling_edges(mentions, words) + skip_edges
    )


def _run_features(run: str, left_context: str) -> tuple[str, list[str]]:
    """Return the feature shared by a run of adjacent tokens (e.g. phone number groups) and its cue, if compatible."""
    digits = _extract_digits(run)
    cue = _CUE.search(left_context)
    is_number = not re.search(r"[^0-9 ().-]", run)
    is_ip = bool(re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", run)) and _is_valid_match(
        "ip", run
    )
    is_valid = is_ip or _is_valid_match("card", run) or left_context.endswith("+")
    matches_kind = {
        "secret": len(run) >= 8
        and " " not in run
        and "@" not in run
        and bool(digits)
        and not is_number,
        "phone": is_number and 7 <= len(digits) <= 15,
        "card": is_number and 13 <= len(digits) <= 19,
    }
    run_feature = (
        f"{min(len(digits), 20)} digits, {'valid' if is_valid else 'unchecked'}"
        if is_number
        else "text"
    )
    return run_feature, (
        [f"cued-{cue.lastgroup}"] if cue and matches_kind[cue.lastgroup] else []
    )


def _word_shape(word: str) -> str:
    """Return a token's shape prefix, with each letter or digit run collapsed to one symbol, and its length bucket."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "9", word[:64]))
    return f"{shape[:8]}|{min(len(word).bit_length(), 7)}"


def _skip_edges(
    words: list[str], features: list[list[str]], labels: list[int]
) -> list[tuple[int, int, int]]:
    """Link each mention of a token to the mention with the strongest evidence, using one edge per mention.

    Tokens are similar if they end in the same seven digits, or if one is the other's email handle.
    Short numbers are not linked because they recur by chance.
    """
    groups = defaultdict(list)
    for i, word in enumerate(words):
        if len(word) >= 6 or word.isalpha():
            groups[SAME, word.casefold()].append(i)
        if (
            re.fullmatch(r"[0-9.-]+", word)
            and len(digits := _extract_digits(word)) >= 7
        ):
            groups[SIMILAR, digits[-7:]].append(i)
        elif len(handle := word.partition("@")[0]) >= 6 and not handle.isalpha():
            groups[SIMILAR, handle.casefold()].append(i)
    edges = []
    for (kind, _), mentions in groups.items():
        anchor = max(
            mentions,
            key=lambda i: (
                labels[i] != UNKNOWN_LABEL,
                _label_from_cue(features[i]) > 0,
            ),
        )
        equals_anchor = [
            words[i].casefold() == words[anchor].casefold() for i in mentions
        ]
        edges += [
            (anchor, i, kind)
            for i, same in zip(mentions, equals_anchor)
            if i != anchor and same == (kind == SAME)
        ]
    return edges


def _spelling_edges(mentions: Mentions, words: list[str]) -> list[tuple[int, int, int]]:
    """Link the first occurrence of each word of a name to the email address it was inferred from."""
    ends = [end for _, end in mentions.places]
    edges = {}
    for i, (start, _) in enumerate(mentions.places):
        if (
            email_offset := mentions.spelling_emails.get(start)
        ) is not None and email_offset < ends[-1]:
            edges.setdefault(
                words[i].casefold(), (bisect_right(ends, email_offset), i, SPELLS)
            )
    return list(edges.values())


def _label_from_cue(features: list[str]) -> int:
    return next(
        (
            _LABELS[name.removeprefix("cued-")]
            for name in features
            if name.startswith("cued-")
        ),
        0,
    )


def apply_weak_labels(graph: Graph) -> Graph:
    """Label each token from its regex match, falling back to its cue and then to its linked mentions.

    Cue features are then dropped, since they would leak the labels and the model would learn nothing from shapes.
    """
    labels = [
        _label_from_cue(names) if label == UNKNOWN_LABEL else label
        for label, names in zip(graph.labels, graph.features)
    ]
    for src, dst, kind in graph.edges:
        if kind != NEXT:
            labels[dst] = labels[dst] or (
                _LABELS["name"] if kind == SPELLS else labels[src]
            )
    features = [
        [name for name in names if not name.startswith("cued-")]
        for names in graph.features
    ]
    return Graph(features, labels, graph.edges)


def build_prior_model() -> SkipChainCrf:
    num_labels = len(KINDS) + 1
    unary = np.stack(
        [
            np.eye(num_labels)[label] * weight
            for label, weight in _PRIOR_UNARY_WEIGHTS.values()
        ]
    )
    pairwise = np.stack(
        [np.eye(num_labels) * _PRIOR_PAIRWISE_WEIGHTS[kind] for kind in EDGE_KINDS]
    )
    # Cancel the bias so mentions without evidence take their anchor's label and cannot collectively override it.
    pairwise[[SAME, SIMILAR], 0, 0] -= _PRIOR_BIAS
    pairwise[SPELLS, _LABELS["email"], _LABELS["name"]] = _PRIOR_SPELLING_WEIGHT
    return SkipChainCrf(
        {name: row for row, name in enumerate(_PRIOR_UNARY_WEIGHTS)}, unary, pairwise
    )


def fit_personal_data_model(
    docs: DataFrame,
    max_documents: int = 2_000,
    max_tokens: int = 100,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SkipChainCrf:
    """Fit the CRF on a corpus, using regex matches and cues as weak labels.

    Training uses at most ``max_documents`` documents with between 1 and ``max_tokens`` candidate
    tokens, drawn from a sample ten times as large. These limits do not apply at inference time. If no
    documents qualify, the model keeps its prior weights.
    """

    def build_examples(texts: pa.Array):
        rows = [None] * len(texts)
        for row, doc_text in _find_candidate_texts(texts):
            graph = build_document_graph(doc_text, find_pattern_spans(doc_text))[1]
            if 0 < len(graph.labels) <= max_tokens:
                rows[row] = json.dumps(apply_weak_labels(graph))
        return [rows]

    sample = sample_by_hash(docs, named(doc_id), 10 * max_documents).select(
        named(text).alias("text")
    )
    graphs = map_texts(
        sample, "text", "graph string", lambda: build_examples, max_bytes=_CHUNK_BYTES
    ).dropna()
    rows = graphs.orderBy(F.xxhash64("graph")).limit(max_documents).collect()
    return build_prior_model().fitted([Graph(*json.loads(row.graph)) for row in rows])


def _find_candidate_texts(texts: pa.Array) -> list[tuple[int, str]]:
    """Return (row index, text) for each text that matches the candidate token prefilter."""
    indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, MENTION_PREFILTER_PATTERN).fill_null(False)
    )
    return list(zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True))


def predict_spans(texts: pa.Array, model: SkipChainCrf) -> list[list[Span]]:
    """Return each text's spans, sorted by start and kind. Adjacent tokens with the same label merge into one span."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    documents = []
    for row, text in _find_candidate_texts(texts):
        spans_by_row[row] = find_pattern_spans(text)
        documents.append(
            (spans_by_row[row], *build_document_graph(text, spans_by_row[row]))
        )
    labels = iter(
        model.marginals([graph for _, _, graph in documents]).argmax(axis=1).tolist()
    )
    for spans, offsets, graph in documents:
        continuations = {dst for _, dst, kind in graph.edges if kind == NEXT}
        prev_label = 0
        for i, (start, end) in enumerate(offsets):
            label = next(labels)
            new_label = label if graph.labels[i] == UNKNOWN_LABEL else 0
            if new_label and new_label == prev_label and i in continuations:
                spans[-1] = spans[-1]._replace(end=end)
            elif new_label:
                spans.append(Span(KINDS[new_label - 1], start, end, False))
            prev_label = new_label
        spans.sort(key=lambda span: (span.start, _LABELS[span.kind]))
    return spans_by_row


def find_personal_data(
    docs: DataFrame, model: SkipChainCrf, text: str = "text"
) -> DataFrame:
    """Replace the text column with ``spans``: kind, start and end in code points, and whether a regex matched it.

    Regex spans are always kept, and those of different kinds may overlap. A null or empty text has no
    spans. Each row is processed independently and without truncation. Empty input yields empty output.
    """

    def find_batch_spans(texts: pa.Array):
        return [
            [
                [span._asdict() for span in spans]
                for spans in predict_spans(texts, model)
            ]
        ]

    return map_texts(
        docs,
        text,
        f"spans {SPANS_TYPE}",
        lambda: find_batch_spans,
        max_bytes=_CHUNK_BYTES,
    )


def mask_personal_data(
    docs: DataFrame, model: SkipChainCrf, text: str = "text"
) -> DataFrame:
    """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans use the first span's placeholder.

    Texts without spans, including nulls, and all other columns are unchanged. Long texts are masked
    in full. Empty input yields empty output.
    """

    def mask_batch(texts: pa.Array):
        spans_by_row = predict_spans(texts, model)
        redacted = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return [
            pc.replace_with_mask(
                texts,
                pa.array(map(bool, spans_by_row), pa.bool_()),
                pa.array(redacted, texts.type),
            )
        ]

    masked = map_texts(
        docs, text, f"`{text}` string", lambda: mask_batch, max_bytes=_CHUNK_BYTES
    )
    return masked.select(*map(named, docs.columns))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
