"""Find candidate PII spans in a text. Each span becomes a variable in the random field."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick

# Cue words that precede a name or a credential, in English, German, French and Spanish.
_TITLE_PATTERN = r"(?:Mrs?|Ms|Dr|Prof|Mme|Mlle|Sra?|Herrn?|Frau|Madame|Monsieur|Señora?|[Nn]ame is|[Nn]ame:)"
_CREDENTIAL_PATTERN = (
    r"pass(?:word|wd|wort|phrase|code)|pwd|kennwort|mot de passe|contraseña"
    r"|(?:api|access|secret|private|auth|client)[ _-]?(?:key|token|secret)"
)
_AMBIGUOUS_CREDENTIAL_PATTERN = "token|secret|key|bearer"
_CREDENTIAL_STEMS = (
    "pass",
    "pwd",
    "kennwort",
    "contraseña",
    *_AMBIGUOUS_CREDENTIAL_PATTERN.split("|"),
)
# Credential placeholders used in forms and templates, and role accounts that don't identify a person.
_PLACEHOLDER_RE = re.compile(
    r"none|null|true|false|required|optional|string|\W*|\$?[\[<{].*[\]>}]",
    re.IGNORECASE,
)
_ROLE_ACCOUNT_NAMES = {
    *(
        "admin",
        "billing",
        "contact",
        "customer",
        "desk",
        "hello",
        "help",
        "info",
        "jobs",
        "mail",
        "marketing",
    ),
    *(
        "news",
        "noreply",
        "office",
        "press",
        "reply",
        "sales",
        "security",
        "service",
        "support",
        "team",
        "webmaster",
    ),
}

# Uses RE2 syntax. A text that doesn't match contains no mentions.
MENTION_PREFILTER_PATTERN = (
    rf"[0-9@]|\b{_TITLE_PATTERN}\.? |(?i:{'|'.join(_CREDENTIAL_STEMS)})"
)

_TOKEN_RE = re.compile(r"\w++(?:[.@%+/-]\w++)*+")
_DIGIT_OR_AT_RE = re.compile(r"[0-9@]\S*")
_TITLED_NAME_RE = re.compile(rf"\b{_TITLE_PATTERN}\.? (?=(\w+(?:[ -]\w+){{0,2}}))")
_ASSIGNED_VALUE_PATTERN = (
    r"""["']?(?:[ \t]*+(?::=|=>|[:=])[ \t]*+|(?P<in_prose> (?:is|ist|est|es) |(?<=bearer) ))"""
    r"""(?:"((?:[^"\\\n]|\\.)++)"|'([^'\n]++)'|(\S*[^\s.,;]))"""
)
_CREDENTIAL_ASSIGNMENT_RE = re.compile(
    rf"(?:{_CREDENTIAL_PATTERN}){_ASSIGNED_VALUE_PATTERN}", re.IGNORECASE
)
_AMBIGUOUS_ASSIGNMENT_RE = re.compile(
    rf"(?<![^\W_])(?:{_AMBIGUOUS_CREDENTIAL_PATTERN}){_ASSIGNED_VALUE_PATTERN}",
    re.IGNORECASE,
)


class Mentions(NamedTuple):
    """``places`` holds sorted, non-overlapping (start, end) spans. The other fields reference them by start offset."""

    places: list[tuple[int, int]]
    values: set[int]
    cued_kinds: dict[int, str]
    spelling_emails: dict[int, int]


def find_mentions(text: str, email_spans: Sequence[tuple[int, int]]) -> Mentions:
    """Find tokens containing a digit or ``@``, and every occurrence of an assigned credential or a name token.

    A credential is a single mention regardless of its characters. Names are inferred from titles and ``email_spans``.
    """
    credential_spans = list(_find_credential_spans(text))
    titled_names = list(_find_titled_names(text))
    value_spans = _merge_overlapping_spans(
        [*credential_spans, *_find_occurrences(text, credential_spans)]
    )
    token_spans = [token.span() for token in _find_tokens_with_digits(text)]
    spelling_emails = {}
    if titled_names or email_spans:
        capitalized_words = [
            token for token in _TOKEN_RE.finditer(text) if token[0][0].isupper()
        ]
        name_to_email = _extract_names_from_emails(text, capitalized_words, email_spans)
        names = {_normalize_word(word[0]) for word in titled_names}
        for word in capitalized_words:
            if (normalized := _normalize_word(word[0])) in name_to_email:
                spelling_emails[word.start()] = name_to_email[normalized]
            if normalized in name_to_email or normalized in names:
                token_spans.append(word.span())

    value_mask = bytearray(len(text))
    for start, end in value_spans:
        value_mask[start:end] = b"\1" * (end - start)
    spans = sorted(
        {*value_spans, *(span for span in token_spans if value_mask.find(1, *span) < 0)}
    )
    cued_kinds = {word.start(): "name" for word in titled_names} | {
        start: "secret" for start, _ in credential_spans
    }
    return Mentions(
        spans, {start for start, _ in value_spans}, cued_kinds, spelling_emails
    )


def _find_tokens_with_digits(text: str) -> Iterator[re.Match]:
    """Yield tokens containing a digit or ``@``. These are usually rare, so only the text around them is tokenized."""
    end = 0
    for match in _DIGIT_OR_AT_RE.finditer(text):
        start, end = max(text.rfind(" ", end, match.start()), end), match.end()
        yield from (
            token
            for token in _TOKEN_RE.finditer(text, start, end)
            if _DIGIT_OR_AT_RE.search(token[0])
        )


def _find_titled_names(text: str) -> Iterator[re.Match]:
    for match in _TITLED_NAME_RE.finditer(text):
        for word in _TOKEN_RE.finditer(text, *match.span(1)):
            if not word[0][0].isupper() or re.fullmatch(_TITLE_PATTERN, word[0]):
                break
            yield word


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans of assigned credentials. After an ambiguous keyword or in prose, the value must look like a secret."""
    lowered = text.lower()
    if not any(stem in lowered for stem in _CREDENTIAL_STEMS):
        return
    for match in chain(
        _CREDENTIAL_ASSIGNMENT_RE.finditer(text),
        _AMBIGUOUS_ASSIGNMENT_RE.finditer(text),
    ):
        value = match[match.lastindex]
        is_mixed = (
            any(map(str.isdigit, value))
            and any(map(str.isalpha, value))
            and not {" ", "("} & set(value)
        )
        looks_secret = (len(value) >= 8 and is_mixed) or (
            len(value) >= 16 and value.isalpha()
        )
        is_explicit = (
            match.re is _CREDENTIAL_ASSIGNMENT_RE
            and not match["in_prose"]
            and len(value) >= 4
        )
        if (looks_secret or is_explicit) and not _PLACEHOLDER_RE.fullmatch(value):
            yield match.span(match.lastindex)


def _find_occurrences(
    text: str, spans: list[tuple[int, int]], min_length: int = 6
) -> Iterator[tuple[int, int]]:
    """Yield every whole-word occurrence of the values at ``spans``, using a single Aho-Corasick pass."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start, end in spans:
        if end - start >= min_length:
            automaton.add_word(text[start:end])
    if len(automaton):
        automaton.make_automaton()
        for last_index, length in automaton.iter(text):
            start = last_index + 1 - length
            end = last_index + 1
            if (
                not text[start - 1 : start].isalnum()
                and not text[end : end + 1].isalnum()
            ):
                yield start, end


def _merge_overlapping_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that overlap."""
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _normalize_word(word: str) -> str:
    """Lowercase a word and strip accents and punctuation, for matching against email local parts."""
    return "".join(filter(str.isalnum, unicodedata.normalize("NFKD", word.casefold())))


def _extract_names_from_emails(
    text: str, words: list[re.Match], email_spans: Sequence[tuple[int, int]]
) -> dict[str, int]:
    """Map each normalized name token to the start offset of the email address it was inferred from.

    Name tokens are the segments of a multi-segment local part, and any two adjacent capitalised words that
    form a local part (one may be reduced to its initial) or directly precede an address in angle brackets.
    """
    name_to_email = {}
    local_parts = {}
    display_name_ends = {}
    for start, end in email_spans:
        segments = re.findall("[a-z]+", text[start:end].partition("@")[0].lower())
        if _ROLE_ACCOUNT_NAMES.isdisjoint(segments):
            name_to_email |= {
                segment: start
                for segment in segments
                if len(segments) > 1 and len(segment) > 2
            }
            local_parts["".join(segments)] = start
        if bracket_match := re.search(r'"? ?<\Z', text[max(start - 3, 0) : start]):
            display_name_ends[start - len(bracket_match[0])] = start
    for left, right in pairwise(words):
        first, last = _normalize_word(left[0]), _normalize_word(right[0])
        if text[left.end() : right.start()] in (
            " ",
            ", ",
        ) and _ROLE_ACCOUNT_NAMES.isdisjoint((first, last)):
            variants = (
                first + last,
                last + first,
                first[:1] + last,
                last + first[:1],
                first + last[:1],
            )
            matching_emails = (
                local_parts[variant]
                for variant in variants
                if len(variant) > 4 and variant in local_parts
            )
            if (
                email_start := next(matching_emails, display_name_ends.get(right.end()))
            ) is not None:
                name_to_email |= {
                    name: email_start for name in (first, last) if len(name) > 1
                }
    return name_to_email
