"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_docs_from_texts,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from usage_ledger.llm import queries
from usage_ledger.llm.frames import read_table
from usage_ledger.llm.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    mask_personal_data,
    find_pattern_spans,
    build_prior_model,
    predict_spans,
)
from usage_ledger.llm.skip_chain import (
    EDGE_KINDS,
    NEXT,
    SAME,
    UNKNOWN_LABEL,
    Graph,
    SkipChainCrf,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.+- (😀",
    "1",
    "256",
    "0007",
    "1.2",
    "a@b.c",
    "4111 1111",
    "11111111",
    "+1",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = [int(c) for c in match if c.isdigit()][::-1]
        luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (k, *m.span())
        for k, p in REFERENCE_PATTERNS.items()
        for m in re.finditer(p, text)
        if is_valid_match(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_values(text: str, model: SkipChainCrf) -> list[tuple[str, str]]:
    return [
        (span.kind, text[span.start : span.end])
        for span in predict_spans(pa.array([text]), model)[0]
    ]


@pytest.fixture(scope="module")
def learned(spark, data_dir):
    return fit_personal_data_model(read_table(spark, data_dir, "documents"))


@pytest.fixture(params=["prior", "learned"])
def model(request):
    return (
        build_prior_model()
        if request.param == "prior"
        else request.getfixturevalue("learned")
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25))
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert sorted(
        (span[:3] for span in find_pattern_spans(text)), key=lambda span: span[1]
    ) == reference_spans(text)


def test_long_repetitive_inputs_avoid_quadratic_runtime():
    assert predict_spans(
        pa.array(["a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1"]),
        build_prior_model(),
    ) == [[]]
    assert predict_spans(
        pa.array(['key="' + "." * 500_000 + " key" + " " * 500_000]),
        build_prior_model(),
    ) == [[]]
    assert (
        len(
            detect_pii_values(
                " ".join(f"pwd=x&{i}!abc or x&{i}!abc" for i in range(5_000)),
                build_prior_model(),
            )
        )
        == 10_000
    )


def test_labels_propagate_to_distant_mentions_without_context_cues(model):
    filler = generate_text(0, 300)
    text = f"Dr. Alma Verhoven wrote. {filler} Later Verhoven left, and VERHOVEN agreed. {filler} Verhoven too."
    assert [value for _, value in detect_pii_values(text, model)] == [
        "Alma Verhoven",
        "Verhoven",
        "VERHOVEN",
        "Verhoven",
    ]
    text = f"password: x7k2m9q4 {filler} we tried x7k2m9q4 again"
    assert detect_pii_values(text, model) == [("secret", "x7k2m9q4")] * 2
    text = f"+1 (202) 555-0143 {filler} or just 5550143"
    assert detect_pii_values(text, model) == [
        ("phone", "+1 (202) 555-0143"),
        ("phone", "5550143"),
    ]


@pytest.mark.parametrize(
    "text, secrets",
    [
        ("password: Tr0ub4dor&3xyz!Q", ["Tr0ub4dor&3xyz!Q"]),
        ("password: correcthorsebattery", ["correcthorsebattery"]),
        (
            "My password is Tr0ub4dor&3xyz!Q. Type (Tr0ub4dor&3xyz!Q) twice.",
            ["Tr0ub4dor&3xyz!Q"] * 2,
        ),
        (
            '{"db_password": "correct horse \\" battery", "user": "root"}',
            ['correct horse \\" battery'],
        ),
        (
            "API_KEY='#q~Zr' and Bearer eyJh1.c2Vj-cmV0==",
            ["#q~Zr", "eyJh1.c2Vj-cmV0=="],
        ),
        ("Passwort = 10.0.0.1&more", ["10.0.0.1&more"]),
        ("/login?key=name&password=open~sesame", ["open~sesame"]),
    ],
)
def test_detects_full_credential_regardless_of_characters(model, text, secrets):
    assert [
        value for kind, value in detect_pii_values(text, model) if kind == "secret"
    ] == secrets


@pytest.mark.parametrize(
    "text, names",
    [
        ("Alma Verhoven <alma.verhoven@example.com>", ["Alma Verhoven"]),
        (
            "Ask José Müller (jmuller7@example.com). Müller knows.",
            ["José Müller", "Müller"],
        ),
        ("Verhoven wrote from alma_verhoven@example.com", ["Verhoven"]),
        ('From: "Alma Verhoven" <x17@example.com>', ["Alma Verhoven"]),
        (
            "Customer Support <customer.support@example.com>. Support is free. That was that.30@example.com",
            [],
        ),
    ],
)
def test_detects_names_associated_with_email_addresses(model, text, names):
    assert [
        value for kind, value in detect_pii_values(text, model) if kind != "email"
    ] == names


def test_ignores_credential_keywords_without_secret_values(model):
    text = "The password is incorrect. password: ******** pwd=${PWD} password: null, key: value, the secret is love"
    assert (
        detect_pii_values(
            f"{text} password: [SECRET] sorted(rows, key=itemgetter(1))", model
        )
        == []
    )


def test_fitted_model_outperforms_prior_on_held_out_documents(spark):
    rng = random.Random(0)

    def generate_labeled_document(cue_rate: float) -> tuple[str, set]:
        key = f"sk-{rng.randbytes(16).hex()}"
        phone = f"0{rng.randrange(20, 99)} {rng.randrange(10**7, 10**8)}"
        entities = {("secret", key): "token: ", ("phone", phone): "phone: "}
        parts = [
            cue * (rng.random() < cue_rate) + value
            for (_, value), cue in entities.items()
        ]
        parts += [
            f"in {rng.randrange(1900, 2030)}",
            f"order {rng.randrange(10**6)}",
            "v2.1",
        ]
        return f" {generate_text(rng.random(), 9)} ".join(rng.sample(parts, 5)), set(
            entities
        )

    fitted_model = fit_personal_data_model(
        make_docs_from_texts(
            spark, [generate_labeled_document(0.8)[0] for _ in range(400)]
        )
    )
    held_out = [generate_labeled_document(0.3) for _ in range(100)]

    def f1_score(model: SkipChainCrf) -> float:
        results = [
            (set(detect_pii_values(text, model)), expected)
            for text, expected in held_out
        ]
        return (
            2
            * sum(len(predicted & expected) for predicted, expected in results)
            / sum(len(predicted) + len(expected) for predicted, expected in results)
        )

    assert f1_score(build_prior_model()) < 0.6 and f1_score(fitted_model) > 0.9


def test_ignores_ambiguous_tokens_without_context_cues(model):
    text = "Later Verhoven tried x7k2m9q4 and 5550143 in 2024, 2024 and 2024. Version 2.0 of order 4111111111111112."
    assert detect_pii_values(text, model) == []


def test_belief_propagation_is_exact_on_tree_and_approximate_on_cycle():
    rng = np.random.default_rng(0)
    model = SkipChainCrf(
        {str(i): i for i in range(4)},
        rng.normal(size=(4, 3)),
        rng.normal(size=(len(EDGE_KINDS), 3, 3)) / 2,
        20,
    )
    chain = [(0, 1, NEXT), (1, 2, NEXT), (2, 3, NEXT)]
    for edges, tolerance in ((chain, 1e-9), ([*chain, (0, 3, SAME)], 0.02)):
        exact = np.zeros((4, 3))
        for labels in itertools.product(range(3), repeat=4):
            pairwise_score = sum(
                model.pairwise[kind, labels[a], labels[b]] for a, b, kind in edges
            )
            exact[range(4), labels] += np.exp(
                model.unary[range(4), labels].sum() + pairwise_score
            )
        beliefs = model.marginals(
            [Graph([[str(i)] for i in range(4)], [UNKNOWN_LABEL] * 4, edges)]
        )
        assert (
            np.abs(beliefs - exact / exact.sum(axis=1, keepdims=True)).max() < tolerance
        )


def test_training_learns_token_shape_missed_by_prior(spark):
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(61)]
    fitted_model = fit_personal_data_model(
        make_docs_from_texts(
            spark, [f'In 2024 token = "{key}" was set' for key in keys[1:]]
        )
    )
    assert detect_pii_values(f"saw {keys[0]} in 2024", build_prior_model()) == []
    assert detect_pii_values(f'saw "{keys[0]}" in 2024', fitted_model) == [
        ("secret", keys[0])
    ]


def test_masking_merges_overlapping_spans_and_uses_code_point_offsets(spark):
    docs = make_docs_from_texts(
        spark, ["😀 a.b@mail.example.com, +4111 1111 1111 14 at 10.0.0.1!", "clean"]
    )
    masked_rows = collect_sorted_rows(
        mask_personal_data(docs, build_prior_model()), "doc_id", "text"
    )
    assert masked_rows == [(0, "😀 [EMAIL], [PHONE] at [IP]!"), (1, "clean")]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    model = fit_personal_data_model(docs)
    assert [row.spans for row in find_personal_data(docs, model).collect()] == [
        []
    ] * len(make_edge_case_rows())
    masked_df = mask_personal_data(docs, model)
    assert masked_df.columns == docs.columns
    assert collect_sorted_rows(masked_df, "doc_id", "text") == sort_rows(
        row[:2] for row in make_edge_case_rows()
    )
    assert (
        mask_personal_data(
            docs.limit(0), fit_personal_data_model(docs.limit(0))
        ).count()
        == 0
    )


def test_query_reports_pattern_spans_and_adds_only_secret_spans(spark, data_dir):
    texts = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    for row in queries.personal_data(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        base_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        ]
        secret_spans = [
            f"secret:{m.start()}:{m.end()}"
            for m in re.finditer(r'(?i)(?<=token = ")[0-9a-f]{40}', text)
        ]
        assert set(filter(None, row.spans.split(","))) == {*base_spans, *secret_spans}
    assert not texts
