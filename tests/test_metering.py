from decimal import Decimal

import pytest

from tests.building import (
    JSON_INJECTION_SUFFIXES,
    naive_ts,
    make_call,
    calls,
    make_df,
    make_rate_row,
)
from tests.comparing import collect_single_row, collect_dicts, collect_sorted_tuples
from usage_ledger.functions.times import epoch_millis
from usage_ledger.operators.metering import meter_calls, unmetered_calls
from usage_ledger.operators.pricing import DEFAULT_MODEL, Prices, default_rate_card
from usage_ledger.schemas import MODEL_RATE


def run_metering(spark, *call_rows, **options) -> list[dict]:
    return collect_dicts(
        meter_calls(
            calls(spark, *call_rows), default_rate_card(spark), **options
        ).orderBy("call_id")
    )


def select_fields(events: list[dict], *names: str) -> list[tuple]:
    return [tuple(event[name] for name in names) for event in events]


def test_call_produces_one_event_with_cost_and_attribution(spark):
    call = make_call(
        {"X-Team": " Data", "x-user-id": "ada", "X-FEATURE": "chat"}, took=1.234565
    )
    assert run_metering(spark, call) == [
        {
            "call_id": call["call_id"],
            "event_ts": epoch_millis(naive_ts(1.234)),
            "team": " Data",
            "user_id": "ada",
            "feature": "chat",
            "model": "gpt-4o",
            "provider": "openai",
            "input_tokens": 1000,
            "output_tokens": 500,
            "cost_usd": 0.0075,
            "latency_ms": 1234.57,
            "request_id": "up-1",
        }
    ]


def test_resolves_billed_model_provider_and_cost(spark):
    events = run_metering(
        spark,
        make_call({"x-model": "grok-2"}),
        make_call(request={"model": "nope"}),
        make_call(request="{}"),
        make_call(request={"model": "GPT-4o"}),
        make_call({"x-model": "GPT-4o"}),
        make_call({"x-model": "gpt-unlisted"}),
        make_call({"x-model": ""}, request={"model": "o1"}),
        make_call(request={"model": "claude-3-opus-20240229"}),
    )
    assert select_fields(events, "model", "provider", "cost_usd") == [
        ("grok-2", "xai", 0.007),
        (DEFAULT_MODEL, "groq", 0.000985),
        (DEFAULT_MODEL, "groq", 0.000985),
        (DEFAULT_MODEL, "groq", 0.000985),
        ("GPT-4o", "unknown", 0.000985),
        ("gpt-unlisted", "openai", 0.000985),
        ("o1", "openai", 0.045),
        ("claude-3-opus-20240229", "anthropic", 0.0525),
    ]


def test_uses_first_non_null_header_and_preserves_empty_string(spark):
    call_rows = [
        make_call(None),
        make_call({}),
        make_call({"x-team": ""}),
        make_call([("x-team", None), ("X-Team", "a"), ("x-team", "b")]),
    ]
    assert select_fields(run_metering(spark, *call_rows), "team") == [
        ("unknown",),
        ("unknown",),
        ("",),
        ("a",),
    ]


def test_missing_usage_defaults_to_zero_and_null_request_id_is_preserved(spark):
    events = run_metering(
        spark,
        make_call(response="{}"),
        make_call(response={"id": None, "usage": {"prompt_tokens": 2}}),
    )
    assert select_fields(events, "input_tokens", "output_tokens", "cost_usd") == [
        (0, 0, 0.0),
        (2, 0, 0.000005),
    ]
    assert select_fields(events, "request_id") == [("",), (None,)]


def test_rate_card_default_model_and_fallback_prices_are_configurable(spark):
    rate_card_df = make_df(spark, MODEL_RATE, [make_rate_row("tiny", "0.000005", "0")])
    one_token_response = {"usage": {"prompt_tokens": 1}}
    calls_df = calls(
        spark,
        make_call(response=one_token_response),
        make_call({"x-model": "other"}, response=one_token_response),
    )
    events_df = meter_calls(
        calls_df,
        rate_card_df,
        default_model="tiny",
        fallback=Prices(Decimal(2), Decimal(0)),
    )
    assert collect_sorted_tuples(events_df, "model", "cost_usd") == [
        ("other", 0.002),
        ("tiny", 0.00000001),
    ]


# The malformed bodies are synthetic test data.
@pytest.mark.parametrize(
    ("logged", "reason"),
    [
        (make_call(request='{"model": "gpt', status=500), "bad_request"),
        (make_call(request_body=None), "bad_request"),
        (make_call(status=None), "no_response"),
        (make_call(status=302), "upstream_error"),
        (make_call(response="<html>"), "bad_response"),
        (make_call(response={"usage": None}), "bad_usage"),
        (make_call(response={"usage": [1, 2]}), "bad_usage"),
        (make_call(response={"usage": {"prompt_tokens": None}}), "bad_usage"),
        (make_call(response={"usage": {"completion_tokens": "5"}}), "bad_usage"),
        (make_call(response={"usage": {"completion_tokens": 1.5}}), "bad_usage"),
        (make_call(response={"usage": {"completion_tokens": 2**31}}), "bad_usage"),
    ],
)
def test_unmetered_call_is_reported_with_reason(spark, logged, reason):
    assert run_metering(spark, logged) == []
    assert collect_single_row(unmetered_calls(calls(spark, logged)))["reason"] == reason


def test_default_rate_card_has_unique_models(spark):
    models = [row["model"] for row in collect_dicts(default_rate_card(spark))]
    assert len(set(models)) == len(models) == 16
    assert DEFAULT_MODEL in models


def test_duplicate_json_keys_in_usage_bill_last_value(spark):
    token_fields = '"prompt_tokens":1000,"completion_tokens":500'
    usages = [
        f'{token_fields},"total_tokens":1,"total_tokens":1500',
        f'"details":{{"a":{{"x":1,"x":2}}}},{token_fields}',
        f'"prompt_tokens":1,{token_fields}',
    ]
    events = run_metering(
        spark,
        *(make_call(response=f'{{"usage":{{{usage}}},"id":"up"}}') for usage in usages),
    )
    assert (
        select_fields(events, "input_tokens", "output_tokens", "cost_usd", "request_id")
        == [(1000, 500, 0.0075, "up")] * 3
    )
    bad_usage_df = calls(
        spark, make_call(response='{"usage":{"prompt_tokens":{"x":1,"x":2}}}')
    )
    assert collect_sorted_tuples(unmetered_calls(bad_usage_df), "reason") == [
        ("bad_usage",)
    ]


def test_rejects_bodies_with_trailing_content_after_json_object(spark):
    call_rows = [
        make_call(**{body_field: "{}" + suffix})
        for body_field in ("request", "response")
        for suffix in JSON_INJECTION_SUFFIXES
    ]
    assert run_metering(spark, *call_rows) == []
    expected_reasons = [
        (reason,)
        for reason in ("bad_request", "bad_response")
        for _ in JSON_INJECTION_SUFFIXES
    ]
    assert (
        collect_sorted_tuples(unmetered_calls(calls(spark, *call_rows)), "reason")
        == expected_reasons
    )
