"""Transform the gateway's call log into priced, attributed usage events.

Every step is stateless and shuffle-free, so the same code works for batch and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.json_values import has_json_field, with_json_object
from usage_ledger.functions.names import UNKNOWN
from usage_ledger.functions.numeric import zero_if_null
from usage_ledger.operators.pricing import (
    DEFAULT_MODEL,
    FALLBACK_PRICES,
    Prices,
    Rates,
    classify_provider,
    prepare_rate_card,
    price_calls,
)
from usage_ledger.schemas import EVENT_FIELDS

# Request headers that clients use to attribute a call and override the billed model.
ATTRIBUTION_HEADERS = {"team": "x-team", "user_id": "x-user-id", "feature": "x-feature"}
BILLED_MODEL_HEADER = "x-model"


def get_header(name: str) -> Column:
    """Return the first non-null value of a header. Header names are lowercased before matching ``name``."""
    matches = F.filter(
        "headers",
        lambda header: (F.lower(header["name"]) == name) & header["value"].isNotNull(),
    )
    return F.get(matches, 0)["value"]


def is_successful() -> Column:
    """Return whether the upstream status is 2xx. A missing response yields false rather than null."""
    return F.col("status").isNotNull() & F.col("status").between(200, 299)


def filter_successful_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(is_successful())


def attribute_calls(calls: DataFrame) -> DataFrame:
    """Add ``team``, ``user_id`` and ``feature`` from the raw header values.

    Missing headers default to ``unknown``; empty values are preserved.
    """
    return calls.withColumns(
        {
            column: F.coalesce(get_header(name), F.lit(UNKNOWN))
            for column, name in ATTRIBUTION_HEADERS.items()
        }
    )


def parse_request(calls: DataFrame, more_fields: Sequence[str] = ()) -> DataFrame:
    """Add the ``request`` struct, null unless the body is a JSON object. ``more_fields`` are DDL strings."""
    return with_json_object(
        calls, "request", "request_body", _struct_ddl("model string", *more_fields)
    )


def parse_response(calls: DataFrame, more_fields: Sequence[str] = ()) -> DataFrame:
    """Add the ``response`` struct, null unless the body is a JSON object."""
    schema = _struct_ddl(
        "id string",
        "usage struct<prompt_tokens int, completion_tokens int>",
        *more_fields,
    )
    return with_json_object(calls, "response", "response_body", schema)


def _struct_ddl(*fields: str) -> str:
    return f"struct<{', '.join(fields)}>"


def resolve_request_model(
    calls: DataFrame, rates: Rates, default_model: str = DEFAULT_MODEL
) -> DataFrame:
    """Add ``request_model``, the serving model: the requested one if it is in the rate card, else the default."""
    listed_models = prepare_rate_card(rates).table.select(
        F.col("model").alias("request_model")
    )
    return calls.join(
        listed_models, F.col("request.model") == F.col("request_model"), "left"
    ).withColumn("request_model", F.coalesce("request_model", F.lit(default_model)))


def resolve_billed_model(calls: DataFrame) -> DataFrame:
    """Add ``model``. A non-empty billing header overrides the serving model, even if it is not in the rate card."""
    return calls.withColumn(
        "model",
        F.coalesce(
            F.nullif(get_header(BILLED_MODEL_HEADER), F.lit("")), "request_model"
        ),
    )


def extract_usage(calls: DataFrame) -> DataFrame:
    """Add the token counts and ``request_id`` from the parsed response.

    Missing counts default to 0. ``usage_readable`` is false if ``usage`` is present but not an object, or
    a count is present but not a 32-bit integer. ``usage_complete`` is true if both counts are non-null.
    """
    body = F.col("response_body")
    usage = F.col("response.usage")
    upstream_id = F.col("response.id")
    prompt_tokens = usage["prompt_tokens"]
    completion_tokens = usage["completion_tokens"]
    # A null means the field is missing or malformed. For those few rows, check the raw JSON for the key.
    usage_json = F.get_json_object(body, "$.usage")
    is_readable = (
        F.when(usage.isNull(), ~has_json_field(body, "usage"))
        .when(
            prompt_tokens.isNull() & has_json_field(usage_json, "prompt_tokens"), False
        )
        .when(
            completion_tokens.isNull()
            & has_json_field(usage_json, "completion_tokens"),
            False,
        )
        .otherwise(True)
    )
    return calls.withColumns(
        {
            "usage_readable": is_readable,
            "usage_complete": prompt_tokens.isNotNull() & completion_tokens.isNotNull(),
            "input_tokens": zero_if_null(prompt_tokens),
            "output_tokens": zero_if_null(completion_tokens),
            "request_id": F.coalesce(
                upstream_id, F.when(~has_json_field(body, "id"), "")
            ),
        }
    )


def call_latency(calls: DataFrame) -> DataFrame:
    """Add ``latency_ms``, rounded to 2 decimal places."""
    latency_micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return calls.withColumn("latency_ms", F.round(latency_micros, -1) / 1000)


def stamp_events(calls: DataFrame) -> DataFrame:
    """Add ``event_ts``, the call's finish time in whole epoch milliseconds."""
    return calls.withColumn("event_ts", F.unix_millis("finished_at"))


def with_event_fields(
    calls: DataFrame,
    rates: DataFrame,
    default_model: str = DEFAULT_MODEL,
    fallback: Prices = FALLBACK_PRICES,
    request_fields: Sequence[str] = (),
    response_fields: Sequence[str] = (),
) -> DataFrame:
    """Filter to calls that produce an event and add the event fields alongside the original columns.

    Pass any extra body fields in ``request_fields`` and ``response_fields`` so each body is parsed only once.
    """
    rate_card = prepare_rate_card(rates)
    return (
        filter_successful_calls(calls)
        .transform(parse_request, request_fields)
        .transform(parse_response, response_fields)
        .transform(extract_usage)
        .filter(
            F.col("request").isNotNull()
            & F.col("response").isNotNull()
            & F.col("usage_readable")
        )
        .transform(attribute_calls)
        .transform(resolve_request_model, rate_card, default_model)
        .transform(resolve_billed_model)
        .transform(price_calls, rate_card, fallback)
        .transform(classify_provider)
        .transform(call_latency)
        .transform(stamp_events)
    )


def meter_calls(
    calls: DataFrame,
    rates: DataFrame,
    default_model: str = DEFAULT_MODEL,
    fallback: Prices = FALLBACK_PRICES,
) -> DataFrame:
    """Return one event, with its ``call_id``, for each successful and parseable call."""
    return with_event_fields(calls, rates, default_model, fallback).select(
        "call_id", *EVENT_FIELDS
    )


def unmetered_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that produce no event, each with the first matching rejection reason."""
    reason = (
        F.when(F.col("request").isNull(), "bad_request")
        .when(F.col("status").isNull(), "no_response")
        .when(~is_successful(), "upstream_error")
        .when(F.col("response").isNull(), "bad_response")
        .when(~F.col("usage_readable"), "bad_usage")
    )
    return (
        extract_usage(parse_response(parse_request(calls)))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .transform(attribute_calls)
        .select("call_id", "started_at", "status", "team", "reason")
    )
