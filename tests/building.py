"""Builders for small test inputs. All names, messages and prompts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from usage_ledger.functions.times import epoch_millis
from usage_ledger.operators.staging import stage_events
from usage_ledger.schemas import API_CALL, EVENT_FIELDS, MESSAGE, STORED_EVENT

# A Monday at midnight.
BASE_TIME = datetime(2024, 1, 1)
HOUR = 3_600
DAY = 86_400

# Deliberately malformed suffixes for a JSON object that try to make the whole payload parse as a single object.
JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"closed":true} junk',
    '],"items":[{"team":"b"}',
    ',{}],"x":[1',
    ',{"closed":true}]} junk',
]

# Edge-case payloads with duplicate keys, mapped to the expected team.
TEAMS_BY_DUPLICATE_KEY_PAYLOAD = {
    '{"team":"[ops]","x":1,"x":2}': "[ops]",
    '{"team":"true","x":{"a":1,"a":2}}': "true",
    '{"team":true,"team":"true"}': "true",
    '{"team":"true","team":true}': None,
    '{"team":["a"],"x":{"team":"[a]"},"x":"b"}': None,
    '{"x":["\\":\\"",{"a":"\\\\"}], "\\u0074eam" :\n"\\u005bops]","x":1}': "[ops]",
    '{"x":"' + "\\n:" * 50_000 + '",' + '"x":1,' * 50_000 + '"team":"{"}': "{",
}

_id_counter = count(1)


def naive_ts(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def utc_ts(seconds: float) -> datetime:
    return naive_ts(seconds).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def event(seconds: float | None = 0, **fields) -> dict:
    """Build a complete stored event that finished ``seconds`` after ``BASE_TIME``."""
    event_id = next(_id_counter)
    defaults = {
        "id": event_id,
        "event_ts": None if seconds is None else epoch_millis(naive_ts(seconds)),
        "team": "data",
        "user_id": "ada",
        "feature": "chat",
        "model": "gpt-4o",
        "provider": "openai",
        "input_tokens": 1000,
        "output_tokens": 500,
        "cost_usd": 0.0075,
        "latency_ms": 1000.0,
        "request_id": f"req-{event_id}",
    }
    return defaults | fields


def make_raw_df(spark: SparkSession, *events: dict) -> DataFrame:
    return make_df(spark, STORED_EVENT, list(events))


def make_staged_df(spark: SparkSession, *events: dict) -> DataFrame:
    return stage_events(make_raw_df(spark, *events))


def make_hourly_events(*costs: float, **fields) -> list[dict]:
    """Build one event per hour, starting at ``BASE_TIME``, with the given costs."""
    return [
        event(hour * HOUR, cost_usd=float(cost), **fields)
        for hour, cost in enumerate(costs)
    ]


def message(
    payload: dict | str | bytes | None, offset: int | None = None, partition: int = 0
) -> dict:
    """Build a topic message whose payload is a JSON-serialized event, or arbitrary text or bytes."""
    if isinstance(payload, dict):
        payload = json.dumps({name: payload[name] for name in EVENT_FIELDS})
    return {
        "topic_partition": partition,
        "topic_offset": next(_id_counter) if offset is None else offset,
        "appended_at": utc_ts(0),
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def make_messages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, MESSAGE, list(rows))


def make_call(
    headers=None,
    request=None,
    response=None,
    seconds: float = 0,
    took: float = 1,
    **fields,
) -> dict:
    """Build a log record for a successful API call. Each body is either raw text or a dict of overrides."""
    default_request = {"model": "gpt-4o", "messages": []}
    default_response = {
        "id": "up-1",
        "usage": {"prompt_tokens": 1000, "completion_tokens": 500},
    }
    header_pairs = headers.items() if isinstance(headers, dict) else headers
    defaults = {
        "call_id": next(_id_counter),
        "headers": (
            None
            if header_pairs is None
            else [{"name": name, "value": value} for name, value in header_pairs]
        ),
        "request_body": (
            request
            if isinstance(request, str)
            else json.dumps(default_request | (request or {}))
        ),
        "status": 200,
        "response_body": (
            response
            if isinstance(response, str)
            else json.dumps(default_response | (response or {}))
        ),
        "started_at": utc_ts(seconds),
        "finished_at": utc_ts(seconds + took),
    }
    return defaults | fields


def calls(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, API_CALL, list(rows))


def make_rate_row(
    model: str, input_per_1k: str | None, output_per_1k: str | None, **fields
) -> dict:
    rates = {"input_per_1k": input_per_1k, "output_per_1k": output_per_1k}
    return {
        "model": model,
        **{name: rate and Decimal(rate) for name, rate in rates.items()},
        **fields,
    }
