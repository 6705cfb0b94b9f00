"""Generate a small edge-case dataset with many ties, boundary values, nulls and duplicates, skewed toward one user.

All data is synthetic, including the prompts and the deliberately malformed JSON.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.building import make_arrow_table, make_rate_row
from usage_ledger.functions.times import epoch_millis
from usage_ledger.schemas import EVENT_FIELDS, INPUT_TABLES

TEAM_VALUES = [
    "data",
    "data",
    "data",
    " Data ",
    "ÉQUIPE",
    "équipe",
    "data\t",
    "ops",
    "",
    " ",
    "unknown",
    " UNKNOWN",
    None,
]
USER_VALUES = ["svc"] * 8 + [
    "ada",
    "Ada ",
    "bo",
    "cy",
    "di",
    "\U0001f600",
    "～",
    "",
    "unknown",
    None,
]
FEATURE_VALUES = ["chat", "chat", "Chat", "search", "x" * 3_000, "", "unknown", None]
MODEL_VALUES = [
    "gpt-a",
    "gpt-a",
    "gpt-a",
    "GPT-A",
    "claude-b",
    "free",
    "tiny",
    "unlisted",
    "gpt-a ",
    None,
]
PROVIDER_VALUES = [
    "openai",
    "openai",
    "OpenAI",
    "anthropic",
    "xai",
    "groq",
    "unknown",
    None,
]
COST_VALUES = [
    0.0,
    0.005,
    0.005,
    0.01,
    0.0025,
    0.00000001,
    0.00000005,
    -0.005,
    0.1,
    0.2,
    0.33333333,
    None,
]
LATENCY_VALUES = [
    0.0,
    -41.5,
    499.99,
    500.0,
    500.01,
    2000.0,
    2000.01,
    100.5,
    101.5,
    30_000.0,
    None,
]
TOKEN_COUNT_VALUES = [0, 1, 5, 5, 100, 1_000, 2_000_000_000, None]
HEADER_VALUES = {
    "x-team": ["data"] * 30 + TEAM_VALUES,
    "x-user-id": ["svc"] * 30 + USER_VALUES,
    "x-feature": FEATURE_VALUES,
}

# Timestamps cluster on both sides of these instants, at offsets that match the jobs' time thresholds.
BASE_TIMESTAMPS = [
    datetime(2025, *day, tzinfo=UTC)
    for day in [(2, 1), (2, 8), (2, 15), (3, 1), (3, 3), (3, 25), (3, 31, 22)]
]
TIME_OFFSETS_S = [
    0,
    0,
    0.001,
    0.999,
    1,
    30,
    59,
    60,
    61,
    120,
    300,
    1_800,
    1_801,
    3_600,
    7_200,
    86_400,
]
CLOCK_SKEWS_H = [0, 0, 0, 0, 1, -1, 24, 48]
DURATIONS_US = [-5, 0, 5, 15, 1_000, 10**6, 6 * 10**7, 4 * 10**9]
CHARGE_DELAYS_S = [-60.000001, -60, -0.5, 0, 1.5, 86_400, 86_400.000001]

MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"7",
    b"\xff\xfe",
    b'{"team": "\xff"}',
    b'{"team": "cut',
    b'{"team": "a"} and more',
    b'{"team": "a"}{"team": "b"}',
    b"{'team': 'a'}",
]


def write_awkward_tables(folder: Path, seed: int = 7) -> None:
    rng = Random(seed)
    events = _generate_events(rng, 900)
    tables = {
        "inference_events": events,
        "event_messages": _generate_messages(rng, _generate_events(rng, 700)),
        "api_calls": _generate_calls(rng, 500),
        "model_rates": [
            make_rate_row("gpt-a", "0.0025", "0.01"),
            make_rate_row("claude-b", "0.0025", "0.01"),
            make_rate_row("free", "0", "0"),
            make_rate_row("tiny", "0.000001", "0.000005"),
            make_rate_row("Unused", "9999", "0.00000001"),
        ],
        "rate_changes": [
            make_rate_row(
                rng.choice(["gpt-a", "GPT-A", "unlisted"]),
                rng.choice(["0.001", "0.000005", None]),
                "0.002",
                change_id=i,
                effective_at=rng.choice([*BASE_TIMESTAMPS, None]),
            )
            for i in range(25)
        ],
        "provider_charges": _generate_charges(rng, events),
        "budget_lines": [
            {
                "line_id": i,
                "team": rng.choice([*TEAM_VALUES, "idle"]),
                "budget_month": date(2025, rng.choice([2, 3, 4]), 1),
                "amount_usd": rng.choice(
                    [Decimal("0.10"), Decimal("1.00"), Decimal("-0.10"), None]
                ),
            }
            for i in range(60)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(INPUT_TABLES[name], rows[part::3]),
                table_dir / f"part-{part}.parquet",
            )


def write_empty_tables(folder: Path) -> None:
    for name, schema in INPUT_TABLES.items():
        pq.write_table(make_arrow_table(schema, []), folder / f"{name}.parquet")


def _random_timestamp(rng: Random) -> datetime:
    seconds = (
        rng.choice([-1, 1]) * rng.choice(TIME_OFFSETS_S)
        + rng.choice(CLOCK_SKEWS_H) * 3_600
    )
    return rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=seconds)


def _generate_events(rng: Random, num_events: int) -> list[dict]:
    choice = rng.choice
    events = [
        {
            "id": 10 * i,
            "event_ts": (
                None if rng.random() < 0.02 else epoch_millis(_random_timestamp(rng))
            ),
            "event_at": choice([None, _random_timestamp(rng)]),
            "team": choice(TEAM_VALUES),
            "user_id": choice(USER_VALUES),
            "feature": choice(FEATURE_VALUES),
            "model": choice(MODEL_VALUES),
            "provider": choice(PROVIDER_VALUES),
            "input_tokens": choice(TOKEN_COUNT_VALUES),
            "output_tokens": choice(TOKEN_COUNT_VALUES),
            "cost_usd": 5.0 if rng.random() < 0.01 else choice(COST_VALUES),
            "latency_ms": choice(LATENCY_VALUES),
            "request_id": choice([f"req-{i}"] * 5 + ["shared", "Shared", "", None]),
        }
        for i in range(num_events)
    ]
    resent_events = [
        event | {"id": event["id"] + 1}
        for event in rng.sample(events, num_events // 10)
    ]
    exact_duplicates = rng.sample(events, num_events // 10) + [events[0]] * 40
    return events + resent_events + exact_duplicates + [{"id": -1}, {"id": -1}]


def _generate_messages(rng: Random, events: list[dict]) -> list[dict]:
    payloads: list[tuple[bytes | None, datetime]] = [
        (payload, _random_timestamp(rng)) for payload in MALFORMED_PAYLOADS
    ]
    for event in events:
        fields = {name: event.get(name) for name in EVENT_FIELDS}
        sent_at = datetime.fromtimestamp(
            (fields["event_ts"] or 1_740_000_000_000) / 1000, UTC
        )
        if rng.random() < 0.15:
            name = rng.choice([*EVENT_FIELDS[1:], "Team", "extra"])
            fields[name] = rng.choice(["12", 7, 1.5, True, None])
        if rng.random() < 0.05:
            del fields[rng.choice(EVENT_FIELDS)]
        if rng.random() < 0.05:
            fields["route"] = rng.choice([{"cost_usd": 9.5}, [1, 2]])
        payloads.append(
            (
                json.dumps(fields).encode(),
                sent_at + timedelta(seconds=rng.choice([-1, *TIME_OFFSETS_S])),
            )
        )

    last_offsets = {0: 65_500, 1: 0, 5: 3_000_000_000}
    messages = []
    for payload, appended_at in sorted(
        payloads, key=lambda item: item[1] + timedelta(seconds=rng.randrange(90))
    ):
        partition = rng.choice([0, 0, 0, 1, 5])
        last_offsets[partition] += rng.choice([1] * 20 + [2, 65_536, 200_000])
        position = {
            "topic_partition": partition,
            "topic_offset": last_offsets[partition],
        }
        messages.append({**position, "appended_at": appended_at, "payload": payload})
    return messages


def _generate_calls(rng: Random, num_calls: int) -> list[dict]:
    choice = rng.choice
    conversations: list[list[dict]] = [[]]
    calls = []
    for call_id in rng.sample(range(10 * num_calls), num_calls):
        messages = [
            *choice([[], choice(conversations), conversations[-1]]),
            {"role": "user", "content": choice(["hi", "hi", "héllo\n"])},
        ]
        reply = {"role": "assistant", "content": choice(["yes", "no"])}
        conversations.append([*messages, reply])
        request = {
            "model": choice(["gpt-a"] * 6 + MODEL_VALUES),
            "messages": choice([messages] * 20 + [[], None]),
        }
        if rng.random() < 0.3:
            request["max_tokens"] = choice(
                [64, 64, 0, -1, "64", 1.5, 3_000_000_000, None]
            )
        completion_tokens = choice([0, 1, 64] * 9 + ["5", 1.5, 2**31, None])
        usage = {
            "prompt_tokens": choice([1, 5, 1_000]),
            "completion_tokens": completion_tokens,
        }
        response = {
            "id": choice(["up-1", "", 7, None]),
            "choices": choice(
                [[{"message": reply, "finish_reason": choice(["stop", "length"])}]] * 15
                + [[], None]
            ),
            "usage": choice(
                [usage] * 25 + [{}, {"prompt_tokens": 3}, None, [], "lots"]
            ),
        }
        if rng.random() < 0.1:
            del response[choice(list(response))]
        headers = [
            {"name": choice([name, name.title()]), "value": choice(values)}
            for name, values in HEADER_VALUES.items()
            for _ in range(choice([1, 1, 1, 1, 2, 0]))
        ] + choice(
            [[], [], [], [{"name": "X-Model", "value": choice(["", *MODEL_VALUES])}]]
        )
        started_at = _random_timestamp(rng)
        calls.append(
            {
                "call_id": call_id,
                "headers": choice([headers] * 30 + [None]),
                "request_body": choice(
                    [json.dumps(request)] * 40 + [None, "[]", '{"model": "gpt', "{} {}"]
                ),
                "status": choice(
                    [200] * 12 + [201, 299, 300, 199, 429, 429, 500, 599, 600, None]
                ),
                "response_body": choice(
                    [json.dumps(response)] * 40 + [None, "", "<html>", "{}"]
                ),
                "started_at": started_at,
                "finished_at": started_at
                + timedelta(microseconds=choice(DURATIONS_US)),
            }
        )
    return calls + rng.sample(calls, num_calls // 10) + [calls[0]] * 20


def _generate_charges(rng: Random, events: list[dict]) -> list[dict]:
    charges = []
    for i, event in enumerate(
        rng.choices([event for event in events if event.get("event_ts")], k=500)
    ):
        finished_at = datetime.fromtimestamp(event["event_ts"] // 1000, UTC)
        amount = rng.choice([event["cost_usd"]] * 3 + COST_VALUES)
        charges.append(
            {
                "charge_id": i,
                "provider": rng.choice(["openai", " OpenAI", "anthropic"]),
                "request_id": rng.choice([event["request_id"]] * 9 + ["elsewhere"]),
                "model": event["model"],
                "amount_usd": None if amount is None else Decimal(f"{amount:.8f}"),
                "charged_at": finished_at
                + timedelta(seconds=rng.choice(CHARGE_DELAYS_S)),
            }
        )
    return charges + rng.sample(charges, 30)
