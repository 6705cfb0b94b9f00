import json

from tests.building import (
    JSON_INJECTION_SUFFIXES,
    TEAMS_BY_DUPLICATE_KEY_PAYLOAD,
    naive_ts,
    event,
    message,
    make_messages_df,
    make_raw_df,
)
from tests.comparing import assert_same_rows, collect_single_row, collect_sorted_tuples
from usage_ledger.analytics.topic_health import lost_offsets, payload_schema_drift
from usage_ledger.operators.codec import (
    decode_events,
    encode_events,
    events_from_messages,
)
from usage_ledger.schemas import EVENT_FIELDS


def test_encode_decode_round_trip(spark):
    edge_case = event(
        team=' "É\\\t\n \U0001f600',
        feature="x" * 50_000,
        cost_usd=1e-08,
        latency_ms=-41.5,
        request_id="",
    )
    events_df = make_raw_df(spark, event(), edge_case, edge_case, {"id": 1})
    assert_same_rows(
        decode_events(encode_events(events_df)).select(*EVENT_FIELDS),
        events_df.select(*EVENT_FIELDS),
    )


def test_payload_has_exactly_the_event_fields_with_explicit_nulls(spark):
    assert json.loads(
        collect_single_row(encode_events(make_raw_df(spark, {"id": 1})))["payload"]
    ) == dict.fromkeys(EVENT_FIELDS)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    # Synthetic payload with intentionally invalid fields.
    payload = """{"event_ts": "2024-01-01", "Team": "a", "user_id": 7, "model": "m", "input_tokens": 3000000000,
                  "output_tokens": 1.5, "cost_usd": "NaN", "latency_ms": 1e999, "route": {"feature": "nested"}}"""
    decoded = collect_single_row(
        events_from_messages(make_messages_df(spark, message(payload))).select(
            *EVENT_FIELDS
        )
    )
    assert decoded == dict.fromkeys(EVENT_FIELDS) | {"user_id": "7", "model": "m"}


def test_malformed_message_yields_row_with_null_fields(spark):
    # Synthetic, intentionally corrupt payloads.
    payloads = [
        None,
        b"",
        b"ping",
        b'{"team": "a"',
        b'[{"team": "a"}]',
        b'{"team": "\xff"}',
        b"\x1f\x8b\x08",
    ]
    events_df = events_from_messages(make_messages_df(spark, *map(message, payloads)))
    assert collect_sorted_tuples(events_df, "event_at", *EVENT_FIELDS) == [
        (None,) * 12
    ] * len(payloads)


def test_out_of_range_timestamp_decodes_to_null(spark):
    events_df = events_from_messages(
        make_messages_df(
            spark, message(event(1.999)), message(event(event_ts=2**63 - 1))
        )
    )
    assert collect_sorted_tuples(events_df, "event_at") == [(None,), (naive_ts(1),)]


def test_id_is_unique_per_partition_and_offset(spark):
    positions = [
        (0, 0),
        (0, 1),
        (1, 0),
        (0, 2**48),
        (32_767, 2**48 - 1),
        (32_768, 0),
        (-1, 0),
        (0, 2**63 - 1),
    ]
    messages_df = make_messages_df(
        spark, *(message(None, offset, partition) for partition, offset in positions)
    )
    assert len(
        set(collect_sorted_tuples(events_from_messages(messages_df), "id"))
    ) == len(positions)


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_fields(spark):
    payloads = [
        '{"team": 1, "team": "a", "a.b": {"x": 1, "x": 2}}',
        '{"team": null, "": [1]}',
        "[]",
    ]
    drift_df = payload_schema_drift(make_messages_df(spark, *map(message, payloads)))
    assert collect_sorted_tuples(
        drift_df.filter("json_type <> 'missing'"), "field_name", "json_type", "messages"
    ) == [
        ("", "array", 1),
        ("a.b", "object", 1),
        ("team", "null", 1),
        ("team", "string", 1),
    ]
    assert (
        collect_sorted_tuples(drift_df.filter("json_type = 'missing'"), "messages")
        == [(2,)] * 10
    )


def test_detects_offset_gaps_within_and_across_blocks(spark):
    offsets = [65_530, 65_531, 65_534, 65_535, 65_536, 65_538, 400_000]
    messages_df = make_messages_df(
        spark,
        *(message(None, offset) for offset in offsets),
        message(None, 65_532, partition=1),
    )
    gaps = collect_sorted_tuples(
        lost_offsets(messages_df), "topic_partition", "first_missing", "last_missing"
    )
    assert gaps == [(0, 65_532, 65_533), (0, 65_537, 65_537), (0, 65_539, 399_999)]


def test_string_fields_reject_arrays_objects_and_booleans_but_accept_json_like_strings(
    spark,
):
    teams = [
        '["a"]',
        '{"x":1}',
        "true",
        '{"a":{"x":1,"x":2}}',
        '"true"',
        '"[a]"',
        '"{\\"x\\":1}"',
        "1.5",
    ]
    messages_df = make_messages_df(
        spark,
        *(message(f'{{"team":{team},"model":"m"}}', i) for i, team in enumerate(teams)),
    )
    decoded = collect_sorted_tuples(
        decode_events(messages_df), "topic_offset", "team", "model"
    )
    assert [row[1:] for row in decoded] == [
        (team, "m") for team in [*[None] * 4, "true", "[a]", '{"x":1}', "1.5"]
    ]


def test_duplicate_keys_do_not_null_out_string_values(spark):
    messages_df = make_messages_df(
        spark,
        *(
            message(payload, i)
            for i, payload in enumerate(TEAMS_BY_DUPLICATE_KEY_PAYLOAD)
        ),
    )
    assert collect_sorted_tuples(
        decode_events(messages_df), "topic_offset", "team"
    ) == list(enumerate(TEAMS_BY_DUPLICATE_KEY_PAYLOAD.values()))


def test_rejects_trailing_text_that_mimics_the_json_wrapper(spark):
    messages_df = make_messages_df(
        spark, *(message('{"team":"a"}' + suffix) for suffix in JSON_INJECTION_SUFFIXES)
    )
    assert collect_sorted_tuples(decode_events(messages_df), "is_object", "team") == [
        (False, None)
    ] * len(JSON_INJECTION_SUFFIXES)
    assert payload_schema_drift(messages_df).count() == 0
