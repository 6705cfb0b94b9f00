"""Serialisation and deserialisation of events as JSON messages."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.json_values import with_json_object
from usage_ledger.operators.staging import event_time
from usage_ledger.schemas import DIMENSIONS, EVENT, EVENT_FIELDS, INGESTED_EVENT

_OFFSET_BITS = 48


def encode_events(events: DataFrame) -> DataFrame:
    """Serialise each event to a UTF-8 JSON ``payload``, including null fields."""
    json_payload = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.select(json_payload.cast("binary").alias("payload"))


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding the event fields and ``is_object``. Malformed payloads never raise or drop rows.

    Missing or mistyped fields are null, except that a number in a string field is coerced to a
    string. If the payload isn't a JSON object, all fields are null.
    """
    parsed = with_json_object(
        messages,
        "_event",
        payload_text(),
        EVENT.simpleString(),
        (*DIMENSIONS, "request_id"),
    )
    fields = {name: F.col(f"_event.{name}") for name in EVENT_FIELDS}
    for name in ("cost_usd", "latency_ms"):
        # A number like 1e999 is valid JSON but parses as infinity, which would corrupt downstream sums.
        fields[name] = F.when(F.abs(fields[name]) <= sys.float_info.max, fields[name])
    return parsed.withColumns(
        {**fields, "is_object": F.col("_event").isNotNull()}
    ).drop("_event")


def message_id() -> Column:
    """Derive a deterministic id from the message's partition and offset, so it is stable across replays.

    The partition takes the upper 15 bits and the offset the lower 48. Out-of-range values fall back
    to a negative hash, which cannot collide with a bit-packed id.
    """
    partition = F.col("topic_partition")
    offset = F.col("topic_offset")
    in_range = partition.between(0, (1 << (63 - _OFFSET_BITS)) - 1) & offset.between(
        0, (1 << _OFFSET_BITS) - 1
    )
    fallback_id = F.xxhash64(partition, offset).bitwiseOR(F.lit(-(1 << 63)))
    return F.when(in_range, F.shiftleft(partition, _OFFSET_BITS) + offset).otherwise(
        fallback_id
    )


def to_event_rows(decoded: DataFrame) -> DataFrame:
    """Map decoded messages to the event table schema: partition, offset, id, whole-second time and event fields."""
    return (
        event_time(decoded).withColumn("id", message_id()).select(*INGESTED_EVENT.names)
    )


def events_from_messages(messages: DataFrame) -> DataFrame:
    """Convert each message to one event table row. Supports both batch and streaming DataFrames."""
    return to_event_rows(decode_events(messages))
