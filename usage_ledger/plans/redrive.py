"""Repair recoverable dead letters and redrive each into the event table exactly once."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.analytics.topic_health import rejection_reason
from usage_ledger.functions.columns import with_column_no_pushdown
from usage_ledger.functions.json_values import with_json_object
from usage_ledger.operators.codec import decode_events, payload_text, to_event_rows
from usage_ledger.operators.pricing import Rates, price_calls
from usage_ledger.schemas import EVENT_FIELDS, POSITION
from usage_ledger.session import materialize
from usage_ledger.sources.versioned import VersionedTable

_WRAPPED_OBJECT = r"(?s)\A[ \t\r\n]*+\[([ \t\r\n]*+\{.*)\][ \t\r\n]*+\z"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def repair_dead_letters(dead_letters_df: DataFrame, rates: Rates) -> DataFrame:
    """Repair and decode dead letters, setting ``final_reason`` for those that are still invalid.

    Only these four repairs are applied; nothing else is inferred or cleaned:

    - An array containing a single object is unwrapped.
    - A missing field is read from the last key that matches its name, ignoring ASCII case.
    - An ISO timestamp like ``2025-03-01T12:00:00.250Z`` is converted to epoch milliseconds.
    - A missing cost is computed from the model and both token counts.
    """
    unwrapped_df = with_column_no_pushdown(
        dead_letters_df,
        "_text",
        F.regexp_replace(payload_text(), _WRAPPED_OBJECT, "$1"),
    )
    with_keys_df = with_column_no_pushdown(
        unwrapped_df, "_names", F.json_object_keys("_text")
    )
    renamed_df = with_column_no_pushdown(
        with_keys_df,
        "payload",
        _rename_field_aliases(F.col("_text"), F.col("_names")).cast("binary"),
    )
    decoded_df = with_json_object(
        decode_events(renamed_df), "_written", payload_text(), "struct<event_ts string>"
    )
    raw_event_ts = F.col("_written.event_ts")
    repairs = {
        "event_ts": F.coalesce(
            F.when(
                raw_event_ts.rlike(_ISO_TIMESTAMP_PATTERN),
                F.unix_millis(raw_event_ts.try_cast("timestamp")),
            ),
            "event_ts",
        ),
        "cost_usd": F.coalesce(
            "cost_usd", F.when(F.col("model").isNotNull(), F.col("_priced"))
        ),
    }
    repaired_df = price_calls(decoded_df, rates, cost="_priced").withColumns(repairs)
    reason_cols = F.col("reason").alias("first_reason"), rejection_reason().alias(
        "final_reason"
    )
    return repaired_df.select(*POSITION.names, *reason_cols, *EVENT_FIELDS)


def _rename_field_aliases(json_text: Column, json_keys: Column) -> Column:
    """Rename each missing field's case-variant key to the canonical name, leaving JSON values unchanged."""

    def ascii_lower(key: Column) -> Column:
        return F.translate(key, string.ascii_uppercase, string.ascii_lowercase)

    def rename_alias(acc: Column, field: Column) -> Column:
        alias = F.try_element_at(
            F.filter(json_keys, lambda key: ascii_lower(key) == field), F.lit(-1)
        )
        # Any character in a JSON key may be written as a Unicode escape.
        char_patterns = F.transform(
            F.split(alias, ""),
            lambda c: F.format_string(r"(?:%s|\\u00(?i:%s))", c, F.hex(c)),
        )
        pattern = F.format_string(r'"%s"(?=\s*:)', F.array_join(char_patterns, ""))
        return F.regexp_replace(acc, pattern, F.format_string('"%s"', field))

    missing_fields = F.array_except(F.lit(list(EVENT_FIELDS)), json_keys)
    return F.aggregate(
        F.array_intersect(missing_fields, F.transform(json_keys, ascii_lower)),
        json_text,
        rename_alias,
    )


def redrive(
    spark: SparkSession,
    dead_letters: VersionedTable,
    accepted: VersionedTable,
    outcomes: VersionedTable,
    rates: Rates,
) -> DataFrame:
    """Move recoverable dead letters into ``accepted`` and return the outcome of every dead letter so far.

    Writes to the event table are append-only, and the new version records its source dead-letter folders.
    If a run fails before deleting the recovered dead letters, a retry completes it without adding duplicates.
    """
    dead_letters_df = dead_letters.read(spark)
    source_folders = list(dead_letters.current(spark).folders.values())
    repaired_df = materialize(repair_dead_letters(dead_letters_df, rates))
    recovered_df = repaired_df.filter("final_reason IS NULL")
    join_keys = POSITION.names
    report = repaired_df.select(
        *join_keys,
        "first_reason",
        "final_reason",
        "event_ts",
        "team",
        "model",
        "cost_usd"
    )
    if outcomes.exists(spark):
        report = report.unionByName(
            outcomes.read(spark).join(repaired_df, join_keys, "left_anti")
        )
    report = outcomes.replace(report)
    if not recovered_df.isEmpty():
        if accepted.current(spark).absorbed != source_folders:
            accepted.append(to_event_rows(recovered_df), absorbed=source_folders)
        dead_letters.replace(dead_letters_df.join(recovered_df, join_keys, "left_anti"))
    return report
