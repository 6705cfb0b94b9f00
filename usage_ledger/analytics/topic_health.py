"""Topic health checks: invalid messages, schema drift, offset gaps and late events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.json_values import json_type, variant_kind, with_json_object
from usage_ledger.functions.numeric import sum_usd, sum_usd_if, zero_if_null
from usage_ledger.functions.times import MINUTE, day_start, period_index
from usage_ledger.operators.codec import decode_events, payload_text
from usage_ledger.operators.ordered import running_max, with_running_aggregates
from usage_ledger.operators.staging import event_time
from usage_ledger.schemas import EVENT_FIELDS
from usage_ledger.session import default_settings, materialize

# Fields required for billing, mapped to their rejection reasons. The first missing field is reported.
REQUIRED_FIELDS = {
    "event_ts": "no_time",
    "team": "no_team",
    "cost_usd": "no_cost",
    "model": "no_model",
}

_BLOCK_BITS = 16


def rejection_reason() -> Column:
    """Return the rejection reason for a decoded message, or null if it is valid. Requires ``payload_bytes``."""
    return F.coalesce(
        F.when(F.col("payload_bytes") == 0, "empty"),
        F.when(~F.col("is_object"), "not_object"),
        *(
            F.when(F.col(field).isNull(), reason)
            for field, reason in REQUIRED_FIELDS.items()
        ),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``payload_bytes`` and a rejection ``reason``, which is null for valid messages."""
    with_payload_size = messages.withColumn(
        "payload_bytes", zero_if_null(F.octet_length("payload"))
    )
    return decode_events(with_payload_size).withColumn("reason", rejection_reason())


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field and JSON type, with first and last seen times.

    Expected fields that are absent get the type ``missing``. There are few distinct payload schemas,
    so messages are aggregated by schema before the fields are exploded.
    """
    parsed = with_json_object(
        messages, "fields", payload_text(), "map<string, variant>"
    )
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Spark would otherwise reject the whole payload if a nested object has a duplicate key.
    with default_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        schema_counts = materialize(
            parsed.filter(F.col("fields").isNotNull())
            .select(
                F.map_keys("fields").alias("names"),
                F.transform(F.map_values("fields"), variant_kind).alias("kinds"),
                F.col("appended_at").alias("first_seen"),
                F.col("appended_at").alias("last_seen"),
            )
            .groupBy("names", "kinds")
            .agg(F.count("*").alias("messages"), *time_range_aggs)
        )
    missing_fields = F.array_except(F.lit(list(EVENT_FIELDS)), "names")
    names = F.concat("names", missing_fields)
    types = F.concat(
        F.transform("kinds", json_type),
        F.array_repeat(F.lit("missing"), F.size(missing_fields)),
    )
    has_duplicate_keys = F.size(F.array_distinct("names")) < F.size("names")

    def is_last_occurrence(field: Column, position: Column) -> Column:
        """Return whether this is the last occurrence of the key in its object."""
        later_names = F.slice("names", position + 2, F.size("names"))
        return ~(F.col("has_repeats") & F.array_contains(later_names, field["names"]))

    return (
        schema_counts.withColumns(
            {"names": names, "types": types, "has_repeats": has_duplicate_keys}
        )
        .withColumn(
            "field",
            F.explode(F.filter(F.arrays_zip("names", "types"), is_last_occurrence)),
        )
        .groupBy(
            F.col("field.names").alias("field_name"),
            F.col("field.types").alias("json_type"),
        )
        .agg(
            F.col("field_name").isin(*EVENT_FIELDS).alias("in_schema"),
            F.sum("messages").alias("messages"),
            *time_range_aggs,
        )
    )


def lost_offsets(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each topic partition.

    Adjacent messages are compared within blocks of 65,536 offsets to spread a hot partition over many
    tasks. Only the first and last message of each block are then compared across blocks.
    """
    offset = F.col("topic_offset")
    message = F.struct("topic_offset", "appended_at")
    block = F.shiftright(offset, _BLOCK_BITS)
    block_window = Window.partitionBy("topic_partition", block).orderBy(offset)
    follows_gap = offset - 1 > F.col("before.topic_offset")
    candidates = (
        messages.select("topic_partition", "topic_offset", "appended_at")
        .withColumns(
            {
                "before": F.lag(message).over(block_window),
                "is_last": F.lead(offset).over(block_window).isNull(),
            }
        )
        .withColumn("at_edge", F.col("before").isNull() | F.col("is_last"))
        .filter(F.col("at_edge") | follows_gap)
    )
    # A topic partition's block boundary rows share one window partition; interior rows stay partitioned by block.
    boundary_window = Window.partitionBy(
        "topic_partition", F.when(~F.col("at_edge"), block)
    ).orderBy(offset)
    return (
        candidates.withColumn(
            "before", F.coalesce("before", F.lag(message).over(boundary_window))
        )
        .filter(follows_gap)
        .select(
            "topic_partition",
            (F.col("before.topic_offset") + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - 1 - F.col("before.topic_offset")).alias("missing_messages"),
            F.col("before.appended_at").alias("appended_before"),
            F.col("appended_at").alias("appended_after"),
        )
    )


def watermark_delay_loss(
    messages: DataFrame,
    delays_minutes: Sequence[int] = (0, 2, 10, 60, 1_440),
    batch_s: int = 30,
) -> DataFrame:
    """Compute the events and spend that one-minute windows would drop under each watermark delay.

    Messages are assigned to micro-batches by append time. An event is late if the maximum event time
    of earlier batches is at least the delay past the end of the event's window.
    """
    timed_df = event_time(decode_events(messages)).filter(F.col("event_at").isNotNull())
    batch = period_index("appended_at", batch_s)
    minute = period_index("event_at", MINUTE)
    batch_minute_totals = timed_df.groupBy(
        batch.alias("batch"), minute.alias("minute")
    ).agg(F.count("*").alias("events"), sum_usd().alias("cost_usd"))
    # Delays are whole minutes, so minute granularity is enough. In (batch, minute) order, rows of the same
    # batch never push the running maximum past the current row, so only earlier batches can make it late.
    with_max_minute = with_running_aggregates(
        batch_minute_totals, {"clock": running_max("minute")}, ["batch", "minute"]
    )
    timed_events = zero_if_null(F.sum("events"))
    delay_metrics = []
    for delay in delays_minutes:
        is_late = F.col("minute") + 1 <= F.col("clock") - delay
        late_events = zero_if_null(F.sum(F.when(is_late, F.col("events"))))
        delay_metrics.append(
            F.struct(
                F.lit(delay).alias("delay_minutes"),
                timed_events.alias("timed_events"),
                late_events.alias("late_events"),
                sum_usd_if(is_late).alias("late_cost_usd"),
                F.try_divide(late_events, timed_events).alias("late_share"),
            )
        )
    return with_max_minute.agg(F.array(*delay_metrics).alias("lines")).select(
        F.inline("lines")
    )


def window_coverage(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Reconcile the event and window tables per day. Differences are late events or windows that are still open."""
    stored = events.select(day_start("event_at").alias("event_date"), "id", "cost_usd")
    windowed = windows.withColumn("event_date", day_start("window_start"))
    return (
        stored.unionByName(windowed, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count("id").alias("stored_events"),
            zero_if_null(sum_usd()).alias("stored_cost_usd"),
            F.count("call_count").alias("window_rows"),
            zero_if_null(F.sum("call_count")).alias("windowed_events"),
            zero_if_null(sum_usd("total_cost_usd")).alias("windowed_cost_usd"),
            F.count("anomaly_flag").alias("high_cost_windows"),
        )
    )


def partition_coverage(events: DataFrame, backlog: DataFrame) -> DataFrame:
    """Compare skipped backlog messages with those stored in the event table, per topic partition."""
    skipped = backlog.select("topic_partition", F.lit(True).alias("skipped"))
    return (
        events.unionByName(skipped, allowMissingColumns=True)
        .groupBy("topic_partition")
        .agg(
            F.count("skipped").alias("skipped_messages"),
            F.count("topic_offset").alias("stored_messages"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            zero_if_null(sum_usd()).alias("stored_cost_usd"),
        )
    )
