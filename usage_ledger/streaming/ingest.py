"""Publish metered calls to the topic, and ingest the topic into the event and window tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from usage_ledger.operators.codec import encode_events, events_from_messages
from usage_ledger.operators.metering import meter_calls
from usage_ledger.operators.pricing import DEFAULT_MODEL, FALLBACK_PRICES, Prices
from usage_ledger.operators.windows import (
    ALLOWED_LATENESS,
    HIGH_COST_USD,
    WINDOW_SIZE,
    with_event_watermark,
    minute_cost_windows,
)
from usage_ledger.sources.tables import Table
from usage_ledger.sources.topics import Start, Topic
from usage_ledger.streaming.runner import (
    StreamRun,
    observe_row_count,
    with_append_mode,
    start_stream,
)


@dataclass(frozen=True)
class WindowConfig:
    """Window size, watermark delay and high-cost threshold for the streaming cost windows."""

    size: str = WINDOW_SIZE
    allowed_lateness: str = ALLOWED_LATENESS
    threshold_usd: float = HIGH_COST_USD


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish each event in a batch DataFrame as an unkeyed JSON message."""
    topic.publish(encode_events(events))


def start_metering(
    calls: DataFrame,
    rates: DataFrame,
    topic: Topic,
    run: StreamRun,
    default_model: str = DEFAULT_MODEL,
    fallback_prices: Prices = FALLBACK_PRICES,
) -> StreamingQuery:
    """Meter a stream of logged calls and publish each event."""
    messages = encode_events(meter_calls(calls, rates, default_model, fallback_prices))
    return start_stream(
        calls.sparkSession,
        topic.stream_writer(observe_row_count(messages)),
        run,
        "metering",
    )


def read_event_stream(
    spark: SparkSession,
    topic: Topic,
    run: StreamRun,
    starting_offsets: Start = "latest",
) -> DataFrame:
    """Read the topic as a stream of events.

    ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint.
    """
    return events_from_messages(
        topic.read_stream(spark, starting_offsets, run.checkpoint_root)
    )


def start_topic_ingest(
    spark: SparkSession,
    topic: Topic,
    event_table: Table,
    window_table: Table,
    run: StreamRun,
    starting_offsets: Start = "latest",
    window_config: WindowConfig = WindowConfig(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run ``start_ingest`` on a topic, writing the event table in rate-limited micro-batches."""
    events, rate_limited_events = (
        read_event_stream(spark, source, run, starting_offsets)
        for source in (topic, topic.in_batches(spark))
    )
    return start_ingest(
        events, event_table, window_table, run, window_config, rate_limited_events
    )


def sink_raw_events(events: DataFrame, target: Table, run: StreamRun) -> StreamingQuery:
    """Append every event, including late, duplicate and empty ones."""
    return start_stream(
        events.sparkSession,
        target.stream_writer(observe_row_count(events)),
        run,
        "events",
    )


def sink_minute_windows(
    events: DataFrame,
    target: Table,
    run: StreamRun,
    window_config: WindowConfig = WindowConfig(),
) -> StreamingQuery:
    """Append each window once the watermark finalizes it. Events that arrive after that are dropped."""
    watermarked = with_event_watermark(events, window_config.allowed_lateness)
    windows = minute_cost_windows(
        watermarked, window_config.size, window_config.threshold_usd
    )
    writer = with_append_mode(target.stream_writer(observe_row_count(windows)))
    return start_stream(events.sparkSession, writer, run, "windows")


def start_ingest(
    events: DataFrame,
    event_table: Table,
    window_table: Table,
    run: StreamRun,
    window_config: WindowConfig = WindowConfig(),
    rate_limited_events: DataFrame | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Write one stream to the event and window tables. The queries checkpoint separately, so neither blocks the other.

    The event table can read the same events from ``rate_limited_events`` instead. The window query must not be
    rate-limited: the watermark would advance between micro-batches and mark events from the same backlog as late.
    """
    events_query = sink_raw_events(
        events if rate_limited_events is None else rate_limited_events, event_table, run
    )
    try:
        return events_query, sink_minute_windows(
            events, window_table, run, window_config
        )
    except Exception:
        events_query.stop()
        raise
