"""The end-to-end scheduled job. It is scheduler-agnostic, and retries do not write duplicate rows."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.plans.refresh import Refresh, refresh_with_quality_gate
from usage_ledger.sources.topics import Start, Topic
from usage_ledger.sources.warehouse import Warehouse
from usage_ledger.streaming.ingest import (
    WindowConfig,
    start_metering,
    start_topic_ingest,
)
from usage_ledger.streaming.runner import DRAIN_TIMEOUT_S, StreamRun, drain_stream


def drain_topic(
    spark: SparkSession,
    topic: Topic,
    warehouse: Warehouse,
    start: Start = "earliest",
    window_config: WindowConfig = WindowConfig(),
    timeout_s: float | None = DRAIN_TIMEOUT_S,
) -> None:
    """Ingest the topic's backlog into the event and window tables, then stop.

    The timeout applies only to the event query, which commits after each micro-batch. The window query
    processes the backlog as a single batch and runs to completion.
    """
    run = StreamRun.until_drained(warehouse.checkpoints)
    tables = (warehouse.events, warehouse.minute_windows)
    event_query, window_query = start_topic_ingest(
        spark, topic, *tables, run, start, window_config
    )
    drain_stream(event_query, timeout_s=timeout_s, untimed=[window_query])


def hourly_run(
    spark: SparkSession,
    topic: Topic,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    start: Start = "earliest",
    timeout_s: float | None = DRAIN_TIMEOUT_S,
) -> Refresh:
    """Drain the topic, then run a full refresh from the event table.

    The result's outputs also include the two ingested tables. They are not rolled back when quality
    checks fail, so the next run resumes where ingestion stopped.
    """
    drain_topic(spark, topic, warehouse, start, timeout_s=timeout_s)
    ingested = {
        "event_table": warehouse.events.read(spark),
        "window_table": warehouse.minute_windows.read(spark),
    }
    result = refresh_with_quality_gate(ingested["event_table"], warehouse, as_of)
    return replace(result, outputs={**ingested, **result.outputs})


def run_end_to_end(
    calls_df: DataFrame,
    rates_df: DataFrame,
    topic: Topic,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    timeout_s: float | None = DRAIN_TIMEOUT_S,
) -> Refresh:
    """Meter the calls added to the stream since the last run, publish the events, and run the hourly job."""
    metering_query = start_metering(
        calls_df, rates_df, topic, StreamRun.until_drained(warehouse.checkpoints)
    )
    drain_stream(metering_query, timeout_s=timeout_s)
    return hourly_run(
        calls_df.sparkSession, topic, warehouse, as_of, timeout_s=timeout_s
    )
