"""Streaming spend aggregations over stored events: hourly totals, burn rate and user sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usage_ledger.functions.names import is_known
from usage_ledger.functions.numeric import sum_ms, sum_usd, total_tokens
from usage_ledger.functions.times import fixed_interval
from usage_ledger.operators.marts import HOURLY_KEYS
from usage_ledger.operators.staging import stage_events
from usage_ledger.operators.windows import (
    ALLOWED_LATENESS,
    flatten_windows,
    with_event_watermark,
)
from usage_ledger.session import cached
from usage_ledger.sources.tables import Table
from usage_ledger.sources.versioned import VersionedTable, collect_distinct_days
from usage_ledger.streaming.runner import (
    StreamRun,
    observe_row_count,
    with_append_mode,
    start_stream,
)

BURN_WINDOW = timedelta(minutes=15)
BURN_SLIDE = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=30)


def _to_interval_string(duration: timedelta) -> str:
    return f"{int(duration.total_seconds())} seconds"


def upsert_hourly_cost(
    staged_events: DataFrame, batch_id: int, table: VersionedTable
) -> None:
    """Upsert a micro-batch into a table keyed by hour, team and model, rewriting only the affected days.

    The table records the last committed batch id, so reprocessing a batch is idempotent.
    """
    spark = staged_events.sparkSession
    current_version = table.current(spark)
    if current_version.batch_id is not None and batch_id <= current_version.batch_id:
        return
    batch_totals = staged_events.groupBy(*HOURLY_KEYS).agg(
        F.count("*").alias("call_count"),
        sum_usd().alias("hourly_cost_usd"),
        sum_ms().alias("total_latency_ms"),
    )
    if not current_version.folders:
        table.replace_days(_aggregate_hourly_totals(batch_totals), batch_id)
        return
    with cached(batch_totals):
        existing_totals = table.read(
            spark, collect_distinct_days(batch_totals, "event_hour")
        ).select(*batch_totals.columns)
        table.replace_days(
            _aggregate_hourly_totals(batch_totals.unionByName(existing_totals)),
            batch_id,
        )


def _aggregate_hourly_totals(partial_totals: DataFrame) -> DataFrame:
    call_count = F.sum("call_count")
    total_latency = sum_ms("total_latency_ms")
    return partial_totals.groupBy(*HOURLY_KEYS).agg(
        call_count.alias("call_count"),
        sum_usd("hourly_cost_usd").alias("hourly_cost_usd"),
        (total_latency / call_count).alias("avg_latency_ms"),
        total_latency.alias("total_latency_ms"),
    )


def start_hourly_upsert(
    events: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts hourly cost. The table is the only state, so late events are never dropped."""
    writer = stage_events(events).writeStream.foreachBatch(
        lambda batch, batch_id: upsert_hourly_cost(batch, batch_id, table)
    )
    return start_stream(events.sparkSession, writer, run, "hourly_upsert")


def compute_sliding_spend(
    staged_events: DataFrame,
    size: timedelta = BURN_WINDOW,
    slide: timedelta = BURN_SLIDE,
) -> DataFrame:
    """Compute each team's spend and hourly burn rate over sliding windows."""
    return (
        staged_events.groupBy(
            F.window("event_at", _to_interval_string(size), _to_interval_string(slide)),
            "team",
        )
        .agg(
            F.count("*").alias("call_count"),
            sum_usd().alias("cost_usd"),
            F.sum(total_tokens()).alias("total_tokens"),
        )
        .transform(flatten_windows)
        .withColumn("usd_per_hour", F.col("cost_usd") * (timedelta(hours=1) / size))
    )


def start_sliding_spend(
    events: DataFrame,
    target: Table,
    run: StreamRun,
    size: timedelta = BURN_WINDOW,
    slide: timedelta = BURN_SLIDE,
    allowed_lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends each team's burn rate as the watermark finalizes each window."""
    windows = compute_sliding_spend(
        with_event_watermark(stage_events(events), allowed_lateness), size, slide
    )
    writer = with_append_mode(target.stream_writer(observe_row_count(windows)))
    return start_stream(events.sparkSession, writer, run, "sliding_spend")


def sessionize_events(
    staged_events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's calls, across teams, into sessions where consecutive calls are at most ``gap`` apart."""
    return (
        staged_events.groupBy(
            "user_id", F.session_window("event_at", _to_interval_string(gap))
        )
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.sum(total_tokens()).alias("total_tokens"),
        )
        .select(
            "user_id",
            F.col("session_window.start").alias("session_start"),
            (F.col("session_window.end") - fixed_interval(gap)).alias("last_event_at"),
            "calls",
            "cost_usd",
            "total_tokens",
        )
    )


def start_user_sessions(
    events: DataFrame,
    target: Table,
    run: StreamRun,
    gap: timedelta = SESSION_GAP,
    allowed_lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends each known user's sessions as the watermark closes them."""
    known_user_events = stage_events(events).filter(is_known("user_id"))
    sessions = sessionize_events(
        with_event_watermark(known_user_events, allowed_lateness), gap
    )
    writer = with_append_mode(target.stream_writer(observe_row_count(sessions)))
    return start_stream(events.sparkSession, writer, run, "user_sessions")
