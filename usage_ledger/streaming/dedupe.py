"""Streaming deduplication of re-sent events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usage_ledger.functions.names import has_request_id
from usage_ledger.operators.staging import drop_null_event_time
from usage_ledger.operators.windows import with_event_watermark
from usage_ledger.schemas import EVENT_FIELDS
from usage_ledger.sources.tables import SegmentedTable
from usage_ledger.streaming.runner import StreamRun, observe_row_count, start_stream

RESEND_HORIZON = "7 days"


def deduplicate_events(
    events: DataFrame, allowed_lateness: str = RESEND_HORIZON
) -> DataFrame:
    """Emit each event once, in the micro-batch where it first appears. Write the result in update mode.

    Duplicates have a request id and match on every event field. Identical events without a request id
    may be separate calls, so their ``id`` is added to the deduplication key. An event stays in state until
    it is ``allowed_lateness`` older than the latest event; events that arrive later than that are dropped.

    This uses an aggregation because ``dropDuplicates`` shuffles every duplicate to one task. With partial
    aggregation, a producer stuck re-sending one event shuffles only one row per task.
    """
    batch_time = F.current_timestamp()
    return (
        with_event_watermark(drop_null_event_time(events), allowed_lateness)
        .withColumns(
            {"own_id": F.when(~has_request_id(), F.col("id")), "seen_at": batch_time}
        )
        .groupBy("event_at", "own_id", *EVENT_FIELDS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .select(*EVENT_FIELDS)
    )


def start_dedupe(
    events: DataFrame,
    target: SegmentedTable,
    run: StreamRun,
    allowed_lateness: str = RESEND_HORIZON,
) -> StreamingQuery:
    """Start a query that appends deduplicated events, skipping those with a null event time."""
    writer = target.stream_writer(
        observe_row_count(deduplicate_events(events, allowed_lateness))
    ).outputMode("update")
    return start_stream(events.sparkSession, writer, run, "dedupe")
