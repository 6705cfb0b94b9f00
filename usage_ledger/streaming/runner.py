"""Start, monitor and drain streaming queries."""

import logging
import time
import zlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from usage_ledger.session import default_settings, is_single_node
from usage_ledger.sources.files import Folder

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = "30 seconds"

# Leaves ten minutes of the hour for the refresh that follows a scheduled drain.
DRAIN_TIMEOUT_S = 50 * 60

_OVERDUE_POLL_S = 0.05
_ROWS_METRIC = "batch_rows"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming job.

    With ``interval=None`` the job processes the data available at startup and then stops (``availableNow``).
    State is stored in RocksDB, so its size is limited by disk space.
    """

    checkpoint_root: str
    interval: str | None = TRIGGER_INTERVAL

    @classmethod
    def until_drained(cls, checkpoint_root: str) -> "StreamRun":
        return cls(checkpoint_root, interval=None)


def with_micro_batch_trigger(
    writer: DataStreamWriter, interval: str | None = TRIGGER_INTERVAL
) -> DataStreamWriter:
    return (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )


def with_checkpoint(
    writer: DataStreamWriter, checkpoint_root: str, query_name: str
) -> DataStreamWriter:
    """Set a per-query checkpoint location for offsets and state, so that queries restart independently."""
    return writer.option("checkpointLocation", f"{checkpoint_root}/{query_name}")


def with_append_mode(writer: DataStreamWriter) -> DataStreamWriter:
    """Use append mode, which emits each window once and evicts its state when the watermark passes its end."""
    return writer.outputMode("append")


def _stream_settings(spark: SparkSession, run: StreamRun) -> dict[str, str]:
    settings = {
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        # Upload only the state that changed in each micro-batch.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Merge sessions within each partition before the shuffle to reduce skew from hot users.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if is_single_node(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Folder(spark, run.checkpoint_root).scheme == "file":
        # Without Hadoop's native library, the default manager spawns several processes per file rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    return settings


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, run: StreamRun, query_name: str
) -> StreamingQuery:
    """Start a query checkpointed at ``<checkpoint_root>/<query_name>``. Session settings override the defaults."""
    writer = with_micro_batch_trigger(
        with_checkpoint(writer, run.checkpoint_root, query_name), run.interval
    )
    with default_settings(spark, _stream_settings(spark, run)):
        # Active queries need unique names, and the same job may run for several warehouses at once.
        return writer.queryName(
            f"{query_name}-{zlib.crc32(run.checkpoint_root.encode()):08x}"
        ).start()


def observe_row_count(stream: DataFrame) -> DataFrame:
    """Attach a row count metric for ``batch_row_counts``, computed during the write to avoid a second pass."""
    return stream.observe(_ROWS_METRIC, F.count("*").alias("rows"))


def batch_row_counts(query: StreamingQuery) -> list[tuple[int, int]]:
    """Return the batch id and row count of each recent non-empty micro-batch."""
    batch_metrics = (
        (progress.batchId, progress.observedMetrics.get(_ROWS_METRIC))
        for progress in query.recentProgress
    )
    return [
        (batch_id, metrics["rows"])
        for batch_id, metrics in batch_metrics
        if metrics and metrics["rows"]
    ]


def monitor_streams(
    queries: Iterable[StreamingQuery],
    timeout_s: float | None = None,
    poll_s: float = 5,
    untimed: Collection[StreamingQuery] = (),
) -> bool:
    """Log batch progress until every query finishes or is stopped by the timeout. Return True if none timed out.

    The timeout never interrupts a query's first batch, so every run makes progress. Queries in ``untimed``
    are exempt from the timeout. If any query fails, the others are stopped and its exception is raised.
    """
    queries, all_finished = [*queries, *untimed], True
    deadline = float("inf") if timeout_s is None else time.monotonic() + timeout_s
    last_logged_batch_ids = dict.fromkeys((query.id for query in queries), -1)
    try:
        while True:
            remaining_s = deadline - time.monotonic()
            for query in queries:
                if (
                    remaining_s <= 0
                    and query.isActive
                    and query not in untimed
                    and _has_made_progress(query)
                ):
                    query.stop()
                    all_finished = False
            active_queries = [query for query in queries if query.isActive]
            for query in queries:
                if error := query.exception():
                    raise error
                last_logged_batch_ids[query.id] = _log_batches_after(
                    query, last_logged_batch_ids[query.id]
                )
            if not active_queries:
                return all_finished
            active_queries[0].awaitTermination(
                min(poll_s, max(remaining_s, _OVERDUE_POLL_S))
            )
    finally:
        for query in queries:
            query.stop()


def _has_made_progress(query: StreamingQuery) -> bool:
    return query.lastProgress is not None or query.status["message"].startswith(
        "Waiting"
    )


def _log_batches_after(query: StreamingQuery, last_logged_batch_id: int) -> int:
    for batch_id, row_count in batch_row_counts(query):
        if batch_id > last_logged_batch_id:
            log.info("stream %s, batch %d: %d rows", query.name, batch_id, row_count)
            last_logged_batch_id = batch_id
    return last_logged_batch_id


def drain_stream(
    *queries: StreamingQuery,
    timeout_s: float | None = None,
    untimed: Collection[StreamingQuery] = (),
) -> None:
    """Block until queries started with ``StreamRun.until_drained`` have processed all available data.

    On timeout, the queries are stopped as described in ``monitor_streams`` and ``TimeoutError`` is raised.
    Committed batches are kept, and the next run resumes from the checkpoint.
    """
    if not monitor_streams(queries, timeout_s, untimed=untimed):
        raise TimeoutError(f"the streams had not caught up after {timeout_s} seconds")
