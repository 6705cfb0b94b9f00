"""Replay a historical table in arrival order to backfill a job or test its restarts."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.times import epoch_millis, instant
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.sources.tables import SegmentedTable


def split_by_time(
    df: DataFrame, time_column: str, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split rows into consecutive time ranges at ``boundaries``. Rows with a null time go in the last chunk.

    Each boundary is the inclusive start of the next chunk. ``time_column`` holds timestamps or epoch milliseconds.
    """
    to_bound = instant if dict(df.dtypes)[time_column] == "timestamp" else epoch_millis
    row_time = F.col(time_column)
    chunks, remaining = [], df
    for bound in map(to_bound, boundaries):
        chunks.append(remaining.filter(row_time < bound))
        remaining = df.filter(row_time.isNull() | (row_time >= bound))
    return [*chunks, remaining]


def split_backlog(messages: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split messages into the topic's backlog at ``cutoff`` and the remainder.

    Each partition's backlog ends at the highest offset appended before ``cutoff``.
    """
    end_offsets = (
        messages.filter(F.col("appended_at") < instant(cutoff))
        .groupBy("topic_partition")
        .agg(F.max("topic_offset").alias("end_offset"))
    )
    joined = messages.join(prepare_lookup(end_offsets), "topic_partition", "left")
    in_backlog = F.coalesce(F.col("topic_offset") <= F.col("end_offset"), F.lit(False))
    return joined.filter(in_backlog).drop("end_offset"), joined.filter(
        ~in_backlog
    ).drop("end_offset")


def replay_chunks(
    chunks: Sequence[DataFrame], landing_table: SegmentedTable
) -> Iterator[int]:
    """Append chunks one at a time to the landing table that a job streams from.

    Yields the number of chunks delivered so far after each one. Chunks written by an earlier replay aren't rewritten.
    """
    for chunk_number, chunk in enumerate(chunks, start=1):
        landing_table.append(chunk, f"part-{chunk_number:04d}")
        yield chunk_number
