"""The event topic, backed by Kafka or, for deployments and replays without a broker, by a directory.

Both implementations read rows with the ``schemas.MESSAGE`` schema and publish the ``payload`` column.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from usage_ledger.schemas import MESSAGE
from usage_ledger.sources.inputs import get_file_batch_options
from usage_ledger.sources.tables import (
    SegmentedTable,
    batch_segment_name,
    is_batch_segment,
)
from usage_ledger.sources.versioned import VersionedTable

Start = Literal["earliest", "latest"]

BATCH_MESSAGES_PER_CORE = 1_000_000

_OFFSETS_PER_SEGMENT = 1 << 28
_IDS_PER_TASK = 1 << 33


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame: ...

    def read_stream(
        self, spark: SparkSession, start: Start, checkpoint_root: str
    ) -> DataFrame: ...

    def in_batches(self, spark: SparkSession) -> "Topic":
        """Return this topic with a default micro-batch size limit, unless its options already set one."""

    def publish(self, messages: DataFrame) -> None: ...

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter: ...


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger`` splits a large backlog into
    micro-batches, and ``minPartitions`` spreads a hot partition across several tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def consumer_options(self, start: Start) -> dict[str, str]:
        """Return the Kafka source options. Offsets expired by the broker are skipped instead of failing the job."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            **self.options,
        }

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka")
            .options(**self.consumer_options("earliest"))
            .load()
        )

    def read_stream(
        self, spark: SparkSession, start: Start, checkpoint_root: str
    ) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.consumer_options(start))
            .load()
        )

    def in_batches(self, spark: SparkSession) -> "KafkaTopic":
        max_offsets = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return replace(
            self, options={"maxOffsetsPerTrigger": str(max_offsets), **self.options}
        )

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.producer_options()
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.producer_options())
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records, which spread evenly across partitions regardless of team skew."""
    return messages.select(F.col("payload").alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Supports one publisher at a time and writes each batch exactly once.

    ``options`` are passed to the file source; ``maxFilesPerTrigger`` splits a large backlog into micro-batches.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def log(self) -> SegmentedTable:
        """The table of messages with their partitions and offsets. Append recorded messages to it to replay them."""
        return SegmentedTable(self.path, MESSAGE)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.log.read(spark)

    def read_stream(
        self, spark: SparkSession, start: Start, checkpoint_root: str
    ) -> DataFrame:
        messages = self.log.read_stream(spark, **self.options)
        # The backlog's end offsets are saved on the first start only, so a restart never skips to the latest again.
        backlog = VersionedTable(f"{checkpoint_root}/backlog")
        if not backlog.exists(spark):
            if start == "earliest":
                return messages
            backlog.replace(
                self.read(spark)
                .groupBy("topic_partition")
                .agg(F.max("topic_offset").alias("skipped_to"))
            )
        return (
            messages.join(backlog.read(spark), "topic_partition", "left")
            .filter(
                F.col("skipped_to").isNull()
                | (F.col("topic_offset") > F.col("skipped_to"))
            )
            .drop("skipped_to")
        )

    def in_batches(self, spark: SparkSession) -> "FolderTopic":
        if "maxFilesPerTrigger" in self.options:
            return self
        return replace(self, options={**get_file_batch_options(spark), **self.options})

    def publish(self, messages: DataFrame) -> None:
        self._append(messages, len(self.log.segments(messages.sparkSession)))

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        self.log.create(messages.sparkSession)
        non_batch_count = sum(
            not is_batch_segment(name)
            for name in self.log.segments(messages.sparkSession)
        )
        return messages.writeStream.foreachBatch(
            lambda batch, batch_id: self._append(
                batch, non_batch_count + batch_id, batch_segment_name(batch_id)
            )
        )

    def _append(
        self, messages: DataFrame, number: int, segment: str | None = None
    ) -> None:
        """Append a segment with one topic partition per task. ``number`` gives it a non-overlapping offset range."""
        row_index = F.col("_place")
        overflow = F.raise_error(
            "too many messages for one task; repartition them before publishing"
        )
        offset = F.when(
            row_index < _OFFSETS_PER_SEGMENT, number * _OFFSETS_PER_SEGMENT + row_index
        ).otherwise(overflow)
        segment_df = messages.withColumn(
            "_place", F.monotonically_increasing_id() % _IDS_PER_TASK
        ).select(
            F.spark_partition_id().cast("long").alias("topic_partition"),
            offset.alias("topic_offset"),
            F.current_timestamp().alias("appended_at"),
            "payload",
        )
        self.log.append(segment_df, segment)
