"""Append-only tables backed by Parquet or a relational database."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from usage_ledger.functions.times import utc_date
from usage_ledger.session import materialize
from usage_ledger.sources.files import Folder
from usage_ledger.sources.inputs import stream_parquet

DAY_PARTITION = "utc_day"

# Segments mostly hold JSON that is expensive to parse. Small row groups let Spark split a file across tasks.
_SEGMENT_ROW_GROUP_BYTES = 4 * 1024 * 1024
_LOAD_ATTEMPTS = 3


class Table(Protocol):
    """Interface for tables that jobs read and append to."""

    def read(self, spark: SparkSession) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...

    def stream_writer(self, df: DataFrame) -> DataStreamWriter: ...


def scan_table(spark: SparkSession, source: Table | str) -> DataFrame:
    """Read a ``Table``, a Parquet path (any string containing a slash), or a catalog table or view."""
    if not isinstance(source, str):
        return source.read(spark)
    return spark.read.parquet(source) if "/" in source else spark.table(source)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table, optionally partitioned by the UTC date of the ``day_of`` column.

    Streaming writes are exactly-once: Spark's file sink logs the files of committed batches, and
    readers see only those. Write to a table with either a single stream or ``append``, never both.
    """

    path: str
    schema: StructType
    day_of: str | None = None

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()

    def read(
        self, spark: SparkSession, days: list[date | None] | None = None
    ) -> DataFrame:
        """Read the table. If ``days`` is given, all other partitions are pruned."""
        partition_fields = (
            [StructField(DAY_PARTITION, DateType())] if self.day_of else []
        )
        df = spark.read.schema(
            StructType(self.schema.fields + partition_fields)
        ).parquet(self.path)
        if days is not None:
            day_col = F.col(DAY_PARTITION)
            df = df.filter(
                day_col.isin(days) | (day_col.isNull() & F.lit(None in days))
            )
        return df.drop(DAY_PARTITION) if self.day_of else df

    def append(self, df: DataFrame) -> None:
        self._with_day(df).write.mode("append").parquet(
            self.path, partitionBy=self._partitions()
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        writer = (
            self._with_day(df).writeStream.format("parquet").option("path", self.path)
        )
        return writer.partitionBy(*self._partitions()) if self.day_of else writer

    def _partitions(self) -> list[str]:
        return [DAY_PARTITION] if self.day_of else []

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(DAY_PARTITION, utc_date(self.day_of)) if self.day_of else df
        )


@dataclass(frozen=True)
class SegmentedTable:
    """A Parquet table made of named segments (subdirectories), each committed atomically and only once.

    This makes a ``foreachBatch`` sink idempotent and lets a stream read the table during appends.
    Each segment is written under a hidden temporary name and then renamed, so the file system must
    support atomic directory renames, as HDFS and POSIX file systems do.
    """

    path: str
    schema: StructType

    def create(self, spark: SparkSession) -> None:
        """Create the table directory so that it can be read while still empty."""
        Folder(spark, self.path).create()

    def segments(self, spark: SparkSession) -> list[str]:
        return Folder(spark, self.path).names()

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def read_stream(self, spark: SparkSession, **options: str) -> DataFrame:
        return stream_parquet(spark, self.path, self.schema, **options)

    def append(self, df: DataFrame, segment: str | None = None) -> None:
        """Write ``df`` as a new segment, unless a segment with that name already exists."""
        folder = Folder(df.sparkSession, self.path)
        segment = segment or uuid.uuid4().hex
        if folder.exists(segment):
            # A stateful query only commits state when its batch is evaluated, so a replayed batch must still run.
            df.write.format("noop").mode("append").save()
            return
        temp_name = f"_draft-{uuid.uuid4().hex}"
        writer = df.select(*self.schema.names).write.option(
            "parquet.block.size", _SEGMENT_ROW_GROUP_BYTES
        )
        writer.parquet(f"{folder.path}/{temp_name}")
        folder.reveal(temp_name, segment)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        self.create(df.sparkSession)
        return df.writeStream.foreachBatch(
            lambda batch, batch_id: self.append(batch, batch_segment_name(batch_id))
        )


def batch_segment_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def is_batch_segment(name: str) -> bool:
    return name.startswith("batch-")


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC. ``options`` are Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent write tasks. If ``split_on`` names an integer
    column, reads are range-partitioned on it with the same parallelism.

    ``identity`` lists the columns of a unique key, starting with a timestamp column. When it is set,
    a stream that restarts after a crash does not insert duplicates.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_on: str | None = None
    identity: tuple[str, ...] = ()
    connections: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.format("jdbc").options(**self._options(fetchsize="10000"))
        if self.split_on is None:
            return reader.load()
        lower_bound, upper_bound = self._bounds(spark)
        if lower_bound is None:
            return reader.load()
        return reader.options(
            partitionColumn=self.split_on,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        ).load()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically and exactly once, creating the table if it does not exist.

        Tasks commit independently, so a task retried after its commit writes duplicates. Rows are therefore
        loaded into a staging table and copied to the target in one transaction only if the row count matches.
        """
        spark, df = df.sparkSession, materialize(df)
        self._insert(df.limit(0))
        expected_count = df.count()
        if not expected_count:
            return
        columns = ", ".join(map(self._dialect(spark).quoteIdentifier, df.columns))
        for _ in range(_LOAD_ATTEMPTS):
            staging = replace(self, name=f"{self.name}_load_{uuid.uuid4().hex[:8]}")
            staging._insert(df.limit(0))
            try:
                staging._insert(df)
                if staging._ask(spark, "COUNT(*) AS loaded")[0] == expected_count:
                    with self._transaction(spark) as execute:
                        execute(
                            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging.name}"
                        )
                    return
            finally:
                with self._transaction(spark) as execute:
                    execute(f"DROP TABLE {staging.name}")
        raise RuntimeError(
            f"tasks kept repeating rows while loading {self.name}; nothing was added"
        )

    def append_missing(self, df: DataFrame) -> None:
        """Append rows whose ``identity`` key is not in the table yet, scanning only the time range of ``df``."""
        spark = df.sparkSession
        time_col = F.col(self.identity[0])
        df = materialize(df)
        self._insert(df.limit(0))
        min_ts, max_ts = df.agg(
            F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
        ).first()
        in_range = time_col.isNull() | time_col.between(
            *(F.timestamp_micros(F.lit(ts)) for ts in (min_ts, max_ts))
        )
        unique_key = F.struct(*self.identity)
        existing_keys_df = (
            self.read(spark).filter(in_range).select(unique_key.alias("_stored"))
        )
        self.append(
            df.join(existing_keys_df, unique_key == F.col("_stored"), "left_anti")
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        needs_dedup = bool(self.identity)

        def write_batch(batch: DataFrame, _batch_id: int) -> None:
            """Write a micro-batch. Only the first one after a start can be a replay that needs deduplication."""
            nonlocal needs_dedup
            if needs_dedup:
                self.append_missing(batch)
            else:
                self.append(batch)
            needs_dedup = False

        return df.writeStream.foreachBatch(write_batch)

    def _options(self, **defaults: str) -> dict[str, str]:
        table_options = {
            "url": self.url,
            "dbtable": self.name,
            "numPartitions": str(self.connections),
        }
        return {**table_options, **defaults, **self.options}

    def _insert(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options(batchsize="10000")).mode(
            "append"
        ).save()

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable[[str], object]]:
        """Yield a function that executes SQL statements in one transaction, committed on successful exit."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(self._options())
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                scala_options
            )
        )
        connection = self._dialect(spark).createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement().executeUpdate
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def _ask(self, spark: SparkSession, aggregates: str) -> tuple:
        """Push an aggregate query down to the database so that only the result is transferred."""
        query = f"(SELECT {aggregates} FROM {self.name}) totals"
        return tuple(
            spark.read.format("jdbc")
            .options(**{**self._options(), "dbtable": query})
            .load()
            .first()
        )

    def _bounds(self, spark: SparkSession) -> tuple[int | None, int | None]:
        column = self._dialect(spark).quoteIdentifier(self.split_on)
        return self._ask(spark, f"MIN({column}) AS low_end, MAX({column}) AS high_end")
