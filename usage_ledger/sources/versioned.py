"""Versioned Parquet tables that can be overwritten in full or by day partition without deleting files."""

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from usage_ledger.functions.times import date_from_epoch_millis, utc_date
from usage_ledger.sources.files import Folder
from usage_ledger.sources.tables import DAY_PARTITION

_UNPARTITIONED_KEY = "all"
_NULL_DAY_KEY = "none"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot: its schema, each partition's directory, and the last merged input.

    That input is either a streaming ``batch_id`` or the directories of another table, listed in ``absorbed``.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batch_id: int | None = None
    absorbed: list[str] = field(default_factory=list)

    @property
    def days(self) -> dict[date | None, str]:
        """The directory of each day partition. Only valid for tables partitioned by day."""
        return {
            None if key == _NULL_DAY_KEY else date.fromisoformat(key): folder
            for key, folder in self.folders.items()
        }


@dataclass(frozen=True)
class VersionedTable:
    """A table that a job overwrites, such as a mart.

    Each write goes to a new directory under ``data/`` and is committed by a small manifest under
    ``versions/``. Readers therefore never see a partial refresh, a failed job leaves the last good
    version in place, and a job can read the table it is overwriting. Only one writer at a time is
    supported. Old files remain until they are cleaned up externally; ``superseded`` lists them.

    ``day_of`` names a timestamp, date or epoch-millisecond column whose UTC date partitions the table.
    """

    path: str
    day_of: str | None = None

    def current(self, spark: SparkSession) -> TableVersion:
        """Return the latest version. Version numbers are contiguous, so exponential search avoids listing them."""
        folder = Folder(spark, f"{self.path}/versions")
        number = 0
        step = 1
        while folder.exists(_version_file(number + step)):
            number, step = number + step, step * 2
        while step := step // 2:
            number += step * folder.exists(_version_file(number + step))
        return (
            TableVersion(**json.loads(folder.read_text(_version_file(number))))
            if number
            else TableVersion()
        )

    def exists(self, spark: SparkSession) -> bool:
        return self.current(spark).schema is not None

    def read(
        self, spark: SparkSession, days: Iterable[date | None] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``days``. Later writes don't affect the result."""
        return self._read(spark, self.current(spark), days)

    def _read(
        self,
        spark: SparkSession,
        version: TableVersion,
        days: Iterable[date | None] | None = None,
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table is published at {self.path}")
        schema = StructType.fromJson(version.schema)
        selected_keys = (
            version.folders if days is None else {_day_key(day) for day in days}
        )
        paths = [
            f"{self.path}/{folder}"
            for key, folder in version.folders.items()
            if key in selected_keys
        ]
        if not paths:
            return spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the new snapshot."""
        spark = df.sparkSession
        previous = self.current(spark)
        self._commit(
            spark,
            TableVersion(previous.number + 1, df.schema.jsonValue(), self._write(df)),
        )
        return self.read(spark)

    def replace_days(
        self, df: DataFrame, batch_id: int | None = None, absorbed: Iterable[str] = ()
    ) -> None:
        """Overwrite the day partitions present in ``df``, leaving all other partitions untouched."""
        if self.day_of is None:
            raise ValueError(f"the table at {self.path} is not stored by day")
        spark = df.sparkSession
        previous = self.current(spark)
        folders = {**previous.folders, **self._write(df)}
        self._commit(
            spark,
            TableVersion(
                previous.number + 1,
                df.schema.jsonValue(),
                folders,
                batch_id,
                list(absorbed),
            ),
        )

    def append(self, df: DataFrame, absorbed: Iterable[str] = ()) -> None:
        """Append ``df`` to an unpartitioned table, leaving existing files untouched."""
        if self.day_of is not None:
            raise ValueError(f"the table at {self.path} is stored by day")
        spark = df.sparkSession
        previous = self.current(spark)
        data_dir = self._write(df)[_UNPARTITIONED_KEY]
        folders = {**previous.folders, data_dir: data_dir}
        self._commit(
            spark,
            TableVersion(
                previous.number + 1,
                df.schema.jsonValue(),
                folders,
                absorbed=list(absorbed),
            ),
        )

    def lay_out_days(
        self,
        df: DataFrame,
        split_col: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite day partitions like ``replace_days``, but let the caller control the file layout.

        Each task writes one file per day and ``split_col`` value; that column is not part of the table schema.
        ``validate`` receives the new partitions as read back from storage and can raise to abort the commit.
        """
        spark = df.sparkSession
        previous = self.current(spark)
        staged = TableVersion(
            previous.number + 1,
            df.drop(split_col).schema.jsonValue(),
            self._write(df, split_col),
        )
        if validate:
            validate(self._read(spark, staged))
        self._commit(
            spark, replace(staged, folders={**previous.folders, **staged.folders})
        )

    def drop_days(self, spark: SparkSession, days: Iterable[date | None]) -> None:
        """Drop the given day partitions. This is a metadata-only operation."""
        previous = self.current(spark)
        dropped_keys = {_day_key(day) for day in days}
        folders = {
            key: folder
            for key, folder in previous.folders.items()
            if key not in dropped_keys
        }
        self._commit(
            spark, replace(previous, number=previous.number + 1, folders=folders)
        )

    def withdraw(self, spark: SparkSession) -> None:
        """Unpublish the table until the next write."""
        previous = self.current(spark)
        if previous.schema is not None:
            self._commit(spark, TableVersion(previous.number + 1))

    def superseded(self, spark: SparkSession) -> list[str]:
        """List data and partition directories not referenced by the current version. Don't call during a write."""
        table_dir = Folder(spark, self.path)
        referenced = set(self.current(spark).folders.values())
        parent_dirs = {folder.rpartition("/")[0] for folder in referenced}
        unreferenced = []
        for data_dir in (f"data/{name}" for name in table_dir.names("data")):
            paths = (
                [f"{data_dir}/{day}" for day in table_dir.names(data_dir)]
                if data_dir in parent_dirs
                else [data_dir]
            )
            unreferenced += [
                f"{self.path}/{path}" for path in paths if path not in referenced
            ]
        return unreferenced

    def _write(self, df: DataFrame, *split_cols: str) -> dict[str, str]:
        data_dir = f"data/{uuid.uuid4().hex}"
        if self.day_of is None:
            df.write.parquet(f"{self.path}/{data_dir}")
            return {_UNPARTITIONED_KEY: data_dir}
        day_key = F.coalesce(
            _utc_date_column(df, self.day_of).cast("string"), F.lit(_NULL_DAY_KEY)
        )
        dated_df = df.withColumn(DAY_PARTITION, day_key)
        if not split_cols:
            # Rebalance so that a small partition gets one file and AQE splits a large one across several tasks.
            dated_df = dated_df.hint(
                "rebalance",
                df.sparkSession.sparkContext.defaultParallelism,
                F.col(DAY_PARTITION),
            )
        dated_df.write.partitionBy(DAY_PARTITION, *split_cols).parquet(
            f"{self.path}/{data_dir}"
        )
        partition_dirs = Folder(df.sparkSession, self.path).names(data_dir)
        return {
            name.removeprefix(f"{DAY_PARTITION}="): f"{data_dir}/{name}"
            for name in partition_dirs
        }

    def _commit(self, spark: SparkSession, version: TableVersion) -> None:
        Folder(spark, f"{self.path}/versions").write_text(
            _version_file(version.number), json.dumps(asdict(version))
        )


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _day_key(day: date | None) -> str:
    return _NULL_DAY_KEY if day is None else day.isoformat()


def _utc_date_column(df: DataFrame, time_col: str) -> Column:
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, DateType):
        return F.col(time_col)
    return (
        date_from_epoch_millis(time_col)
        if isinstance(data_type, LongType)
        else utc_date(time_col)
    )


def collect_distinct_days(df: DataFrame, time_col: str) -> list[date | None]:
    """Collect the distinct UTC dates in ``time_col``. The result is bounded by the date range, not the row count."""
    return [
        row[0] for row in df.select(_utc_date_column(df, time_col)).distinct().collect()
    ]
