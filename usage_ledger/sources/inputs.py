"""Readers for the input tables, each stored in the data directory as a file or directory ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from usage_ledger.schemas import INPUT_TABLES
from usage_ledger.sources.files import Folder

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def get_file_batch_options(spark: SparkSession) -> dict[str, str]:
    """Return file source options that split a backlog into separately committed micro-batches of a few minutes."""
    return {
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }


def stream_input(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream an input table's existing and newly added files."""
    return stream_parquet(
        spark, input_path(data_dir, name), INPUT_TABLES[name], **options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet directory (recursively) or a single file. ``options`` are passed to the file source."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", **options
    )
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path)
