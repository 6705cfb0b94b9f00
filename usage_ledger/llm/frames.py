"""DataFrame helpers shared by the corpus operators."""

import os
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.session import default_settings, materialize
from usage_ledger.sources.inputs import input_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return (Path(directory or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return all column names except ``names``. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def with_result_columns(
    df: DataFrame, results: dict[str, Column], *drop_cols: str
) -> DataFrame:
    """Append the ``results`` columns, dropping ``drop_cols`` and any input columns with the same names."""
    passthrough_cols = map(named, columns_except(df, *results, *drop_cols))
    return df.select(
        *passthrough_cols, *(value.alias(name) for name, value in results.items())
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while base_name in existing:
        base_name += "_"
    return base_name


def row_key(doc_id: str, text: str) -> Column:
    """Build a composite key from the document id and a hash of the text.

    It works even with null or duplicate ids, since structs with null fields compare equal.
    """
    return F.struct(
        named(doc_id).alias("doc_id"), F.xxhash64(named(text)).alias("text_hash")
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often lambdas in ``body`` reference it."""
    return F.transform(F.array(value), body)[0]


def integer_divide(value: Column, divisor: Column | int) -> Column:
    """Divide integers without the precision loss of floating-point division."""
    return F.call_function("div", value, F.lit(divisor))


def assign_fold(doc_id: Column, num_folds: int = 5) -> Column:
    """Assign an evaluation fold from the CRC-32 of the id as a string, which is reproducible in any engine."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def sample_by_hash(df: DataFrame, key: Column, num_rows: int) -> DataFrame:
    """Deterministically sample about ``num_rows`` rows by hashing ``key``. Smaller inputs are returned in full."""
    return df.filter(F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1))) < num_rows)


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows. Filtering before the limit keeps the total task output near that size."""
    return sample_by_hash(df, key, max_rows).orderBy(F.xxhash64(key)).limit(max_rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes an action's shuffle files as soon as the action completes."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {key: "true"})


def materialize_for_shuffle_join(df: DataFrame) -> DataFrame:
    """Materialize a table that grows with the corpus and hint a sort-merge join, so skewed keys can be split."""
    return materialize(df).hint("merge")


def force_skew_join(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which joins split skewed keys across tasks, even at the cost of an extra shuffle."""
    return default_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context that limits Arrow batches to 1 MB, since both the JVM and Python buffer them off-heap."""
    return default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"})
