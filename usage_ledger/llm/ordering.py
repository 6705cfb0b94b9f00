"""Helpers for tables with a global row order across their partitions and data files."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.llm.frames import (
    integer_divide,
    get_shuffle_partitions,
    unique_column_name,
    with_result_columns,
)
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.operators.ordered import running_sum, with_running_aggregates
from usage_ledger.session import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def sort_by_uniform_key(
    df: DataFrame, key: Column, upper_bound: int, *tiebreakers: Column
) -> DataFrame:
    """Sort by a ``key`` uniformly distributed over [0, ``upper_bound``). Unlike ``orderBy``, this needs no sampling."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = integer_divide(key * num_partitions, max(upper_bound, 1)).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        key, *tiebreakers
    )


def sort_by_storage_order(df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in its source Parquet table, and sort by it.

    Spark scans the largest files first, regardless of file name. Rows that are not read from files keep their order.
    """
    part_col, index_col, offset_col = (
        unique_column_name(df, name) for name in ("part", "index", "before")
    )
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.withColumns(
            {part_col: metadata["file_path"], index_col: metadata["row_index"]}
        )
    except AnalysisException:
        row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
        indexed = materialize(
            df.withColumns(
                {part_col: F.spark_partition_id().cast("string"), index_col: row_index}
            )
        )

    sizes = indexed.groupBy(part_col).agg((F.max(index_col) + 1).alias("rows"))
    # Order by name length first, so names with more digits sort later.
    ends = prepare_lookup(
        with_running_aggregates(
            sizes, {"end": running_sum("rows")}, [F.length(part_col), part_col]
        )
    )
    joined = indexed.join(
        ends.select(part_col, (F.col("end") - F.col("rows")).alias(offset_col)),
        part_col,
    )
    numbered = with_result_columns(
        joined,
        {"position": F.col(offset_col) + F.col(index_col)},
        part_col,
        index_col,
        offset_col,
    )
    return sort_by_uniform_key(
        numbered, F.col("position"), ends.agg(F.max("end")).first()[0] or 0
    )
