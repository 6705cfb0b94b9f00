"""Skew-resistant window operations.

A regular window sends an entire group to one task, and a single user or request can account for a
third of all rows. These operators instead range-partition the rows into evenly sized slices, run
the window within each slice, and carry each slice's summary forward to later slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column
from usage_ledger.operators.joins import join_null_safe
from usage_ledger.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over a non-null numeric value, with functions to merge partial results."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine_columns: Callable[[Column, Column], Column]
    combine_numbers: Callable[[float, float], float]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.sum, add, add)


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest, max)


def _assign_range_slices(df: DataFrame, sort_keys: Sequence[ColumnOrName]) -> DataFrame:
    """Assign each row a slice ID. Range boundaries are sampled, so materialize to keep the IDs stable."""
    return materialize(
        df.repartitionByRange(*sort_keys).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice ID for per-slice windows. Hash partitioning would spread slices unevenly across tasks."""
    return df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _SLICE_COLUMN
    )


def with_previous_value(
    df: DataFrame, name: str, value: Column, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the last non-null ``value`` preceding each row in its group, or null if there is none.

    ``order`` is ascending and must uniquely identify each row within a group.
    """
    sliced_df = _assign_range_slices(df.withColumn("_value", value), [*keys, *order])
    group_key = F.struct(*keys)
    value_col = F.col("_value")

    # Only a slice's first group can start in an earlier slice, and only its last value is carried forward.
    last_entry = F.max_by(
        F.struct(group_key.alias("group"), value_col),
        F.when(value_col.isNotNull(), F.struct(*keys, *order)),
    )
    slice_bounds = sliced_df.groupBy(_SLICE_COLUMN).agg(
        F.min(group_key).alias("opening"), last_entry.alias("closing")
    )
    boundary_rows = slice_bounds.select(
        _SLICE_COLUMN,
        F.inline(
            F.array(
                F.struct(
                    F.col("opening").alias("_group"),
                    F.lit(True).alias("opens"),
                    F.lit(None).alias("_value"),
                ),
                F.struct(
                    F.col("closing.group").alias("_group"),
                    F.lit(False).alias("opens"),
                    F.col("closing._value"),
                ),
            )
        ),
    )
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy(_SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        boundary_rows.withColumn(
            "_carried", F.last(value_col, ignorenulls=True).over(preceding_slices)
        )
        .filter("opens")
        .select(_SLICE_COLUMN, "_group", "_carried")
    )

    preceding_rows = (
        Window.partitionBy(_SLICE_COLUMN, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _repartition_by_slice(sliced_df)
        .withColumn(name, F.last(value_col, ignorenulls=True).over(preceding_rows))
        # Safe to broadcast: one row per slice, bounded by the number of shuffle partitions.
        .join(F.broadcast(carryover_df), _SLICE_COLUMN)
        .withColumn(
            name,
            F.coalesce(name, F.when(group_key == F.col("_group"), F.col("_carried"))),
        )
        .select(*df.columns, name)
    )


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order: Sequence[ColumnOrName],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative aggregates up to and including each row, per group or globally if ``keys`` is empty."""
    sliced_df = _assign_range_slices(df, [*keys, *order])
    slice_totals = sliced_df.groupBy(_SLICE_COLUMN, *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    offsets_df = (
        _group_slice_offsets(slice_totals, aggregates, keys)
        if keys
        else _global_slice_offsets(slice_totals, aggregates)
    )

    running_window = (
        Window.partitionBy(_SLICE_COLUMN, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = _repartition_by_slice(sliced_df).withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
    )
    return join_null_safe(
        partial_df, offsets_df, [_SLICE_COLUMN, *keys], "left"
    ).select(
        *df.columns,
        *(
            F.coalesce(
                agg.combine_columns(F.col(f"_before_{name}"), F.col(name)), name
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _group_slice_offsets(
    slice_totals: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
) -> DataFrame:
    """Compute each group's aggregates over preceding slices. At most one group carries over into each slice."""
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = slice_totals.select(
        _SLICE_COLUMN,
        *keys,
        (F.row_number().over(group_window) > 1).alias("_continued"),
        *(
            agg.aggregate(name).over(preceding_slices).alias(f"_before_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return F.broadcast(offsets_df.filter("_continued").drop("_continued"))


def _global_slice_offsets(
    slice_totals: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the global aggregates over preceding slices. Collects one row per slice to the driver."""
    slices = sorted(slice_totals.collect(), key=lambda row: row[_SLICE_COLUMN])
    offsets = {_SLICE_COLUMN: [row[_SLICE_COLUMN] for row in slices[1:]]}
    for name, agg in aggregates.items():
        offsets[name] = list(
            accumulate((row[name] for row in slices[:-1]), agg.combine_numbers)
        )
    dtypes = dict(slice_totals.dtypes)
    array_cols = [
        F.lit(values).cast(f"array<{dtypes[name]}>").alias(name)
        for name, values in offsets.items()
    ]
    offsets_df = slice_totals.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.arrays_zip(*array_cols))
    )
    return F.broadcast(
        offsets_df.toDF(_SLICE_COLUMN, *(f"_before_{name}" for name in aggregates))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``rank_col``.

    For a limit up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark keeps only that
    many rows per group in each task before the shuffle, so a hot key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
