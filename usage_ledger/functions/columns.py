"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, ensuring that the expression is evaluated only once per row.

    Predicate pushdown inlines a projected expression into a filter once per reference. The optimiser
    can't inline a generator's output, so the value is wrapped in a single-element ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(value)))
