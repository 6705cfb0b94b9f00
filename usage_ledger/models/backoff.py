"""Backoff prediction: use the most specific context seen in training, falling back to broader ones.

``ladder`` lists the backoff levels from most to least specific, each as a list of columns. It usually ends
with the empty list, which matches every row. A row skips any level in which one of its columns is null.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from usage_ledger.session import materialize

BackoffLevels = Sequence[Sequence[str]]


def _context_keys(ladder: BackoffLevels) -> list[Column]:
    """Build one hashed context key per backoff level; the key is null where the level doesn't apply."""
    return [
        F.when(
            reduce(
                Column.__and__,
                (F.col(column).isNotNull() for column in columns),
                F.lit(True),
            ),
            F.struct(
                F.lit(level).alias("rung"),
                F.xxhash64(F.lit(level), *columns).alias("key"),
            ),
        )
        for level, columns in enumerate(ladder)
    ]


def on_each_rung(df: DataFrame, ladder: BackoffLevels) -> DataFrame:
    """Explode each row into one row per applicable backoff level, adding that level's ``context`` key."""
    return df.withColumn("context", F.explode(F.array(*_context_keys(ladder)))).filter(
        F.col("context").isNotNull()
    )


def with_backoff_prediction(
    df: DataFrame,
    ladder: BackoffLevels,
    predictions: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the ``answer`` of each row's most specific ``context`` that has one, or null if none does.

    Each level's lookup is sized separately, so broad levels are broadcast however large the specific ones grow.
    """
    all_lookups = materialize(predictions.select("context.*", "answer"))
    joined = df
    # Rows that skip a level get a non-matching per-row join key, since null keys would skew into one partition.
    unmatched_key = F.xxhash64(F.lit(len(ladder)), *df.columns)
    for level, (columns, context) in enumerate(
        zip(ladder, _context_keys(ladder), strict=True)
    ):
        key_col = f"_context_{level}"
        prediction_col = f"_answer_{level}"
        lookup = (
            all_lookups.filter(F.col("rung") == level)
            .drop("rung")
            .toDF(key_col, prediction_col)
        )
        if columns:
            join_key = F.coalesce(context["key"], unmatched_key)
            joined = joined.join(
                broadcast_if_small(lookup, max_broadcast_bytes),
                join_key == F.col(key_col),
                "left",
            )
        else:
            joined = joined.withColumn(
                prediction_col, lookup.select(prediction_col).scalar()
            )
    return joined.select(
        *df.columns,
        F.coalesce(*(f"_answer_{level}" for level in range(len(ladder)))).alias(
            "answer"
        ),
    )
