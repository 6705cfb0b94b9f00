"""Join helpers for null keys, skewed keys and lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.session import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``max_bytes``; otherwise return it unchanged.

    Estimating the size scans the DataFrame once, so it should be materialized or cheap to compute.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df


def prepare_lookup(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialize a computed lookup for a join with a much larger table, and broadcast it only if it is small.

    Spark doesn't know the size of an aggregate when it plans a join, so it would shuffle the large
    side before finding out. A lookup too large to broadcast falls back to a shuffle join, and because
    it is already materialized, adaptive query execution can split skewed partitions.
    """
    return broadcast_if_small(materialize(df), max_bytes)


def skew_join(
    large_df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Inner-join a skewed DataFrame to a lookup that has unique keys but is too large to broadcast.

    The ``hot_keys`` most frequent keys of ``large_df`` use a broadcast join, so their rows are not shuffled.
    The remaining keys each account for less than ``1 / hot_keys`` of the rows and use a shuffle join.
    ``large_df`` is scanned three times, so it should be materialized.
    """
    hot_keys_df = F.broadcast(
        materialize(
            large_df.groupBy(key)
            .count()
            .orderBy(F.desc("count"))
            .limit(hot_keys)
            .select(key)
        )
    )
    hot_joined = large_df.join(
        F.broadcast(lookup_df.join(hot_keys_df, key, "left_semi")), key
    )
    return hot_joined.unionByName(
        large_df.join(hot_keys_df, key, "left_anti").join(lookup_df, key)
    )
