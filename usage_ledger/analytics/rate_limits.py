"""Simulate a per-user token bucket rate limit on recorded traffic.

Whether a call is rejected depends on every earlier rejection, so a running sum can't compute it. The data is also
skewed: one user may account for a third of all calls. Calls are therefore sorted into evenly sized range partitions.
Each partition computes a transition table that maps every possible initial bucket level to its last user's final
level. Chaining these tables gives each partition its actual initial level, so all partitions can then be replayed
in parallel with exact results.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.names import is_known
from usage_ledger.functions.numeric import (
    sum_usd,
    sum_usd_if,
    total_tokens,
    zero_if_null,
)
from usage_ledger.functions.times import from_epoch_millis, utc_date
from usage_ledger.operators.staging import (
    drop_null_event_time,
    each_id_once,
    fill_measures,
    normalize_dimensions,
)
from usage_ledger.session import materialize

BUCKET_CAPACITY = 60_000
TOKENS_PER_MS = 1

_SORT_COLUMNS = ("user_id", "event_ts", "id")


def rate_limit_replay(
    raw: DataFrame,
    capacity: int = BUCKET_CAPACITY,
    tokens_per_ms: int | Fraction = TOKENS_PER_MS,
) -> DataFrame:
    """Return daily calls and spend per known user, and how much of each the rate limit would have rejected.

    Each user's bucket starts at ``capacity``, refills at ``tokens_per_ms`` and is shared across days and teams.
    A call that needs more tokens than are available consumes none and isn't retried. Calls in the same
    millisecond are ordered by id.
    """
    cleaned = fill_measures(normalize_dimensions(drop_null_event_time(raw))).filter(
        is_known("user_id")
    )
    with_tokens = cleaned.withColumn("tokens", F.greatest(total_tokens(), F.lit(0)))
    calls = each_id_once(with_tokens, "user_id", "event_ts", "tokens", "cost_usd")
    is_rejected = F.col("rejected")
    event_at = from_epoch_millis("event_ts")
    return (
        flag_rejections(calls, capacity, Fraction(tokens_per_ms))
        .groupBy("user_id", utc_date(event_at).alias("event_date"))
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.count_if(is_rejected).alias("rejected_calls"),
            zero_if_null(F.sum(F.when(is_rejected, F.col("tokens")))).alias(
                "rejected_tokens"
            ),
            sum_usd_if(is_rejected).alias("rejected_cost_usd"),
            F.min(F.when(is_rejected, event_at)).alias("first_rejected_at"),
        )
    )


def flag_rejections(
    calls: DataFrame, capacity: int, tokens_per_ms: Fraction
) -> DataFrame:
    """Add a boolean ``rejected`` column to calls (user_id, event_ts, id, tokens).

    Bucket levels are scaled by the refill rate's denominator to keep them integers. Each task holds one value per
    possible level, so memory use grows with the scaled capacity.
    """
    refill_rate, scale = tokens_per_ms.as_integer_ratio()
    max_level = capacity * scale
    # Range boundaries are sampled, so materialize to give both passes the same partitions.
    sorted_calls = calls.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    partitioned = materialize(
        sorted_calls.withColumns(
            {"need": F.col("tokens") * scale, "slice": F.spark_partition_id()}
        )
    )
    initial_levels = _initial_bucket_levels(
        _summarize_slices(partitioned, max_level, refill_rate), max_level, refill_rate
    )

    def replay_partition(batches):
        current_user = level = last_ts = None
        for batch in batches:
            rejected = []
            for user_id, ts, required in zip(
                *batch.select(["user_id", "event_ts", "need"]).to_pydict().values()
            ):
                if user_id == current_user:
                    level = min(level + (ts - last_ts) * refill_rate, max_level)
                else:
                    level = (
                        initial_levels[batch["slice"][0].as_py()]
                        if current_user is None
                        else max_level
                    )
                rejected.append(required > level)
                current_user = user_id
                last_ts = ts
                level = level if required > level else level - required
            yield batch.append_column("rejected", pa.array(rejected, pa.bool_()))

    return partitioned.mapInArrow(
        replay_partition, f"{partitioned.schema.toDDL()}, rejected boolean"
    ).drop("need", "slice")


def _summarize_slices(
    partitioned: DataFrame, max_level: int, refill_rate: int
) -> DataFrame:
    """Return one row for each partition's first call and one for its last.

    In the last row, ``levels`` holds the final bucket level for each possible initial level, or a single value
    that applies to all of them.
    """

    def summarize_partition(batches):
        first_row = current_user = last_ts = None
        for batch in filter(len, batches):
            first_row = (
                first_row or batch.slice(0, 1).drop_columns("need").to_pylist()[0]
            )
            last_user_calls = batch.filter(
                pc.equal(batch["user_id"], batch["user_id"][-1])
            )
            if current_user != (current_user := last_user_calls["user_id"][0].as_py()):
                # Levels that converge never diverge again, so only distinct levels are tracked.
                levels = (
                    np.arange(max_level + 1)
                    if current_user == first_row["user_id"]
                    else np.array([max_level])
                )
                level_indices = np.arange(len(levels))
                last_ts = last_user_calls["event_ts"][0].as_py()
            for call_number, (ts, required) in enumerate(
                zip(
                    last_user_calls["event_ts"].to_pylist(),
                    last_user_calls["need"].to_pylist(),
                ),
                1,
            ):
                levels = np.minimum(
                    levels + min((ts - last_ts) * refill_rate, max_level), max_level
                )
                last_ts = ts
                levels -= required * (levels >= required)
                if call_number.bit_count() == 1:
                    levels, inverse = np.unique(levels, return_inverse=True)
                    level_indices = (
                        inverse[level_indices] if len(levels) > 1 else inverse[:1]
                    )
        if first_row:
            final_state = {
                "user_id": current_user,
                "event_ts": last_ts,
                "levels": levels[level_indices],
            }
            yield pa.RecordBatch.from_pylist(
                [first_row | {"levels": None}, first_row | final_state]
            )

    schema = "slice long, user_id string, event_ts long, levels array<long>"
    return partitioned.select("slice", "user_id", "event_ts", "need").mapInArrow(
        summarize_partition, schema
    )


def _initial_bucket_levels(
    summaries: DataFrame, max_level: int, refill_rate: int
) -> dict[int, int]:
    """Return the bucket level at each partition's first call. Collects only one value per shuffle partition."""

    def propagate_levels(batches):
        current_user = level = last_ts = None
        for batch in batches:
            for i, row in enumerate(batch.drop_columns("levels").to_pylist()):
                if (levels := batch["levels"][i].values) is not None:
                    level = levels[level if len(levels) > 1 else 0].as_py()
                else:
                    level = (
                        min(
                            level + (row["event_ts"] - last_ts) * refill_rate, max_level
                        )
                        if row["user_id"] == current_user
                        else max_level
                    )
                    yield pa.record_batch({"slice": [row["slice"]], "level": [level]})
                current_user = row["user_id"]
                last_ts = row["event_ts"]

    sorted_summaries = summaries.repartition("user_id").sortWithinPartitions(
        "user_id", "slice", F.isnotnull("levels")
    )
    return dict(
        sorted_summaries.mapInArrow(
            propagate_levels, "slice long, level long"
        ).collect()
    )
