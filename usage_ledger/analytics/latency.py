"""Latency percentiles. These take raw events because staging fills null latencies, which would look like fast calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.times import truncating_divide
from usage_ledger.operators.joins import join_null_safe, prepare_lookup
from usage_ledger.operators.marts import SLOW_THRESHOLD_MS
from usage_ledger.operators.staging import stage_events

# 50 buckets per natural log unit makes each bucket about 2% wide.
_BUCKETS_PER_LOG_UNIT = 50

# A sketch of this size takes about 50 KB and has a rank error below 0.15% with 99% confidence.
_SKETCH_SIZE = 2_048
_MERGE_GROUPS = 256


def filter_calls_with_latency(raw: DataFrame) -> DataFrame:
    """Stage the events that have a non-null latency."""
    return stage_events(raw.filter(F.col("latency_ms").isNotNull()))


def latency_percentiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles per day and model, without sorting or collecting a whole group.

    The first pass builds a log-scale latency histogram to find the bucket containing each target rank.
    The second pass filters to those buckets, so only a few percent of the calls are shuffled.
    """
    keys = ["event_date", "model"]
    latency = F.col("latency_ms")
    bucket = F.floor(
        F.signum(latency) * F.log1p(F.abs(latency)) * _BUCKETS_PER_LOG_UNIT
    )
    calls = filter_calls_with_latency(raw).select(
        *keys, "latency_ms", bucket.alias("band")
    )

    group_window = Window.partitionBy(*keys)
    bucket_count = F.col("in_band")
    cumulative_count = F.col("through_band")
    target_rank = truncating_divide(F.col("calls") * F.col("percent") + 99, 100)
    target_buckets = (
        calls.groupBy(*keys, "band")
        .agg(
            F.count("*").alias("in_band"),
            F.max(latency).alias("max_ms"),
            F.count_if(latency > SLOW_THRESHOLD_MS).alias("slow"),
        )
        .withColumns(
            {
                "calls": F.sum(bucket_count).over(group_window),
                "max_ms": F.max("max_ms").over(group_window),
                "slow": F.sum("slow").over(group_window),
                "through_band": F.sum(bucket_count).over(group_window.orderBy("band")),
            }
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn("rank_in_band", target_rank - (cumulative_count - bucket_count))
        .filter(F.col("rank_in_band").between(1, bucket_count))
        .drop("in_band", "through_band")
    )

    value_counts = (
        join_null_safe(calls, prepare_lookup(target_buckets), [*keys, "band"])
        .groupBy(
            *keys, "calls", "max_ms", "slow", "percent", "rank_in_band", "latency_ms"
        )
        .count()
    )
    count_at_or_below = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy(latency)
    )
    return (
        value_counts.withColumn("reached", count_at_or_below >= F.col("rank_in_band"))
        .filter("reached")
        .groupBy(*keys, "calls")
        .agg(
            *(
                F.min(F.when(F.col("percent") == p, latency)).alias(f"p{p}_ms")
                for p in percentiles
            ),
            F.max("max_ms").alias("max_ms"),
            (F.max("slow") / F.col("calls")).alias("slow_share"),
        )
    )


def approx_latency_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate latency quantiles per model, per provider and overall in one pass, using bounded-size KLL sketches.

    Sketches are merged in two stages so that no single task has to merge a sketch from every partition.
    """
    sketches = (
        filter_calls_with_latency(raw)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("provider", "model", "merge_group")
        .agg(
            F.count("*").alias("calls"),
            F.kll_sketch_agg_double("latency_ms", F.lit(_SKETCH_SIZE)).alias("sketch"),
        )
    )
    level = (
        F.when(F.grouping("model") == 0, "model")
        .when(F.grouping("provider") == 0, "provider")
        .otherwise("all")
    )
    merged = sketches.rollup("provider", "model").agg(
        level.alias("level"),
        F.sum("calls").alias("calls"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}_ms")
        for p in percentiles
    ]
    return merged.select("level", "provider", "model", "calls", *quantiles)
