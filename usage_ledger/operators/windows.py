"""Cost aggregation over event-time windows, shared by the streaming job and batch rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import mean_ms, sum_usd

WINDOW_SIZE = "1 minute"
ALLOWED_LATENESS = "2 minutes"
HIGH_COST_USD = 0.01
HIGH_COST_FLAG = "HIGH_COST"


def with_event_watermark(events: DataFrame, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Set a watermark so a window is emitted and its state evicted once event time is ``delay`` past its end."""
    return events.withWatermark("event_at", delay)


def flatten_windows(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` (inclusive) and ``window_end`` (exclusive)."""
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return windows.select(*bounds, "*").drop("window")


def flag_high_cost(
    windows: DataFrame, threshold_usd: float = HIGH_COST_USD
) -> DataFrame:
    """Add ``anomaly_flag``, set when a window's cost strictly exceeds the threshold and null otherwise."""
    return windows.withColumn(
        "anomaly_flag", F.when(F.col("total_cost_usd") > threshold_usd, HIGH_COST_FLAG)
    )


def minute_cost_windows(
    events: DataFrame, size: str = WINDOW_SIZE, threshold_usd: float = HIGH_COST_USD
) -> DataFrame:
    """Aggregate calls, cost, latency and tokens per window, team and model.

    The live view uses raw values: dimensions are not normalized, and null measures are
    excluded from sums and averages instead of being filled with 0.
    """
    return (
        events.groupBy(F.window("event_at", size), "team", "model")
        .agg(
            F.count("*").alias("call_count"),
            sum_usd().alias("total_cost_usd"),
            mean_ms().alias("avg_latency_ms"),
            *(
                F.sum(column).alias(column)
                for column in ("input_tokens", "output_tokens")
            ),
        )
        .transform(flatten_windows)
        .transform(flag_high_cost, threshold_usd)
    )
