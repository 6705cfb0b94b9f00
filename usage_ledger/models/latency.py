"""Per-model latency estimates that control for request size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.names import clean_name
from usage_ledger.functions.numeric import mean_ms
from usage_ledger.functions.times import from_epoch_millis, hour_start
from usage_ledger.models.regression import fit_two_predictor_ols


def _filter_measured_calls(raw: DataFrame) -> DataFrame:
    """Keep raw events that have a timestamp, a model, both token counts and a positive latency."""
    return (
        raw.dropna(subset=["event_ts", "model", "input_tokens", "output_tokens"])
        .filter(F.col("latency_ms") > 0)
        .withColumn("model", clean_name("model"))
    )


def latency_model(raw: DataFrame, min_calls: int = 30) -> DataFrame:
    """Fit each model's fixed overhead and latency per input and output token by least squares."""
    return (
        fit_two_predictor_ols(
            _filter_measured_calls(raw),
            ["model"],
            "input_tokens",
            "output_tokens",
            "latency_ms",
        )
        .filter(F.col("rows") >= min_calls)
        .toDF(
            "model",
            "calls",
            "base_ms",
            "ms_per_input_token",
            "ms_per_output_token",
            "r_squared",
        )
    )


def slow_model_hours(
    raw: DataFrame, min_slowdown: float = 2, min_calls: int = 5
) -> DataFrame:
    """Return the hours in which a model's mean latency was at least ``min_slowdown`` times the expected latency.

    Raw latency also rises with longer responses; controlling for token counts isolates provider
    slowdowns. The fit is linear, so an hour's expected mean latency follows from its mean token counts.
    """
    hourly = (
        _filter_measured_calls(raw)
        .groupBy(hour_start(from_epoch_millis("event_ts")).alias("event_hour"), "model")
        .agg(
            F.count("*").alias("calls"),
            mean_ms().alias("avg_latency_ms"),
            F.avg("input_tokens").alias("input_tokens"),
            F.avg("output_tokens").alias("output_tokens"),
        )
        .filter(F.col("calls") >= min_calls)
    )
    expected_latency = (
        F.col("base_ms")
        + F.col("ms_per_input_token") * F.col("input_tokens")
        + F.col("ms_per_output_token") * F.col("output_tokens")
    )
    return (
        hourly.join(latency_model(raw).drop("calls"), "model")
        .select(
            "event_hour",
            "model",
            "calls",
            "avg_latency_ms",
            expected_latency.alias("expected_latency_ms"),
        )
        .withColumn("slowdown", F.try_divide("avg_latency_ms", "expected_latency_ms"))
        .filter(F.col("slowdown") >= min_slowdown)
    )
