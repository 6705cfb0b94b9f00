"""Queries that fit models to the traffic. Predictive models are evaluated on a held-out week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.models import (
    attribution,
    forecast,
    latency,
    segments,
    tokens,
    unusual,
)
from usage_ledger.queries.common import (
    LAST_WEEK,
    read_call_log,
    model_rates,
    read_staged_events,
    read_raw_events,
)


def spend_forecast(
    spark: SparkSession, data_dir: str, start: date = LAST_WEEK
) -> DataFrame:
    """Return forecast and actual spend per team for the week beginning at ``start``."""
    return forecast.spend_forecast(read_staged_events(spark, data_dir), start)


def latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's fixed overhead and per-token latency, to compare speed regardless of request size."""
    return latency.latency_model(read_raw_events(spark, data_dir))


def slow_model_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a model's latency was at least twice that predicted from its call sizes."""
    return latency.slow_model_hours(read_raw_events(spark, data_dir))


def team_attribution_model(
    spark: SparkSession, data_dir: str, train_before: date = LAST_WEEK
) -> DataFrame:
    """Predict the team for unattributed calls, and for held-out calls to measure accuracy."""
    return attribution.team_attribution_model(
        read_staged_events(spark, data_dir), train_before
    )


def precall_token_estimate(
    spark: SparkSession, data_dir: str, train_before: date = LAST_WEEK
) -> DataFrame:
    """Predict each held-out call's token counts from its request, so that it can be priced before it is sent."""
    return tokens.precall_token_estimate(
        read_call_log(spark, data_dir), model_rates(spark, data_dir), train_before
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by usage, for setting quotas and default models."""
    return segments.user_segments(read_staged_events(spark, data_dir))


def unusual_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's daily usage for anomalies that suggest a leaked API key or runaway client."""
    return unusual.unusual_usage(read_staged_events(spark, data_dir))
