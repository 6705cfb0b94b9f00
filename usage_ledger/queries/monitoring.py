"""Queries on cost anomalies, latency and load."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.analytics import anomalies, backtest, latency, rate_limits, traffic
from usage_ledger.operators.marts import cost_anomalies
from usage_ledger.queries.common import (
    read_staged_events,
    read_raw_events,
    read_topic_messages,
)


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hour against a trailing one-week baseline, so that later data never changes a flag."""
    return anomalies.trailing_anomalies(read_staged_events(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each team's hourly cost against a seasonal baseline of the same hour on comparable days."""
    return anomalies.seasonal_anomalies(read_staged_events(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous hours into incidents and compute the excess spend of each."""
    return anomalies.anomaly_episodes(
        cost_anomalies(read_staged_events(spark, data_dir))
    )


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three user and feature combinations by spend in each anomalous hour."""
    return anomalies.anomaly_drivers(read_staged_events(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cost baseline per team and model that is robust to outliers."""
    return anomalies.clipped_baseline(read_staged_events(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly alert on the data available at each run, reporting confirmed, retracted and missed alerts."""
    return backtest.alert_backtest(read_topic_messages(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail latency per day and model."""
    return latency.latency_percentiles(read_raw_events(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency quantiles per model, per provider and overall. Cheap enough for a dashboard."""
    return latency.approx_latency_quantiles(read_raw_events(spark, data_dir))


def peak_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak 60-second token rate per team, model and day, for comparison with provider rate limits."""
    return traffic.peak_token_rate(read_staged_events(spark, data_dir))


def rate_limit_replay(
    spark: SparkSession,
    data_dir: str,
    allowance: int = rate_limits.BUCKET_CAPACITY,
    tokens_per_ms: int | Fraction = rate_limits.TOKENS_PER_MS,
) -> DataFrame:
    """Simulate a per-user token bucket rate limit and report the calls and spend it would have rejected."""
    return rate_limits.rate_limit_replay(
        read_raw_events(spark, data_dir), allowance, tokens_per_ms
    )
