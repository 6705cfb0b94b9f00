"""Anomaly alerts and the team cost report published by a refresh."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import round_numeric, sum_usd, zero_if_null
from usage_ledger.functions.times import fixed_interval, instant
from usage_ledger.operators.marts import HOURLY_KEYS

ALERT_LOOKBACK = timedelta(hours=1)


def recent_anomalies(
    anomalies: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = ALERT_LOOKBACK,
) -> DataFrame:
    """Return the anomalous hours starting at or after ``as_of - lookback``. ``as_of`` defaults to now."""
    now = F.current_timestamp() if as_of is None else instant(as_of)
    is_recent = F.col("event_hour") >= now - fixed_interval(lookback)
    return anomalies.filter(F.col("is_anomaly") & is_recent).select(
        *HOURLY_KEYS, "hourly_cost_usd", "cost_ratio"
    )


def anomaly_count(alerts: DataFrame) -> DataFrame:
    """Return a single row with the number of alerts."""
    return alerts.agg(F.count("*").alias("anomaly_count"))


def team_cost_report(daily: DataFrame) -> DataFrame:
    """Aggregate all-time calls, cost and latency per team.

    Latency is the unweighted mean of the daily averages, so low- and high-traffic days count equally.
    """
    return daily.groupBy("team").agg(
        F.sum("call_count").alias("total_calls"),
        round_numeric(sum_usd("total_cost_usd"), 6).alias("total_cost_usd"),
        round_numeric(F.avg("avg_latency_ms"), 0).alias("avg_latency_ms"),
    )


def grand_total_cost(report: DataFrame) -> DataFrame:
    """Return a single row summing the rounded team totals, so it reconciles with the report; 0 if empty."""
    return report.agg(zero_if_null(sum_usd("total_cost_usd")).alias("grand_total_usd"))


def order_alerts(alerts: DataFrame) -> DataFrame:
    """Sort alerts by cost ratio, descending."""
    return alerts.orderBy(F.desc_nulls_first("cost_ratio"), *HOURLY_KEYS)


def order_report(report: DataFrame) -> DataFrame:
    """Sort the report by total cost, descending."""
    return report.orderBy(F.desc_nulls_first("total_cost_usd"), "team")
