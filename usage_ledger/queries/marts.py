"""Queries for staging, marts, data quality checks and downstream reports."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.analytics.spend import SCORECARD_SQL
from usage_ledger.operators import marts, quality, reports, staging, windows
from usage_ledger.plans import refresh, repair
from usage_ledger.queries.common import (
    PERIOD_CLOSE,
    finalise_report,
    resolve_output_dir,
    read_staged_events,
    read_raw_events,
)
from usage_ledger.session import materialize
from usage_ledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with null timestamps, normalize dimensions and fill null measures. Registers a temp view."""
    return _register_view("stage_events", read_staged_events(spark, data_dir))


def daily_team_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per team and model, sorted by date and cost descending. Registers a temp view."""
    return marts.order_daily(
        _register_view(
            "daily_team_cost",
            marts.daily_team_cost(read_staged_events(spark, data_dir)),
        )
    )


def model_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output cost and speed per model, cheapest first. Registers a temp view."""
    return marts.order_efficiency(
        _register_view(
            "model_efficiency",
            marts.model_efficiency(read_staged_events(spark, data_dir)),
        )
    )


def cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active hour's cost with its team and model baseline, newest first. Registers a temp view."""
    return marts.order_anomalies(
        _register_view(
            "cost_anomalies", marts.cost_anomalies(read_staged_events(spark, data_dir))
        )
    )


def hourly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, cost and latency by hour, team and model, keeping the null keys the anomaly mart drops."""
    return marts.hourly_cost(read_staged_events(spark, data_dir))


def cost_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline hourly cost and anomaly threshold per team and model."""
    return marts.cost_baseline(marts.hourly_cost(read_staged_events(spark, data_dir)))


def team_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's usage of a model with that model overall, using Spark SQL on the registered views."""
    marts.register_views(read_raw_events(spark, data_dir))
    return spark.sql(SCORECARD_SQL)


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = PERIOD_CLOSE,
    lookback: timedelta = reports.ALERT_LOOKBACK,
) -> DataFrame:
    """Return alerts for anomalous hours within ``lookback`` of ``as_of`` (now if None), with the alert count."""
    anomalies_df = marts.cost_anomalies(read_staged_events(spark, data_dir))
    alerts_df = materialize(reports.recent_anomalies(anomalies_df, as_of, lookback))
    alert_count = reports.anomaly_count(alerts_df).first()[0]
    log.info("%d recent cost anomalies", alert_count)
    return reports.order_alerts(
        alerts_df.withColumn("anomaly_count", F.lit(alert_count).cast("long"))
    )


def team_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time calls, spend and latency per team, with the grand total."""
    return finalise_report(
        materialize(
            reports.team_cost_report(
                marts.daily_team_cost(read_staged_events(spark, data_dir))
            )
        )
    )


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve data quality checks on the raw, staged and daily tables and return the result of each."""
    raw_df = read_raw_events(spark, data_dir)
    return quality.quality_suite(
        raw_df, marts.daily_team_cost(staging.stage_events(raw_df))
    )


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and staged rows that fail not-null checks, with their IDs for tracing."""
    raw_df = read_raw_events(spark, data_dir)
    return quality.violating_rows(
        {"raw": raw_df, "staged": staging.stage_events(raw_df)},
        keep=["id", "request_id"],
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate event IDs and upstream request IDs in the raw events."""
    raw_df = read_raw_events(spark, data_dir)
    duplicate_ids_df, duplicate_request_ids_df = (
        quality.duplicate_keys(raw_df, column).select(
            F.lit(column).alias("column_name"),
            F.col("unique_field").cast("string"),
            "n_records",
        )
        for column in ("id", "request_id")
    )
    return duplicate_ids_df.unionByName(duplicate_request_ids_df)


def rebuild_minute_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the per-minute spend table from the raw events, including late events and open windows."""
    events_df = staging.event_time(
        staging.drop_null_event_time(read_raw_events(spark, data_dir))
    )
    warehouse = Warehouse(resolve_output_dir(spark, target, "windows"))
    return warehouse.table("minute_cost_windows").replace(
        windows.minute_cost_windows(events_df)
    )


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime | None = PERIOD_CLOSE,
) -> DataFrame:
    """Refresh staging and the marts, publish alerts and the report if all checks pass, and summarize the outputs."""
    warehouse = Warehouse(resolve_output_dir(spark, target, "refresh"))
    return refresh.refresh_with_quality_gate(
        read_raw_events(spark, data_dir), warehouse, as_of
    ).summary()


def quarantine_and_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime | None = PERIOD_CLOSE,
) -> DataFrame:
    """Quarantine rows that would fail a quality check, refresh from the valid rows, and return the team report."""
    warehouse = Warehouse(resolve_output_dir(spark, target, "quarantine"))
    result = repair.quarantine_and_refresh(
        read_raw_events(spark, data_dir), warehouse, as_of
    ).raise_if_failed()
    quarantined_count = warehouse.table("quarantine").read(spark).count()
    return finalise_report(
        result.outputs["team_cost_report"], quarantined_rows=quarantined_count
    )
