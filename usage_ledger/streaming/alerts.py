"""Streaming alerts for hourly cost anomalies and budget thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usage_ledger.functions.numeric import sum_usd, to_units
from usage_ledger.functions.stats import exceeds_limit
from usage_ledger.functions.times import month_start
from usage_ledger.operators.marts import BASELINE_KEYS, drop_null_team_or_model
from usage_ledger.operators.staging import stage_events
from usage_ledger.operators.windows import ALLOWED_LATENESS, with_event_watermark
from usage_ledger.schemas import BUDGET_ALERT
from usage_ledger.session import cached
from usage_ledger.sources.tables import SegmentedTable, Table, batch_segment_name
from usage_ledger.streaming.runner import (
    StreamRun,
    observe_row_count,
    with_append_mode,
    start_stream,
)

BUDGET_THRESHOLDS_PCT = (50, 80, 100)


def start_baseline_alerts(
    events: DataFrame,
    baseline: DataFrame,
    target: Table,
    run: StreamRun,
    allowed_lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append an alert for each finalized hourly window whose cost exceeds its ``marts.cost_baseline`` threshold.

    Events are aggregated before the baseline join, so the join processes one row per team, model and hour.
    """
    hourly_costs_df = (
        with_event_watermark(
            drop_null_team_or_model(stage_events(events)), allowed_lateness
        )
        .groupBy(F.window("event_at", "1 hour"), *BASELINE_KEYS)
        .agg(F.count("*").alias("call_count"), sum_usd().alias("hourly_cost_usd"))
    )
    alerts_df = (
        hourly_costs_df.join(baseline, list(BASELINE_KEYS))
        .filter(exceeds_limit("hourly_cost_usd", "threshold_usd"))
        .select(
            F.col("window.start").alias("event_hour"),
            *BASELINE_KEYS,
            "call_count",
            "hourly_cost_usd",
            "avg_hourly_cost",
            "threshold_usd",
        )
    )
    writer = with_append_mode(target.stream_writer(observe_row_count(alerts_df)))
    return start_stream(events.sparkSession, writer, run, "baseline_alerts")


def find_reached_thresholds(
    spend_df: DataFrame, budgets: DataFrame, thresholds_pct: Sequence[int]
) -> DataFrame:
    """Return one row per team, month and threshold reached by month-to-date spend, for positive budgets only."""
    return (
        spend_df.join(budgets.filter(F.col("budget_usd") > 0), ["team", "budget_month"])
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .filter(
            to_units("spend_at_alert_usd")
            >= to_units("budget_usd") / 100 * F.col("threshold_pct")
        )
        .select(*BUDGET_ALERT.names)
    )


def start_budget_alerts(
    events: DataFrame,
    budgets: DataFrame,
    target: SegmentedTable,
    run: StreamRun,
    thresholds_pct: Sequence[int] = BUDGET_THRESHOLDS_PCT,
) -> StreamingQuery:
    """Append one alert per budget threshold, in the micro-batch where a team's monthly spend first reaches it.

    ``budgets`` comes from ``analytics.budgets.monthly_budgets``. State is one running total per team and
    month, small enough to keep indefinitely, so late events are never dropped. Refunds don't retract alerts.
    """
    spend_df = (
        stage_events(events)
        .filter(F.col("team").isNotNull())
        .groupBy("team", month_start("event_at").alias("budget_month"))
        .agg(sum_usd(F.greatest("cost_usd", F.lit(0.0))).alias("spend_at_alert_usd"))
    )

    def write_new_alerts(updates_df: DataFrame, batch_id: int) -> None:
        existing_df = target.read(updates_df.sparkSession)
        # Cache eagerly: a join may skip a side that can't match, and state only commits when the batch is evaluated.
        with cached(updates_df):
            reached_df = find_reached_thresholds(updates_df, budgets, thresholds_pct)
            with cached(
                reached_df.join(
                    existing_df, ["team", "budget_month", "threshold_pct"], "left_anti"
                )
            ) as new_df:
                # Skip empty writes: most batches have no alerts, and every later batch has to list each segment.
                if not new_df.isEmpty():
                    target.append(new_df, batch_segment_name(batch_id))

    target.create(events.sparkSession)
    writer = spend_df.writeStream.outputMode("update").foreachBatch(write_new_alerts)
    return start_stream(events.sparkSession, writer, run, "budget_alerts")
