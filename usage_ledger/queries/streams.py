"""Queries that run the streaming jobs over recorded input until it is drained. Each returns what it wrote.

Some replay the input in chunks and restart between chunks, to simulate scheduled runs or recovery
from a failure.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.analytics.topic_health import partition_coverage, window_coverage
from usage_ledger.operators.codec import decode_events
from usage_ledger.operators.marts import (
    cost_baseline,
    hourly_cost,
    drop_null_team_or_model,
)
from usage_ledger.operators.reports import anomaly_count
from usage_ledger.operators.staging import finished_between, stage_events
from usage_ledger.plans import scheduled
from usage_ledger.queries.common import (
    CURRENT_MONTH,
    LAST_WEEK,
    PERIOD_CLOSE,
    SECOND_WEEK,
    read_call_log,
    finalise_report,
    model_rates,
    resolve_output_dir,
    read_raw_events,
    read_team_budgets,
    read_topic_messages,
)
from usage_ledger.schemas import (
    API_CALL,
    BASELINE_ALERT,
    BUDGET_ALERT,
    BURN_RATE,
    CHARGE_MATCH,
    EVENT,
    EVENT_FIELDS,
    STORED_EVENT,
    USER_SESSION,
)
from usage_ledger.sources.inputs import (
    get_file_batch_options,
    input_path,
    read_input,
    stream_input,
)
from usage_ledger.sources.tables import ParquetTable, SegmentedTable
from usage_ledger.sources.topics import FolderTopic, Start
from usage_ledger.sources.warehouse import Warehouse
from usage_ledger.streaming import alerts, charges, dedupe, ingest, live_spend
from usage_ledger.streaming.playback import split_by_time, replay_chunks, split_backlog
from usage_ledger.streaming.runner import DRAIN_TIMEOUT_S, StreamRun, drain_stream


def _init_stream_job(
    spark: SparkSession, target: str | None, job: str
) -> tuple[Warehouse, StreamRun]:
    warehouse = Warehouse(resolve_output_dir(spark, target, job))
    return warehouse, StreamRun.until_drained(warehouse.checkpoints)


def _get_recorded_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(input_path(data_dir, "event_messages"))


def _read_recorded_events(
    spark: SparkSession, data_dir: str, run: StreamRun
) -> DataFrame:
    """Read the recorded topic as a streaming DataFrame of events."""
    return ingest.read_event_stream(
        spark, _get_recorded_topic(data_dir), run, "earliest"
    )


def _get_warehouse_topic(warehouse: Warehouse) -> FolderTopic:
    return FolderTopic(f"{warehouse.root}/topic")


def meter_and_publish_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stops: Sequence[date] = (CURRENT_MONTH,),
) -> DataFrame:
    """Meter the call stream and publish the events across a restart, then return the decoded topic messages."""
    warehouse, run = _init_stream_job(spark, target, "publish")
    landing_table = SegmentedTable(f"{warehouse.root}/calls", API_CALL)
    topic = _get_warehouse_topic(warehouse)
    for _ in replay_chunks(
        split_by_time(read_call_log(spark, data_dir), "finished_at", stops),
        landing_table,
    ):
        calls_df = landing_table.read_stream(spark, **get_file_batch_options(spark))
        drain_stream(
            ingest.start_metering(calls_df, model_rates(spark, data_dir), topic, run)
        )
    return decode_events(topic.read(spark)).select(*EVENT_FIELDS)


def ingest_raw_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    start: Start = "earliest",
    timeout_s: float | None = DRAIN_TIMEOUT_S,
) -> DataFrame:
    """Decode every topic message and append it to the event table, including malformed messages."""
    warehouse, run = _init_stream_job(spark, target, "ingest")
    events_df = ingest.read_event_stream(
        spark, _get_recorded_topic(data_dir).in_batches(spark), run, start
    )
    drain_stream(
        ingest.sink_raw_events(events_df, warehouse.events, run), timeout_s=timeout_s
    )
    return warehouse.events.read(spark)


def minute_cost_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rules: ingest.WindowConfig = ingest.WindowConfig(),
) -> DataFrame:
    """Aggregate spend by minute, team and model, flag high-cost windows, and append each finalized window."""
    warehouse, run = _init_stream_job(spark, target, "minutes")
    events_df = _read_recorded_events(spark, data_dir, run)
    drain_stream(
        ingest.sink_minute_windows(events_df, warehouse.minute_windows, run, rules)
    )
    return warehouse.minute_windows.read(spark)


def ingest_with_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stops: Sequence[date] = (CURRENT_MONTH,),
) -> DataFrame:
    """Load the event and window tables across restarts, the last with no new data, and reconcile them by day."""
    warehouse, _ = _init_stream_job(spark, target, "restart")
    topic = _get_warehouse_topic(warehouse)
    for _ in replay_chunks(
        split_by_time(read_topic_messages(spark, data_dir), "appended_at", stops),
        topic.log,
    ):
        scheduled.drain_topic(spark, topic, warehouse)
    scheduled.drain_topic(spark, topic, warehouse)
    return window_coverage(
        warehouse.events.read(spark), warehouse.minute_windows.read(spark)
    )


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    attach_at: date = SECOND_WEEK,
    stops: Sequence[date] = (CURRENT_MONTH,),
) -> DataFrame:
    """Ingest from the latest offsets, skipping the backlog but no later messages, and report partition coverage."""
    warehouse, run = _init_stream_job(spark, target, "attach")
    topic = _get_warehouse_topic(warehouse)
    backlog_df, new_messages_df = split_backlog(
        read_topic_messages(spark, data_dir), attach_at
    )
    for _ in replay_chunks(
        [backlog_df, *split_by_time(new_messages_df, "appended_at", stops)], topic.log
    ):
        events_df = ingest.read_event_stream(
            spark, topic.in_batches(spark), run, "latest"
        )
        drain_stream(ingest.sink_raw_events(events_df, warehouse.events, run))
    return partition_coverage(warehouse.events.read(spark), backlog_df)


def hourly_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[date] = (CURRENT_MONTH, PERIOD_CLOSE),
) -> DataFrame:
    """Run the scheduled job at each of ``run_times`` and summarize each run's outputs.

    The last run consumes all remaining messages.
    """
    warehouse, _ = _init_stream_job(spark, target, "hourly")
    topic = _get_warehouse_topic(warehouse)
    summaries = []
    for run_number in replay_chunks(
        split_by_time(
            read_topic_messages(spark, data_dir), "appended_at", run_times[:-1]
        ),
        topic.log,
    ):
        result = scheduled.hourly_run(
            spark, topic, warehouse, as_of=run_times[run_number - 1]
        )
        summaries.append(
            result.summary().select(F.lit(run_number).alias("run_number"), "*")
        )
    return reduce(DataFrame.unionByName, summaries)


def calls_to_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime | None = PERIOD_CLOSE,
) -> DataFrame:
    """Run the pipeline end to end (call log, topic, event table, marts, quality checks) and return the team report."""
    warehouse, _ = _init_stream_job(spark, target, "report")
    calls_df = stream_input(
        spark, data_dir, "api_calls", **get_file_batch_options(spark)
    )
    rates_df = model_rates(spark, data_dir)
    result = scheduled.run_end_to_end(
        calls_df, rates_df, _get_warehouse_topic(warehouse), warehouse, as_of
    ).raise_if_failed()
    alert_count = anomaly_count(result.outputs["recent_anomalies"]).first()[0]
    return finalise_report(
        result.outputs["team_cost_report"], anomaly_count=alert_count
    )


def stream_dedupe(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the event stream before writing it to a table."""
    warehouse, run = _init_stream_job(spark, target, "stream-dedupe")
    table = SegmentedTable(f"{warehouse.root}/unique_events", EVENT)
    drain_stream(
        dedupe.start_dedupe(_read_recorded_events(spark, data_dir, run), table, run)
    )
    return table.read(spark)


def stream_hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stops: Sequence[date] = (CURRENT_MONTH, LAST_WEEK),
) -> DataFrame:
    """Upsert hourly cost per team and model across restarts, including arbitrarily late events."""
    warehouse, run = _init_stream_job(spark, target, "hourly-upsert")
    topic = _get_warehouse_topic(warehouse)
    table = warehouse.table("live_hourly_cost", day_of="event_hour")
    for _ in replay_chunks(
        split_by_time(read_topic_messages(spark, data_dir), "appended_at", stops),
        topic.log,
    ):
        events_df = ingest.read_event_stream(spark, topic, run, "earliest")
        drain_stream(live_spend.start_hourly_upsert(events_df, table, run))
    return table.read(spark).drop("total_latency_ms")


def stream_sliding_spend(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute each team's burn rate over 15-minute windows that slide every 5 minutes."""
    warehouse, run = _init_stream_job(spark, target, "burn-rate")
    table = ParquetTable(f"{warehouse.root}/sliding_spend", BURN_RATE)
    drain_stream(
        live_spend.start_sliding_spend(
            _read_recorded_events(spark, data_dir, run), table, run
        )
    )
    return table.read(spark)


def stream_user_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize the event stream by user and append each closed session with its cost."""
    warehouse, run = _init_stream_job(spark, target, "sessions")
    table = ParquetTable(f"{warehouse.root}/user_sessions", USER_SESSION)
    drain_stream(
        live_spend.start_user_sessions(
            _read_recorded_events(spark, data_dir, run), table, run
        )
    )
    return table.read(spark)


def stream_baseline_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    live_from: date = CURRENT_MONTH,
) -> DataFrame:
    """Compute a baseline from events before ``live_from`` and alert when a later hour closes above its threshold."""
    warehouse, run = _init_stream_job(spark, target, "baseline-alerts")
    history_df = stage_events(
        read_raw_events(spark, data_dir).filter(finished_between(end=live_from))
    )
    baseline_df = warehouse.table("cost_baseline").replace(
        cost_baseline(hourly_cost(drop_null_team_or_model(history_df)))
    )
    stream_df = stream_input(spark, data_dir, "inference_events").filter(
        finished_between(start=live_from)
    )
    table = ParquetTable(f"{warehouse.root}/baseline_alerts", BASELINE_ALERT)
    drain_stream(alerts.start_baseline_alerts(stream_df, baseline_df, table, run))
    return table.read(spark)


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stops: Sequence[date] = (SECOND_WEEK, LAST_WEEK),
) -> DataFrame:
    """Alert once per threshold when a team's monthly spend reaches 50%, 80% and 100% of budget, across restarts."""
    warehouse, run = _init_stream_job(spark, target, "budget-alerts")
    budgets_df = warehouse.table("monthly_budgets").replace(
        read_team_budgets(spark, data_dir)
    )
    landing_table = SegmentedTable(f"{warehouse.root}/events", STORED_EVENT)
    table = SegmentedTable(f"{warehouse.root}/budget_alerts", BUDGET_ALERT)
    for _ in replay_chunks(
        split_by_time(read_raw_events(spark, data_dir), "event_ts", stops),
        landing_table,
    ):
        drain_stream(
            alerts.start_budget_alerts(
                landing_table.read_stream(spark), budgets_df, table, run
            )
        )
    return table.read(spark)


def stream_charge_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the provider charge and metered event streams to detect billing discrepancies within a day."""
    warehouse, run = _init_stream_job(spark, target, "charge-match")
    input_names = "inference_events", "provider_charges"
    charges.record_hot_key_salt_rules(
        *(read_input(spark, data_dir, name) for name in input_names), run
    )
    events_df, charges_df = (
        stream_input(spark, data_dir, name) for name in input_names
    )
    table = ParquetTable(f"{warehouse.root}/charge_matches", CHARGE_MATCH)
    drain_stream(charges.start_charge_match(events_df, charges_df, table, run))
    return table.read(spark)
