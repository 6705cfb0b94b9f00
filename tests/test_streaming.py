"""Micro-batch tests for the streaming queries: late events, restarts, and batch replay after a crash."""

import logging
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    DAY,
    HOUR,
    TEAMS_BY_DUPLICATE_KEY_PAYLOAD,
    naive_ts,
    make_call,
    calls,
    event,
    make_df,
    make_hourly_events,
    message,
    make_messages_df,
    make_staged_df,
    make_raw_df,
    utc_ts,
)
from tests.comparing import collect_sorted_tuples
from usage_ledger import schemas
from usage_ledger.analytics.budgets import monthly_budgets
from usage_ledger.operators.codec import decode_events, events_from_messages
from usage_ledger.operators.marts import cost_baseline, hourly_cost
from usage_ledger.operators.pricing import default_rate_card
from usage_ledger.plans.scheduled import drain_topic
from usage_ledger.sources import inputs
from usage_ledger.sources.databases import get_embedded_database
from usage_ledger.sources.files import Folder
from usage_ledger.sources.tables import ParquetTable, SegmentedTable
from usage_ledger.sources.topics import FolderTopic
from usage_ledger.sources.warehouse import Warehouse
from usage_ledger.streaming import alerts, charges, dedupe, ingest, live_spend
from usage_ledger.streaming.runner import (
    StreamRun,
    batch_row_counts,
    drain_stream,
    start_stream,
    monitor_streams,
)


class StreamingHarness:
    """Test harness with a topic, a warehouse and a checkpoint location under one directory."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(str(folder / "topic"))
        self.warehouse = Warehouse(str(folder))
        self.run = StreamRun.until_drained(self.warehouse.checkpoints)
        self.topic.log.create(spark)

    def send(self, *events: dict) -> None:
        self.topic.log.append(make_messages_df(self.spark, *map(message, events)))

    def events(self, starting_offsets="earliest"):
        return ingest.read_event_stream(
            self.spark, self.topic, self.run, starting_offsets
        )

    def table(self, schema) -> ParquetTable:
        return ParquetTable(str(self.folder / "output"), schema)

    def segments(self, schema, name="output") -> SegmentedTable:
        return SegmentedTable(str(self.folder / name), schema)

    def crash_before_commit(self, query_name: str, batch_id: int) -> None:
        """Roll back the checkpoint to simulate a crash after a batch is written but before it is committed."""
        for log_name, first_deleted_batch_id in (
            ("commits", batch_id),
            ("offsets", batch_id + 1),
        ):
            for entry in Path(
                self.warehouse.checkpoints, query_name, log_name
            ).iterdir():
                entry_id = entry.name.removeprefix(".").removesuffix(".crc")
                if entry_id.isdigit() and int(entry_id) >= first_deleted_batch_id:
                    entry.unlink()


@pytest.fixture
def rig(spark, tmp_path) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path)


def await_queries(*queries):
    drain_stream(*queries)
    return queries[0]


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_late_event_is_stored_but_excluded_from_windows(spark, rig):
    def send_and_run(*seconds):
        if seconds:
            rig.send(*map(event, seconds))
        tables = (rig.warehouse.events, rig.warehouse.minute_windows)
        events_query, windows_query = ingest.start_ingest(
            rig.events(), *tables, rig.run
        )
        drain_stream(events_query, windows_query)
        return (
            collect_sorted_tuples(
                rig.warehouse.minute_windows.read(spark), "window_start", "call_count"
            ),
            windows_query,
        )

    assert send_and_run(10, 59, 60, 179)[0] == []
    assert send_and_run(20, 180)[0] == [(naive_ts(0), 3)]
    windows, windows_query = send_and_run(40, 61, 300)
    assert (
        windows
        == send_and_run()[0]
        == [(naive_ts(0), 3), (naive_ts(60), 2), (naive_ts(120), 1)]
    )
    assert count_state_rows(windows_query) == 2
    assert rig.warehouse.events.read(spark).count() == 9


def test_window_is_flagged_only_strictly_above_threshold(spark, rig):
    rig.send(
        *(
            event(team=team, cost_usd=cost)
            for team in ("at", "Above")
            for cost in (0.001, 0.002, 0.007)
        )
    )
    rig.send(
        event(team="Above", cost_usd=0.00000001),
        event(team=None, cost_usd=None),
        event(HOUR),
    )
    drain_stream(
        ingest.sink_minute_windows(rig.events(), rig.warehouse.minute_windows, rig.run)
    )
    assert collect_sorted_tuples(
        rig.warehouse.minute_windows.read(spark),
        "team",
        "total_cost_usd",
        "anomaly_flag",
    ) == [
        (None, None, None),
        ("Above", 0.01000001, "HIGH_COST"),
        ("at", 0.01, None),
    ]


def test_window_size_lateness_and_threshold_are_configurable(spark, rig):
    rig.send(event(0), event(299), event(310))
    config = ingest.WindowConfig(
        size="5 minutes", allowed_lateness="10 seconds", threshold_usd=1
    )
    drain_stream(
        ingest.sink_minute_windows(
            rig.events(), rig.warehouse.minute_windows, rig.run, config
        )
    )
    windows_df = rig.warehouse.minute_windows.read(spark)
    assert collect_sorted_tuples(
        windows_df, "window_end", "call_count", "anomaly_flag"
    ) == [(naive_ts(300), 2, None)]


def test_latest_starting_offsets_apply_only_on_first_start(spark, rig, caplog):
    def run_query():
        return await_queries(
            ingest.sink_raw_events(rig.events("latest"), rig.warehouse.events, rig.run)
        )

    rig.send(event(team="backlog"))
    assert batch_row_counts(run_query()) == []
    rig.send(event(team="a"), event(team="b"))
    with caplog.at_level(logging.INFO, "usage_ledger"):
        assert batch_row_counts(run_query()) == [(1, 2)]
    assert "batch 1: 2 rows" in caplog.text
    rig.crash_before_commit("events", 1)
    run_query()
    assert collect_sorted_tuples(rig.warehouse.events.read(spark), "team") == [
        ("a",),
        ("b",),
    ]


def test_stream_ignores_uncommitted_segment(spark, rig):
    with patch.object(Folder, "reveal", side_effect=OSError), pytest.raises(OSError):
        rig.send(event(team="unfinished"))
    rig.send(event())
    drain_stream(ingest.sink_raw_events(rig.events(), rig.warehouse.events, rig.run))
    assert collect_sorted_tuples(rig.warehouse.events.read(spark), "team") == [
        ("data",)
    ]


def test_running_stream_processes_new_messages_until_timeout(spark, rig):
    query = ingest.sink_raw_events(
        rig.events(),
        rig.warehouse.events,
        StreamRun(rig.run.checkpoint_root, "1 second"),
    )
    rig.send(event())
    query.processAllAvailable()
    with pytest.raises(TimeoutError):
        drain_stream(query, timeout_s=0.1)
    assert not query.isActive
    assert rig.warehouse.events.read(spark).count() == 1


def test_backlog_ingestion_resumes_after_timeout(spark, rig, monkeypatch):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    # Send the latest event first: if the window query also split the backlog into batches,
    # the other events would fall behind the watermark.
    sent_events = [event(seconds) for seconds in (HOUR, *range(0, 540, 60))]
    for record in sent_events:
        rig.send(record)
    with pytest.raises(TimeoutError):
        drain_topic(spark, rig.topic, rig.warehouse, timeout_s=0)
    assert 0 < rig.warehouse.events.read(spark).count() < len(sent_events)
    drain_topic(spark, rig.topic, rig.warehouse)
    assert collect_sorted_tuples(
        rig.warehouse.events.read(spark), "request_id"
    ) == sorted((record["request_id"],) for record in sent_events)
    assert collect_sorted_tuples(
        rig.warehouse.minute_windows.read(spark), "window_start"
    ) == [(naive_ts(s),) for s in range(0, 540, 60)]


def test_state_store_uses_rocksdb(spark, rig):
    rig.send(event())
    query = await_queries(
        ingest.sink_minute_windows(rig.events(), rig.warehouse.minute_windows, rig.run)
    )
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_query_failure_stops_other_monitored_queries(rig):
    rig.send(event())
    run = StreamRun(rig.run.checkpoint_root, "1 second")
    healthy_query = ingest.sink_minute_windows(
        rig.events(), rig.warehouse.minute_windows, run
    )
    failing_df = rig.events().withColumn("team", F.raise_error("boom").cast("string"))
    failing_query = ingest.sink_raw_events(failing_df, rig.warehouse.events, run)
    with pytest.raises(StreamingQueryException):
        monitor_streams([healthy_query, failing_query], timeout_s=120, poll_s=0.2)
    assert not healthy_query.isActive


def test_jdbc_event_and_window_sinks_are_idempotent_on_batch_replay(spark, rig):
    database = get_embedded_database(spark, str(rig.folder / "database"))

    def run_queries():
        drain_stream(
            *ingest.start_ingest(
                rig.events(), database.events, database.minute_windows, rig.run
            )
        )

    duplicate_event = event(1)
    rig.send(
        event(0, team=None), duplicate_event, duplicate_event, event(None), event(HOUR)
    )
    run_queries()
    rig.crash_before_commit("events", 0)
    rig.crash_before_commit("windows", 1)
    run_queries()
    rig.send(event(2))
    run_queries()
    assert collect_sorted_tuples(database.events.read(spark), "event_at") == [
        (None,),
        *((naive_ts(s),) for s in (0, 1, 1, 2, HOUR)),
    ]
    assert collect_sorted_tuples(
        database.minute_windows.read(spark), "team", "call_count"
    ) == [(None, 1), ("data", 2)]


def test_metered_batch_is_published_exactly_once_after_crash(spark, rig):
    call_log = rig.segments(schemas.API_CALL, "calls")
    api_call = make_call()
    call_log.append(calls(spark, api_call, api_call, make_call(status=500)))
    for _ in range(2):
        drain_stream(
            ingest.start_metering(
                call_log.read_stream(spark),
                default_rate_card(spark),
                rig.topic,
                rig.run,
            )
        )
        assert rig.topic.read(spark).count() == 2
        rig.crash_before_commit("metering", 0)


def test_deduplicates_across_batches_and_evicts_expired_state(spark, rig):
    table = rig.segments(schemas.EVENT)
    original_event = event(request_id="a")
    blank_id_event = event(request_id="")

    def send_and_run(*events):
        if events:
            rig.send(*events)
        return await_queries(
            dedupe.start_dedupe(rig.events(), table, rig.run, allowed_lateness="1 hour")
        )

    send_and_run(original_event, original_event, blank_id_event, blank_id_event)
    last_batch_id = send_and_run(
        original_event, original_event | {"team": "Data"}, blank_id_event
    ).lastProgress.batchId
    rig.crash_before_commit("dedupe", last_batch_id)
    send_and_run()
    assert count_state_rows(send_and_run(event(DAY, request_id="b"))) == 1
    deduplicated_rows = collect_sorted_tuples(table.read(spark), "request_id", "team")
    assert deduplicated_rows == [("", "data")] * 3 + [
        ("a", "Data"),
        ("a", "data"),
        ("b", "data"),
    ]


def test_hourly_upsert_includes_late_events_and_is_idempotent(spark, rig):
    table = rig.warehouse.table("hours", day_of="event_hour")

    def run_query():
        drain_stream(live_spend.start_hourly_upsert(rig.events(), table, rig.run))

    rig.send(event(0, team=None), event(30 * DAY))
    run_query()
    later_day_files = table.read(spark, [date(2024, 1, 31)]).inputFiles()
    rig.send(event(1, team=None, latency_ms=None))
    run_query()
    rig.crash_before_commit("hourly_upsert", 1)
    run_query()
    rows = collect_sorted_tuples(
        table.read(spark),
        "event_hour",
        "team",
        "call_count",
        "hourly_cost_usd",
        "avg_latency_ms",
    )
    assert rows == [
        (naive_ts(0), None, 2, 0.015, 500),
        (naive_ts(30 * DAY), "data", 1, 0.0075, 1000),
    ]
    assert table.read(spark, [date(2024, 1, 31)]).inputFiles() == later_day_files


def test_user_session_survives_restart_and_is_emitted_when_closed(spark, rig):
    table = rig.table(schemas.USER_SESSION)
    for seconds, expected_session_count in (
        ([0, 600], 0),
        ([2_400, 4_201], 0),
        ([2_400 + 32 * 60], 1),
    ):
        rig.send(*map(event, seconds))
        query = await_queries(
            live_spend.start_user_sessions(rig.events(), table, rig.run)
        )
        assert table.read(spark).count() == expected_session_count
    assert collect_sorted_tuples(table.read(spark)) == [
        ("ada", naive_ts(0), naive_ts(2_400), 3, 0.0225, 4_500)
    ]
    assert count_state_rows(query) == 1


def test_event_is_counted_in_three_sliding_windows(spark, rig):
    table = rig.table(schemas.BURN_RATE)
    rig.send(event(600, cost_usd=1.0), event(DAY))
    drain_stream(live_spend.start_sliding_spend(rig.events(), table, rig.run))
    assert collect_sorted_tuples(table.read(spark), "window_start", "usd_per_hour") == [
        (naive_ts(0), 4),
        (naive_ts(300), 4),
        (naive_ts(600), 4),
    ]


def test_baseline_alert_is_emitted_once_when_hourly_window_closes(spark, rig):
    table = rig.table(schemas.BASELINE_ALERT)
    baseline_df = cost_baseline(
        hourly_cost(make_staged_df(spark, *make_hourly_events(1, 2, 3)))
    )
    alerts_after_each_batch = []
    window_closing_batch = [event(DAY + 1, cost_usd=1.5), event(DAY + HOUR + 120)]
    for batch in ([event(DAY, cost_usd=3.0)], window_closing_batch, [event(2 * DAY)]):
        rig.send(*batch)
        drain_stream(
            alerts.start_baseline_alerts(rig.events(), baseline_df, table, rig.run)
        )
        alerts_after_each_batch.append(
            collect_sorted_tuples(
                table.read(spark), "event_hour", "hourly_cost_usd", "threshold_usd"
            )
        )
    assert alerts_after_each_batch == [
        [],
        [(naive_ts(DAY), 4.5, 4)],
        [(naive_ts(DAY), 4.5, 4)],
    ]


def test_budget_alert_is_emitted_once_with_spend_as_of_its_batch(spark, rig):
    table = rig.segments(schemas.BUDGET_ALERT)
    budget_line = {
        "line_id": 1,
        "team": " DATA",
        "budget_month": date(2024, 1, 1),
        "amount_usd": Decimal("1.00"),
    }
    budgets_df = monthly_budgets(make_df(spark, schemas.BUDGET_LINE, [budget_line]))

    def run_query():
        drain_stream(
            alerts.start_budget_alerts(rig.events(), budgets_df, table, rig.run)
        )

    for costs in ([0.1, 0.4, -3.0], [0.7]):
        rig.send(*(event(cost_usd=cost) for cost in costs))
        run_query()
    rig.crash_before_commit("budget_alerts", 1)
    rig.send(event(cost_usd=1.0))
    run_query()
    assert collect_sorted_tuples(
        table.read(spark), "threshold_pct", "spend_at_alert_usd"
    ) == [(50, 0.5), (80, 1.2), (100, 1.2)]
    assert table.segments(spark) == ["batch-0000000000", "batch-0000000001"]


def test_charge_join_matches_in_either_arrival_order_and_evicts_expired_state(
    spark, rig
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    rig.spark = session
    table = rig.table(schemas.CHARGE_MATCH)
    charges_table = rig.segments(schemas.PROVIDER_CHARGE, "charges")

    def make_charge(charge_id, request_id, seconds):
        amount = Decimal("0.0075")
        return {
            "charge_id": charge_id,
            "request_id": request_id,
            "amount_usd": amount,
            "charged_at": utc_ts(seconds),
        }

    def send_and_run(events, new_charges):
        rig.send(*events)
        charges_table.append(make_df(session, schemas.PROVIDER_CHARGE, new_charges))
        return await_queries(
            charges.start_charge_match(
                rig.events(), charges_table.read_stream(session), table, rig.run
            )
        )

    send_and_run([event(0, request_id="a")], [make_charge(1, "b", 40)])
    send_and_run(
        [event(100, request_id="b")],
        [
            make_charge(1, "b", 40),
            make_charge(2, "a", DAY),
            make_charge(3, "a", DAY + 1),
        ],
    )
    query = send_and_run(
        [event(30 * DAY, request_id="c")], [make_charge(4, "d", 30 * DAY)]
    )
    matches = collect_sorted_tuples(
        table.read(spark), "charge_id", "delay_seconds", "amount_differs"
    )
    assert matches == [(1, -60, False), (2, DAY, False)]
    assert 0 < count_state_rows(query) <= 5


def test_charge_join_deduplicates_before_shuffle_and_matches_once_across_restart(
    spark, rig
):
    table = rig.table(schemas.CHARGE_MATCH)
    charges_table = rig.segments(schemas.PROVIDER_CHARGE, "charges")
    events_table = rig.segments(schemas.STORED_EVENT, "events")
    duplicate_event = event(request_id="a")
    for charge_id in (1, 2):
        events_table.append(
            make_raw_df(spark, duplicate_event).select(
                "*", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
            )
        )
        charge = {"charge_id": charge_id, "request_id": "a", "charged_at": utc_ts(60)}
        charges_table.append(make_df(spark, schemas.PROVIDER_CHARGE, [charge] * 3))
        query = await_queries(
            charges.start_charge_match(
                events_table.read_stream(spark),
                charges_table.read_stream(spark),
                table,
                rig.run,
            )
        )
        metrics = [
            operator.customMetrics
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        assert sum(metric.get("numDroppedDuplicateRows", 0) for metric in metrics) < 100
    assert collect_sorted_tuples(table.read(spark), "id", "charge_id") == [
        (duplicate_event["id"], 1),
        (duplicate_event["id"], 2),
    ]


def test_stream_meters_reported_usage_with_duplicate_json_keys(spark, rig):
    usage_json = '{"total_tokens":1,"total_tokens":2,"b":{"a":{"x":1,"x":2}},"prompt_tokens":1000,"completion_tokens":500}'
    call_log = rig.segments(schemas.API_CALL, "calls")
    call_log.append(calls(spark, make_call(response=f'{{"usage":{usage_json}}}')))
    drain_stream(
        ingest.start_metering(
            call_log.read_stream(spark), default_rate_card(spark), rig.topic, rig.run
        )
    )
    assert collect_sorted_tuples(
        decode_events(rig.topic.read(spark)), "input_tokens", "output_tokens"
    ) == [(1000, 500)]


def test_stream_preserves_string_fields_with_duplicate_json_keys(spark, rig):
    topic = rig.segments(schemas.MESSAGE, "messages")
    table = rig.table(schemas.INGESTED_EVENT)
    topic.append(
        make_messages_df(
            spark,
            *(
                message(payload, i)
                for i, payload in enumerate(TEAMS_BY_DUPLICATE_KEY_PAYLOAD)
            ),
        )
    )
    await_queries(
        start_stream(
            spark,
            table.stream_writer(events_from_messages(topic.read_stream(spark))),
            rig.run,
            "events",
        )
    )
    assert collect_sorted_tuples(table.read(spark), "topic_offset", "team") == list(
        enumerate(TEAMS_BY_DUPLICATE_KEY_PAYLOAD.values())
    )


@pytest.mark.parametrize("hot_from_start", [True, False])
def test_hot_key_is_salted_across_tasks_and_fully_matched_across_restarts(
    spark, rig, hot_from_start
):
    table = rig.table(schemas.CHARGE_MATCH)
    charges_table = rig.segments(schemas.PROVIDER_CHARGE, "charges")
    events_table = rig.segments(schemas.STORED_EVENT, "events")
    event_ids = {0: [], 9: []}
    charge_ids = {0: [], 9: []}
    for run_index, day in enumerate([0, 0, 9]):
        new_events = [event(day * DAY, request_id="hot") for _ in range(40)]
        new_charges = [
            {
                "charge_id": 9 * run_index + i,
                "request_id": "hot",
                "charged_at": utc_ts(day * DAY),
            }
            for i in range(6)
        ]
        events_table.append(make_raw_df(spark, *new_events))
        charges_table.append(make_df(spark, schemas.PROVIDER_CHARGE, new_charges))
        event_ids[day] += [row["id"] for row in new_events]
        charge_ids[day] += [row["charge_id"] for row in new_charges]
        if run_index or hot_from_start:
            charges.record_hot_key_salt_rules(
                events_table.read(spark),
                charges_table.read(spark),
                rig.run,
                rows_per_task=5,
            )
        await_queries(
            charges.start_charge_match(
                events_table.read_stream(spark),
                charges_table.read_stream(spark),
                table,
                rig.run,
            )
        )

    matches_df = table.read(spark)
    assert collect_sorted_tuples(matches_df, "id", "charge_id") == [
        (i, c) for day in event_ids for i in event_ids[day] for c in charge_ids[day]
    ]
    task_counts = dict(
        collect_sorted_tuples(
            matches_df.groupBy("charge_id").agg(
                F.count_distinct("_metadata.file_path").alias("tasks")
            )
        )
    )
    assert task_counts[charge_ids[9][0]] > 2 and (task_counts[0] > 2) == hot_from_start
