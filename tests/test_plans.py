"""Test the multi-step jobs: the quality gate, idempotent reruns and failure recovery."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.building import (
    DAY,
    HOUR,
    naive_ts,
    make_call,
    calls,
    event,
    make_hourly_events,
    message,
    make_messages_df,
    make_staged_df,
    make_raw_df,
)
from tests.comparing import assert_same_rows, collect_single_row, collect_sorted_tuples
from usage_ledger.operators.marts import daily_team_cost
from usage_ledger.operators.pricing import default_rate_card
from usage_ledger.operators.quality import Check
from usage_ledger.plans import incremental, repair, scheduled
from usage_ledger.plans.refresh import QualityCheckError, refresh_with_quality_gate
from usage_ledger.schemas import API_CALL
from usage_ledger.sources.tables import ParquetTable, SegmentedTable
from usage_ledger.sources.topics import FolderTopic
from usage_ledger.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"))


def test_quality_gate_publishes_all_outputs_on_success_and_withholds_reports_on_failure(
    spark, warehouse
):
    valid_events = make_hourly_events(1, 1, 1, 1, 1, 10)
    refresh = refresh_with_quality_gate(
        make_raw_df(spark, *valid_events),
        warehouse,
        naive_ts(6 * HOUR),
        store_staging=True,
    ).raise_if_failed()
    assert set(refresh.outputs) <= set(warehouse.register_views(spark))
    assert collect_sorted_tuples(refresh.summary()) == [
        ("cost_anomalies", "built", 6, 15, 0),
        ("daily_team_cost", "built", 1, 15, 0),
        ("model_efficiency", "built", 1, 15, 0),
        ("quality_suite", "built", 12, None, 0),
        ("recent_anomalies", "built", 1, 10, 0),
        ("stage_events", "built", 6, 15, 0),
        ("team_cost_report", "built", 1, 15, 0),
    ]

    refresh = refresh_with_quality_gate(
        make_raw_df(spark, *valid_events, event(model=None)),
        warehouse,
        naive_ts(6 * HOUR),
    )
    assert refresh.failed_checks == (Check("staged", "model", "not_null"),)
    with pytest.raises(QualityCheckError, match="staged.model"):
        refresh.raise_if_failed()
    assert collect_sorted_tuples(refresh.summary().filter("status = 'withheld'")) == [
        ("recent_anomalies", "withheld", None, None, 1),
        ("team_cost_report", "withheld", None, None, 1),
    ]
    assert not {"stage_events", "recent_anomalies", "team_cost_report"} & set(
        warehouse.register_views(spark)
    )
    assert not spark.catalog.tableExists("team_cost_report")
    assert spark.table("stage_events").count() == 7


def test_each_row_is_kept_or_quarantined_exactly_once(spark, warehouse):
    duplicate_event = event()
    null_team_event = event(team=None)
    invalid_events = [
        event(cost_usd=None),
        event(event_ts=10**18),
        null_team_event,
        null_team_event,
    ]
    raw_df = make_raw_df(
        spark, event(team=""), event(None), *invalid_events, *[duplicate_event] * 25_001
    )
    refresh = repair.quarantine_and_refresh(raw_df, warehouse).raise_if_failed()
    reason_counts_df = (
        warehouse.table("quarantine").read(spark).groupBy("reason").count()
    )
    assert collect_sorted_tuples(reason_counts_df) == [
        ("duplicate_id", 25_000),
        ("impossible_time", 1),
        ("no_cost", 1),
        ("no_team", 2),
    ]
    assert collect_sorted_tuples(
        refresh.outputs["team_cost_report"], "team", "total_calls"
    ) == [("", 1), ("data", 1)]


def test_end_to_end_rerun_ingests_only_new_calls(spark, tmp_path, warehouse):
    call_log = SegmentedTable(str(tmp_path / "calls"), API_CALL)
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_and_count_calls():
        refresh = scheduled.run_end_to_end(
            call_log.read_stream(spark), default_rate_card(spark), topic, warehouse
        )
        return collect_single_row(
            refresh.raise_if_failed().outputs["team_cost_report"]
        )["total_calls"]

    call = make_call({"x-team": "Data"})
    call_log.append(calls(spark, call, call))
    assert run_and_count_calls() == run_and_count_calls() == 2
    call_log.append(calls(spark, make_call({"x-team": " data "})))
    assert run_and_count_calls() == 3


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    events = [event(0), event(DAY), event(1, user_id="bo"), event(2, latency_ms=None)]
    first_message, second_message, *late_messages = map(message, events)
    mart = incremental.merged_daily_cost_table(warehouse)
    incremental.merge_message_batch(
        make_messages_df(spark, first_message, second_message), warehouse
    )
    unaffected_files = mart.read(spark, [date(2024, 1, 2)]).inputFiles()

    assert incremental.merge_message_batch(
        make_messages_df(spark, second_message, *late_messages), warehouse
    ) == [date(2024, 1, 1)]
    version = mart.current(spark)
    assert (
        incremental.merge_message_batch(
            make_messages_df(spark, *late_messages), warehouse
        )
        == []
    )
    assert mart.current(spark) == version
    assert mart.read(spark, [date(2024, 1, 2)]).inputFiles() == unaffected_files
    assert_same_rows(mart.read(spark), daily_team_cost(make_staged_df(spark, *events)))


def test_merge_retry_recovers_from_partial_failure(spark, warehouse):
    batch_df = make_messages_df(spark, message(event()))
    with patch.object(ParquetTable, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        incremental.merge_message_batch(batch_df, warehouse)
    incremental.merge_message_batch(batch_df, warehouse)
    incremental.merge_message_batch(
        make_messages_df(spark, message(event())), warehouse
    )
    assert (
        collect_single_row(incremental.merged_daily_cost_table(warehouse).read(spark))[
            "call_count"
        ]
        == 2
    )


def test_each_message_is_accepted_or_dead_lettered_with_original_payload(
    spark, warehouse
):
    accepted_table = warehouse.table("accepted")
    dead_letter_table = warehouse.table("letters")
    # The payloads are synthetic and deliberately corrupted.
    messages_df = make_messages_df(
        spark,
        message(event(team="", feature=None)),
        message(b"\xff{"),
        message(None),
        message("{}"),
    )
    repair.route_messages(messages_df, accepted_table, dead_letter_table)
    assert collect_sorted_tuples(accepted_table.read(spark), "team", "event_at") == [
        ("", naive_ts(0))
    ]
    rejected_rows = collect_sorted_tuples(
        dead_letter_table.read(spark), "reason", "payload"
    )
    assert rejected_rows == [
        ("empty", None),
        ("no_time", b"{}"),
        ("not_object", b"\xff{"),
    ]


def test_backfill_does_not_propagate_filled_teams_and_is_idempotent(spark, warehouse):
    table = warehouse.table("events", day_of="event_at")
    history = [
        event(0, id=1, team="old"),
        event(0, id=2, team=None),
        event(0, id=3, team="new"),
        event(7 * DAY, id=4, team="unknown"),
        event(7 * DAY + 1, id=5, team=""),
        event(0, id=6, user_id="unknown"),
        event(1, id=7, user_id="unknown", team=None),
    ]
    repair.store_for_repair(make_staged_df(spark, *history, history[1]), table)
    expected = [(2, "new", 3), (4, "new", 3), (5, None, None), (7, None, None)]
    assert (
        collect_sorted_tuples(
            repair.backfill_attribution(spark, table), "id", "filled_team", "source_id"
        )
        == expected
    )
    version = table.current(spark)
    assert (
        collect_sorted_tuples(
            repair.backfill_attribution(spark, table), "id", "filled_team", "source_id"
        )
        == expected
    )
    assert table.current(spark) == version
    teams = [team for _, team in collect_sorted_tuples(table.read(spark), "id", "team")]
    assert teams == ["old", "new", "new", "new", "", "data", None]


def test_backfill_rewrites_only_affected_partitions(spark, tmp_path):
    table = Warehouse(str(tmp_path)).table("attributed_events", day_of="event_at")
    repair.store_for_repair(
        make_staged_df(spark, event(0), event(DAY, team=None), event(2 * DAY)), table
    )
    folders_before = table.current(spark).folders
    repair.backfill_attribution(spark, table)
    assert [
        day
        for day, folder in table.current(spark).folders.items()
        if folder != folders_before[day]
    ] == ["2024-01-02"]
    assert collect_sorted_tuples(table.read(spark), "team") == [("data",)] * 3
