from datetime import timedelta

import pytest
from pytest import approx

from tests.building import (
    DAY,
    HOUR,
    naive_ts,
    event,
    make_hourly_events,
    make_staged_df,
    make_raw_df,
)
from tests.comparing import (
    assert_same_rows,
    collect_single_row,
    collect_dicts,
    collect_sorted_tuples,
)
from usage_ledger.operators import marts, quality, reports
from usage_ledger.operators.staging import stage_events
from usage_ledger.queries import marts as queries

NULL_MEASURES = dict.fromkeys(
    ["input_tokens", "output_tokens", "cost_usd", "latency_ms"]
)


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(
        spark,
        event(
            1.999,
            id=1,
            team=" Data ",
            user_id="Ada",
            feature="search",
            model="GPT-4o",
            latency_ms=499.99,
        ),
        event(60, id=2, latency_ms=500.0),
        event(
            HOUR,
            id=3,
            user_id="bo",
            input_tokens=2000,
            output_tokens=1000,
            cost_usd=0.015,
            latency_ms=2000.0,
        ),
        event(
            HOUR + 1,
            id=4,
            user_id=None,
            input_tokens=400,
            output_tokens=100,
            cost_usd=0.002,
            latency_ms=2000.01,
        ),
        event(
            DAY,
            id=5,
            input_tokens=400,
            output_tokens=None,
            cost_usd=0.001,
            latency_ms=None,
        ),
        event(None, id=6, cost_usd=9.0),
        event(0, id=7, team=None, model="o1", **NULL_MEASURES),
    )


def test_staging_drops_null_timestamps_and_normalizes_fields(raw):
    rows = {row["id"]: row for row in collect_dicts(stage_events(raw))}
    assert sorted(rows) == [1, 2, 3, 4, 5, 7]
    assert [rows[1][name] for name in ("team", "model", "event_at")] == [
        "data",
        "gpt-4o",
        naive_ts(1),
    ]
    assert [rows[4][name] for name in ("user_id", "event_hour", "event_date")] == [
        None,
        naive_ts(HOUR),
        naive_ts(0),
    ]
    assert [rows[7][name] for name in ("team", *NULL_MEASURES)] == [None, 0, 0, 0, 0]


def test_daily_cost(raw):
    latest_row, top_cost_row, null_team_row = collect_dicts(
        marts.order_daily(marts.daily_team_cost(stage_events(raw)))
    )
    assert top_cost_row == {
        "event_date": naive_ts(0),
        "team": "data",
        "model": "gpt-4o",
        "provider": "openai",
        "call_count": 4,
        "total_cost_usd": 0.032,
        "avg_cost_per_call": 0.008,
        "total_input_tokens": 4400,
        "total_output_tokens": 2100,
        "avg_latency_ms": 1250,
        "min_latency_ms": 499.99,
        "max_latency_ms": 2000.01,
        "unique_users": 2,
        "unique_features": 2,
        "fast_response_cost_usd": 0.0075,
        "slow_response_cost_usd": 0.002,
    }
    assert (latest_row["event_date"], latest_row["fast_response_cost_usd"]) == (
        naive_ts(DAY),
        0.001,
    )
    assert null_team_row["team"] is None


def test_efficiency_sorts_model_without_output_tokens_last(raw):
    efficiency_df = marts.order_efficiency(marts.model_efficiency(stage_events(raw)))
    columns = [
        "model",
        "total_calls",
        "cost_per_1k_output_tokens",
        "tokens_per_second",
        "teams_using_model",
    ]
    assert [tuple(row) for row in efficiency_df.select(columns).collect()] == [
        ("gpt-4o", 5, 0.015714, 420, 1),
        ("o1", 1, None, None, 0),
    ]


def test_anomalies_exclude_null_team_and_sort_latest_hour_first(raw):
    anomalies = collect_dicts(
        marts.order_anomalies(marts.cost_anomalies(stage_events(raw)))
    )
    assert [row["cost_ratio"] for row in anomalies] == [0.09, 1.55, 1.36]
    assert [row["is_anomaly"] for row in anomalies] == [False] * 3


@pytest.mark.parametrize(
    ("costs", "stddev", "ratio", "flagged"),
    [
        ([1, 1, 1, 1, 1, 10], approx(3.674235), 4.0, True),
        ([1, 1, 1, 1, 100], approx(44.274146), 4.81, False),
        ([0, 0, 0, 0, 1, 5], approx(2), 5.0, False),
        ([2, 2, 2, 2, 2, 2], 0, 1.0, False),
        ([5], None, 1.0, False),
        ([0, 0], 0, None, False),
    ],
)
def test_anomaly_metrics_for_latest_hour(spark, costs, stddev, ratio, flagged):
    latest_row = collect_dicts(
        marts.order_anomalies(
            marts.cost_anomalies(make_staged_df(spark, *make_hourly_events(*costs)))
        )
    )[0]
    assert (
        latest_row["stddev_hourly_cost"],
        latest_row["cost_ratio"],
        latest_row["is_anomaly"],
    ) == (stddev, ratio, flagged)


def test_null_cost_ratio_sorts_first_within_hour(spark):
    events_df = make_staged_df(
        spark, event(team="paying"), event(team="unpaid", cost_usd=0.0)
    )
    assert [
        row["team"]
        for row in collect_dicts(marts.order_anomalies(marts.cost_anomalies(events_df)))
    ] == ["unpaid", "paying"]


def test_precomputed_baseline_matches_window_baseline(raw):
    hourly_df = marts.hourly_cost(stage_events(raw))
    windowed_df = marts.attach_baseline(hourly_df)
    assert_same_rows(
        marts.attach_baseline(hourly_df, marts.cost_baseline(hourly_df)).select(
            windowed_df.columns
        ),
        windowed_df,
    )


def test_alert_expires_when_hour_start_is_outside_lookback(spark):
    events = make_hourly_events(1, 1, 1, 1, 1, 10) + make_hourly_events(
        0, 0, 0, 0, 0, 10, team="ops"
    )
    anomalies_df = marts.cost_anomalies(make_staged_df(spark, *events))

    def get_alerted_teams(*time_args):
        return [
            row["team"]
            for row in collect_dicts(
                reports.order_alerts(reports.recent_anomalies(anomalies_df, *time_args))
            )
        ]

    assert (
        get_alerted_teams(naive_ts(6 * HOUR))
        == get_alerted_teams(naive_ts(0))
        == get_alerted_teams(naive_ts(7 * HOUR), timedelta(hours=2))
        == ["ops", "data"]
    )
    assert get_alerted_teams(naive_ts(6 * HOUR + 1)) == get_alerted_teams() == []
    assert collect_single_row(
        reports.anomaly_count(reports.recent_anomalies(anomalies_df))
    ) == {"anomaly_count": 0}


def test_report_weights_daily_rows_equally(raw):
    report_df = reports.order_report(
        reports.team_cost_report(marts.daily_team_cost(stage_events(raw)))
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("data", 5, 0.033, 625),
        (None, 1, 0, 0),
    ]


def test_grand_total_sums_rounded_team_totals(spark):
    def compute_grand_total(*events):
        report_df = reports.team_cost_report(
            marts.daily_team_cost(make_staged_df(spark, *events))
        )
        return collect_single_row(reports.grand_total_cost(report_df))[
            "grand_total_usd"
        ]

    assert (
        compute_grand_total(
            event(team="a", cost_usd=0.0000005), event(team="b", cost_usd=0.0000005)
        )
        == 0.000002
    )
    assert compute_grand_total() == 0


def test_quality_suite_runs_twelve_checks_and_reports_failures(raw):
    events_df = stage_events(raw)
    results_df = quality.quality_suite(raw, marts.daily_team_cost(events_df))
    assert results_df.count() == 12
    assert collect_sorted_tuples(
        results_df.filter("should_error AND should_warn"),
        "relation",
        "column_name",
        "failures",
    ) == [
        ("daily", "team", 1),
        ("raw", "cost_usd", 1),
        ("raw", "team", 1),
        ("staged", "team", 1),
    ]
    assert collect_sorted_tuples(quality.null_violations(raw, "team"), "id") == [(7,)]


def test_uniqueness_check_fails_once_per_value_and_ignores_nulls(spark):
    duplicates_df = quality.duplicate_keys(
        make_raw_df(spark, *({"id": key} for key in [1, 1, 1, 2, None, None])), "id"
    )
    assert collect_sorted_tuples(duplicates_df) == [(1, 3)]
    assert collect_single_row(quality.summarise_violations(duplicates_df)) == {
        "failures": 1,
        "should_warn": True,
        "should_error": True,
    }


def test_views_are_queryable_by_default_and_custom_names(spark, raw):
    marts.register_views(raw, {"daily_team_cost": "team_days"})
    totals_sql = "SELECT (SELECT sum(call_count) FROM team_days), (SELECT sum(total_calls) FROM model_efficiency)"
    assert tuple(spark.sql(totals_sql).first()) == (6, 6)


def test_marts_reconcile_with_staged_total_and_daily_mart_is_sorted(spark, data_dir):
    staged_total = sum(
        row["cost_usd"] for row in collect_dicts(queries.stage_events(spark, data_dir))
    )
    daily_rows = collect_dicts(queries.daily_team_cost(spark, data_dir))
    efficiency_rows = collect_dicts(queries.model_efficiency(spark, data_dir))
    assert sum(row["total_cost_usd"] for row in daily_rows) == approx(staged_total)
    assert sum(row["total_cost_usd"] for row in efficiency_rows) == approx(staged_total)
    sort_keys = [(row["event_date"], row["total_cost_usd"]) for row in daily_rows]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_daily_mart_is_identical_after_repartitioning(spark, data_dir):
    events_df = queries.stage_events(spark, data_dir)
    assert collect_sorted_tuples(
        marts.daily_team_cost(events_df.repartition(11))
    ) == collect_sorted_tuples(marts.daily_team_cost(events_df))
