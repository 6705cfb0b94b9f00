"""Tests for historical traffic analytics: alert backtesting, rate limit replay and model migration detection."""

from datetime import date
from fractions import Fraction
from random import Random
from statistics import mean, stdev

import pytest

from tests.building import (
    DAY,
    HOUR,
    naive_ts,
    event,
    message,
    make_messages_df,
    make_staged_df,
    make_raw_df,
    utc_ts,
)
from tests.comparing import collect_sorted_tuples
from usage_ledger.analytics.backtest import alert_backtest
from usage_ledger.analytics.migrations import model_migrations
from usage_ledger.analytics.rate_limits import flag_rejections, rate_limit_replay


def threshold(*costs: float):
    return pytest.approx(mean(costs) + 2 * stdev(costs))


def test_backtest_classifies_alerts_as_confirmed_retracted_or_missed_by_arrival_time(
    spark,
):
    def make_cost_message(
        team: str, hour: int, cost: float, arrival_hour: float | None = None
    ) -> dict:
        appended_at = utc_ts((hour if arrival_hour is None else arrival_hour) * HOUR)
        return message(event(hour * HOUR, team=team, cost_usd=cost)) | {
            "appended_at": appended_at
        }

    baseline = [0.1] * 7
    messages = [
        make_cost_message(team, hour, 0.1)
        for team in ("held", "outdone", "late", "huge", None)
        for hour in range(7)
    ]
    messages += [
        make_cost_message("held", 7, 4),
        make_cost_message(" Held", 7, 1, 9),
        make_cost_message("held", 20, 0.2, 7.9),
        make_cost_message(None, 7, 5),
    ]
    messages += [
        make_cost_message("outdone", 7, 5),
        make_cost_message("outdone", 0, 50, 8),
        make_cost_message("late", 7, 5, 8),
        make_cost_message("huge", 7, 1e12),
    ]
    assert collect_sorted_tuples(
        alert_backtest(make_messages_df(spark, *messages)).drop("model")
    ) == [
        (
            naive_ts(0),
            "outdone",
            "missed",
            0.1,
            None,
            50.1,
            threshold(*baseline[1:], 50.1, 5),
        ),
        (
            naive_ts(7 * HOUR),
            "held",
            "confirmed",
            4,
            threshold(*baseline, 4, 0.2),
            5,
            threshold(*baseline, 5, 0.2),
        ),
        (
            naive_ts(7 * HOUR),
            "huge",
            "confirmed",
            1e12,
            threshold(*baseline, 1e12),
            1e12,
            threshold(*baseline, 1e12),
        ),
        (naive_ts(7 * HOUR), "late", "missed", 0, 0.1, 5, threshold(*baseline, 5)),
        (
            naive_ts(7 * HOUR),
            "outdone",
            "retracted",
            5,
            threshold(*baseline, 5),
            5,
            threshold(*baseline[1:], 50.1, 5),
        ),
    ]


def test_rejected_calls_consume_no_tokens_and_bucket_state_carries_across_days(spark):
    def make_token_event(seconds: float, tokens: int, **fields) -> dict:
        return event(
            seconds, input_tokens=tokens, output_tokens=None, cost_usd=1.0, **fields
        )

    first_call = make_token_event(DAY - 1, 59_000)
    calls = [
        first_call,
        first_call,
        make_token_event(DAY - 1, 1_001),
        make_token_event(DAY - 1, 1_000, user_id=" Ada", team="other"),
    ]
    calls += [
        make_token_event(DAY, -5),
        make_token_event(DAY + 0.5, 1_501),
        make_token_event(DAY + 0.501, 1_501),
    ]
    calls += [
        make_token_event(0, 60_001, user_id="bob"),
        make_token_event(0, 10**6, user_id="Unknown"),
        make_token_event(None, 10**6),
    ]
    assert collect_sorted_tuples(rate_limit_replay(make_raw_df(spark, *calls))) == [
        ("ada", date(2024, 1, 1), 3, 3, 1, 1_001, 1, naive_ts(DAY - 1)),
        ("ada", date(2024, 1, 2), 3, 3, 1, 1_501, 1, naive_ts(DAY)),
        ("bob", date(2024, 1, 1), 1, 1, 1, 60_001, 1, naive_ts(0)),
    ]


@pytest.mark.parametrize(
    "rate, sizes",
    [(Fraction(1), [100]), (Fraction(2, 3), range(30)), (Fraction(0), [0, 0, 1])],
)
def test_rejections_match_sequential_token_bucket_for_hot_key_across_partitions(
    spark, rate, sizes
):
    rng = Random(0)
    rows = []
    buckets = {}
    expected = []
    for call_id in range(3_000):
        user_id = rng.choice(["hot"] * 12 + ["ada", "zoe"])
        event_ts = call_id // 2 * 9
        tokens = rng.choice(sizes)
        available_tokens, previous_ts = buckets.get(user_id, (500, event_ts))
        available_tokens = min(available_tokens + (event_ts - previous_ts) * rate, 500)
        buckets[user_id] = (
            available_tokens - tokens * (tokens <= available_tokens),
            event_ts,
        )
        rows.append((user_id, event_ts, call_id, tokens))
        expected.append((call_id, tokens > available_tokens))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 13)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    calls_df = session.createDataFrame(
        rows, "user_id string, event_ts long, id long, tokens long"
    )
    assert (
        collect_sorted_tuples(flag_rejections(calls_df, 500, rate), "id", "rejected")
        == expected
    )
    assert 0 < sum(rejected for _, rejected in expected) < len(expected)


def test_migration_selects_earliest_best_split_date_and_requires_minimum_gain(spark):
    def make_model_events(
        team: str, model: str | None, day: int, count: int, **fields
    ) -> list[dict]:
        return [
            event(day * DAY, team=team, model=model, **fields) for _ in range(count)
        ]

    calls = (
        make_model_events("moved", "b", 0, 10, cost_usd=2.0)
        + make_model_events("moved", "c", 0, 10)
        + make_model_events("moved", "x", 2, 1)
    )
    calls += make_model_events(
        "moved", "z", 5, 30, cost_usd=1.0, latency_ms=None
    ) + make_model_events("moved", None, 1, 99)
    calls += (
        make_model_events("few", "a", 0, 9) * 2
        + make_model_events("few", "b", 1, 9)
        + make_model_events("one day", "a", 0, 20)
    )
    calls += (
        make_model_events("large", "a", 0, 191)
        + make_model_events("large", "b", 1, 10)
        + make_model_events("one day", "b", 0, 20)
    )
    assert collect_sorted_tuples(model_migrations(make_staged_df(spark, *calls))) == [
        ("moved", date(2024, 1, 3), "b", "z", 10, 10, 30, 2, 1, 1000, 0)
    ]
