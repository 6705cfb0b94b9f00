"""Test the ML models against brute-force results, on held-out data, and for data leakage."""

from collections import Counter, defaultdict
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.building import (
    DAY,
    HOUR,
    naive_ts,
    make_call,
    calls,
    event,
    make_staged_df,
    make_raw_df,
)
from tests.comparing import (
    assert_same_rows,
    fetch_duckdb_dicts,
    collect_single_row,
    collect_dicts,
    collect_sorted_tuples,
)
from usage_ledger.functions.times import instant
from usage_ledger.models.attribution import team_attribution_model
from usage_ledger.models.forecast import spend_forecast
from usage_ledger.models.latency import latency_model, slow_model_hours
from usage_ledger.models.segments import user_segments
from usage_ledger.models.tokens import precall_token_estimate
from usage_ledger.models.unusual import unusual_usage
from usage_ledger.operators.pricing import default_rate_card
from usage_ledger.queries import learning
from usage_ledger.queries.common import LAST_WEEK, read_staged_events
from usage_ledger.queries.specification import load_reference_sql

MISSING_NAME_VALUES = (None, "", "unknown")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def traffic(request, data_root) -> str:
    return str(data_root / request.param)


def test_latency_model_matches_numpy_least_squares(spark, data_dir):
    valid_events_sql = """SELECT lower(trim(model, ' ')) AS model, input_tokens, output_tokens, latency_ms FROM inference_events
                WHERE event_ts NOTNULL AND model NOTNULL AND input_tokens + output_tokens NOTNULL AND latency_ms > 0"""
    rows_by_model = defaultdict(list)
    for row in fetch_duckdb_dicts(data_dir, valid_events_sql):
        rows_by_model[row["model"]].append(
            [1, row["input_tokens"], row["output_tokens"], row["latency_ms"]]
        )
    fits = {
        model: fit
        for model, *fit in collect_sorted_tuples(
            learning.latency_model(spark, data_dir)
        )
    }
    assert set(fits) == {
        model for model, rows in rows_by_model.items() if len(rows) >= 30
    }
    for model, fit in fits.items():
        features = np.array(rows_by_model[model])[:, :3]
        target = np.array(rows_by_model[model])[:, 3]
        coefficients = np.linalg.lstsq(features, target)[0]
        r_squared = 1 - np.var(target - features @ coefficients) / np.var(target)
        assert fit == approx(
            [len(target), *coefficients, r_squared], rel=1e-8, abs=1e-10
        )


def test_latency_model_handles_constant_and_collinear_columns(spark):
    generators = {
        "constant output": lambda n: (n, 7, 100.0 + 2 * n),
        "constant latency": lambda n: (n, n * n, 0.1),
        "dependent": lambda n: (1_000_003 * n, 3 * n + 1, 5.0 + n % 4),
        "no counts": lambda n: (5, 5, 1.0 + n % 2),
    }
    events = [
        event(
            model=model,
            **dict(
                zip(
                    ("input_tokens", "output_tokens", "latency_ms"),
                    generate(n),
                    strict=True,
                )
            ),
        )
        for model, generate in generators.items()
        for n in range(30)
    ]
    assert collect_sorted_tuples(
        latency_model(make_raw_df(spark, *events, event(model="rare")).repartition(3))
    ) == [
        ("constant latency", 30, approx(0.1), 0, 0, None),
        ("constant output", 30, approx(100), approx(2), 0, approx(1)),
        ("dependent", 30, None, None, None, None),
        ("no counts", 30, 1.5, 0, 0, 0),
    ]


def test_slow_model_hours_distinguishes_slowdown_from_long_responses(spark):
    def make_events_for_hour(hour, output_tokens, slowdown=1, num_calls=5):
        token_counts = [output_tokens + n for n in range(num_calls)]
        return [
            event(
                hour * HOUR,
                output_tokens=tokens,
                latency_ms=slowdown * (200.0 + 10 * tokens),
            )
            for tokens in token_counts
        ]

    events = [
        row for hour in range(200) for row in make_events_for_hour(hour, 50 + hour)
    ]
    events += (
        make_events_for_hour(300, 5_000)
        + make_events_for_hour(301, 100, slowdown=3)
        + make_events_for_hour(302, 100, 3, num_calls=4)
    )
    slow_hour = collect_single_row(
        slow_model_hours(
            make_raw_df(
                spark, *events, event(model=None), event(None), event(latency_ms=-1.0)
            )
        )
    )
    assert (slow_hour["event_hour"], slow_hour["calls"], slow_hour["slowdown"]) == (
        naive_ts(301 * HOUR),
        5,
        approx(3, rel=0.03),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, traffic):
    forecast_rows = collect_dicts(learning.spend_forecast(spark, traffic))
    columns = ("forecast_usd", "actual_usd", "last_week_usd")
    forecast, actual, last_week = (
        np.array([row[column] for row in forecast_rows]) for column in columns
    )
    assert len(forecast_rows) == 7 * len({row["team"] for row in forecast_rows})
    assert forecast.min() >= 0
    assert np.abs(forecast - actual).sum() < np.abs(last_week - actual).sum()
    assert 0.5 < forecast.sum() / last_week.sum() < 2


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    history = [
        event(day * DAY, cost_usd=1.0 if day % 7 >= 5 else 10.0) for day in range(28)
    ]
    future = [
        event(28 * DAY, cost_usd=500.0),
        event(29 * DAY, team="newcomer"),
        event(team=None),
    ]
    forecast_df = spend_forecast(
        make_staged_df(spark, *history, *future), naive_ts(28 * DAY).date()
    )
    _, forecast, actual, last_week = zip(
        *collect_sorted_tuples(forecast_df.drop("team")), strict=True
    )
    assert forecast == approx(last_week)
    assert (last_week, actual) == ((10, 10, 10, 10, 10, 1, 1), (500, 0, 0, 0, 0, 0, 0))


def test_forecast_tracks_steady_growth(spark):
    growth_df = make_staged_df(
        spark, *(event(day * DAY, id=day) for day in range(49))
    ).withColumn(
        "copy",
        F.explode(
            F.sequence(F.lit(1), F.round(500 * F.pow(F.lit(1.01), "id")).cast("int"))
        ),
    )
    for row in collect_dicts(spend_forecast(growth_df, naive_ts(42 * DAY).date())):
        assert row["forecast_usd"] == approx(row["actual_usd"], rel=0.005)


def test_attribution_beats_most_common_team_per_feature_baseline(spark, traffic):
    events = {
        row["id"]: row
        for row in fetch_duckdb_dicts(traffic, load_reference_sql("stage_events"))
    }
    teams_by_feature = defaultdict(Counter)
    train_ids = {
        event_id
        for event_id, row in events.items()
        if row["team"] not in MISSING_NAME_VALUES and row["event_at"].date() < LAST_WEEK
    }
    for event_id in train_ids:
        teams_by_feature[events[event_id]["feature"]][events[event_id]["team"]] += 1
    top_team_by_feature = {
        feature: teams.most_common(1)[0][0]
        for feature, teams in teams_by_feature.items()
    }

    predictions = collect_dicts(learning.team_attribution_model(spark, traffic))
    assert sorted(row["id"] for row in predictions) == sorted(set(events) - train_ids)
    assert all(
        0 <= row["confidence"] <= 1 and row["predicted_team"] not in MISSING_NAME_VALUES
        for row in predictions
    )
    test_rows = [row for row in predictions if row["split_name"] == "test"]
    error_count = sum(row["predicted_team"] != row["actual_team"] for row in test_rows)
    assert error_count < 0.6 * sum(
        top_team_by_feature.get(events[row["id"]]["feature"]) != row["actual_team"]
        for row in test_rows
    )


def test_attribution_does_not_leak_held_out_labels(spark, data_dir):
    events_df = read_staged_events(spark, data_dir)
    is_held_out = F.col("event_at") >= instant(LAST_WEEK)
    relabelled_df = events_df.withColumn(
        "team", F.when(is_held_out, "other").otherwise(F.col("team"))
    )
    expected_df, actual_df = (
        team_attribution_model(df, LAST_WEEK) for df in (events_df, relabelled_df)
    )
    assert_same_rows(
        expected_df.select("id", "predicted_team"),
        actual_df.select("id", "predicted_team"),
    )


def test_attribution_tracks_user_team_change(spark):
    history = [event(day * DAY, team="old" if day < 21 else "new") for day in range(28)]
    anonymous_event = event(id=-3, team=None, user_id=None, feature=None)
    unlabelled_events = [
        event(DAY, id=-1, team=None),
        event(40 * DAY, id=-2, team=""),
        anonymous_event,
    ]
    predictions_df = team_attribution_model(
        make_staged_df(spark, *history, *unlabelled_events), naive_ts(28 * DAY)
    )
    assert collect_sorted_tuples(predictions_df, "id", "predicted_team") == [
        (-3, "new"),
        (-2, "new"),
        (-1, "old"),
    ]
    assert (
        collect_single_row(
            team_attribution_model(
                make_staged_df(spark, unlabelled_events[0]), naive_ts(0)
            )
        )["predicted_team"]
        is None
    )


def test_token_estimates_beat_median_baseline(spark, traffic):
    reported_usage_sql = f"SELECT * FROM ({load_reference_sql('shared/metered_once')}) WHERE stated_input + stated_output NOTNULL"
    call_rows = fetch_duckdb_dicts(
        traffic,
        f"SELECT call_id, started_at, input_tokens, output_tokens FROM ({reported_usage_sql})",
    )
    train_rows = [row for row in call_rows if row["started_at"].date() < LAST_WEEK]
    estimates = collect_dicts(learning.precall_token_estimate(spark, traffic))
    assert len(estimates) == len(call_rows) - len(train_rows)
    for column, max_error_ratio in (("input_tokens", 0.2), ("output_tokens", 0.85)):
        train_median = median(row[column] for row in train_rows)
        mae = fmean(abs(row[f"predicted_{column}"] - row[column]) for row in estimates)
        assert mae < max_error_ratio * fmean(
            abs(train_median - row[column]) for row in estimates
        )


def test_token_estimates_respect_max_tokens_and_ignore_response(spark):
    def make_prompt_call(prompt_length, seconds, completion_tokens=200, **request):
        # Synthetic prompt of the given length.
        messages = [{"role": "user", "content": "a" * prompt_length}]
        response = {
            "usage": {
                "prompt_tokens": 3 + prompt_length // 2,
                "completion_tokens": completion_tokens,
            }
        }
        return make_call(
            request={"messages": messages, **request},
            response=response,
            seconds=seconds,
        )

    call_rows = [make_prompt_call(prompt_length, 0) for prompt_length in (10, 20, 40)]
    call_rows += [
        make_prompt_call(100_000, DAY, completion_tokens=1),
        make_prompt_call(0, DAY, max_tokens=64),
        make_call(request="{}", seconds=DAY),
    ]
    estimates_df = precall_token_estimate(
        calls(spark, *call_rows), default_rate_card(spark), naive_ts(DAY)
    )
    assert collect_sorted_tuples(
        estimates_df, "predicted_input_tokens", "predicted_output_tokens"
    ) == [
        (approx(3), 64),
        (approx(4), 200),
        (approx(50_003), 200),
    ]


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, traffic):
    profiles = np.array(
        collect_sorted_tuples(learning.user_segments(spark, traffic).drop("user_id"))
    )
    labels, points = profiles[:, 5].astype(int), np.log1p(
        np.maximum(profiles[:, :5] * [1, 1, 1, 1, 1000], 0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.55 * (points**2).sum()
    )


def test_segments_handle_fewer_distinct_profiles_than_clusters(spark):
    low_usage_events = [event(user_id=name) for name in ("ada", "bo", "unknown", None)]
    assert collect_sorted_tuples(
        user_segments(make_staged_df(spark, *low_usage_events)), "user_id", "segment"
    ) == [("ada", 0), ("bo", 0)]
    mixed_df = make_staged_df(
        spark,
        *low_usage_events,
        *(event(user_id="cy", cost_usd=-1.0) for _ in range(9)),
    )
    assert collect_sorted_tuples(user_segments(mixed_df), "user_id", "segment") == [
        ("ada", 0),
        ("bo", 0),
        ("cy", 1),
    ]


def test_unusual_usage_flags_leaked_key_and_runaway_client_but_not_busy_service(spark):
    rng = Random(3)

    def make_daily_events(
        user, day, num_calls, hours=range(9, 17), median_tokens=1_000, **fields
    ):
        token_counts = (
            int(median_tokens * rng.lognormvariate(0, 0.4)) for _ in range(num_calls)
        )
        event_times = (day * DAY + rng.choice(hours) * HOUR for _ in range(num_calls))
        return [
            event(
                next(event_times),
                user_id=user,
                input_tokens=tokens,
                cost_usd=tokens / 1e6,
                **fields,
            )
            for tokens in token_counts
        ]

    events = []
    for day in range(20):
        events += [
            row
            for user in range(30)
            for row in make_daily_events(f"u{user}", day, rng.randint(3, 12))
        ]
        events += make_daily_events("service", day, 300, hours=range(24))
    events += make_daily_events(
        "u1", 20, 10, hours=range(4), median_tokens=30_000, model="o1"
    )
    events += make_daily_events("u2", 20, 600, hours=[11])
    scores = collect_dicts(
        unusual_usage(make_staged_df(spark, *events)).orderBy(F.desc("score"))
    )
    assert {(row["user_id"], row["event_date"]) for row in scores[:2]} == {
        ("u1", naive_ts(20 * DAY)),
        ("u2", naive_ts(20 * DAY)),
    }
    assert scores[0]["is_unusual"] and scores[1]["is_unusual"]
    assert sum(row["is_unusual"] for row in scores) <= 5
    assert not any(row["is_unusual"] for row in scores if row["user_id"] == "service")
