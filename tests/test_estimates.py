"""Tests that compare sketch and sample estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F
from pytest import approx

from tests.building import DAY, event, make_staged_df, make_raw_df
from tests.comparing import fetch_duckdb_dicts, collect_dicts, collect_sorted_tuples
from usage_ledger.analytics import billing, latency, users
from usage_ledger.queries import monitoring, spend
from usage_ledger.queries.common import read_staged_events
from usage_ledger.queries.specification import load_reference_sql


def test_approx_active_users_are_close_to_exact_counts(spark, data_dir):
    users_by_team_day = defaultdict(set)
    for row in fetch_duckdb_dicts(data_dir, load_reference_sql("stage_events")):
        users_by_team_day[row["team"], row["event_date"]].add(row["user_id"])
    estimates = collect_dicts(spend.approx_active_users(spark, data_dir))
    assert len(estimates) == len(users_by_team_day)
    for row in estimates:
        for days in (1, 7, 30):
            daily_users = (
                users_by_team_day.get(
                    (row["team"], row["event_date"] - timedelta(days=lag)), ()
                )
                for lag in range(days)
            )
            assert row[f"users_{days}d"] == approx(
                len(set().union(*daily_users) - {None}), rel=0.05, abs=2
            )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = (
        make_staged_df(spark, event(0), event(6 * DAY), event(7 * DAY))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(50_000))))
        .withColumn("user_id", F.concat_ws("-", "id", "number"))
    )
    sketches_df = users.daily_user_sketches(events_df)
    assert (
        sketches_df.agg(F.max(F.octet_length("users"))).first()[0]
        < 2**users.HLL_LG_CONFIG_K + 100
    )
    weekly_users = [
        count
        for _, count in collect_sorted_tuples(
            users.approx_active_users(sketches_df), "event_date", "users_7d"
        )
    ]
    assert weekly_users == approx([50_000, 100_000, 100_000], rel=0.03)


def test_active_users_count_empty_user_id_but_not_null(spark):
    sketches_df = users.daily_user_sketches(
        make_staged_df(spark, event(user_id=" "), event(team=None, user_id=None))
    )
    assert collect_sorted_tuples(
        users.approx_active_users(sketches_df), "team", "calls", "users_30d"
    ) == [(None, 1, 0), ("data", 1, 1)]


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """SELECT lower(trim(provider, ' ')) AS provider, lower(trim(model, ' ')) AS model, latency_ms
               FROM inference_events WHERE event_ts NOTNULL AND latency_ms NOTNULL"""
    latencies_by_group = defaultdict(list)
    for row in fetch_duckdb_dicts(data_dir, query):
        for key in (
            ("model", row["provider"], row["model"]),
            ("provider", row["provider"], None),
            ("all", None, None),
        ):
            latencies_by_group[key].append(row["latency_ms"])
    estimates = collect_dicts(monitoring.approx_latency_quantiles(spark, data_dir))
    assert len(estimates) == len(latencies_by_group)
    for row in estimates:
        values = sorted(latencies_by_group[row["level"], row["provider"], row["model"]])
        assert row["calls"] == len(values)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_ms"]
            assert (
                bisect_left(values, estimate) / len(values) <= percentile / 100 + 0.005
            )
            assert (
                bisect_right(values, estimate) / len(values) >= percentile / 100 - 0.005
            )


def test_quantile_rollup_distinguishes_null_keys_from_subtotals(spark):
    complete_events = [
        event(model=" GPT-4o", latency_ms=value) for value in (-1.0, 0.0, 30.0)
    ]
    events_with_nulls = [
        event(model=None, latency_ms=40.0),
        event(provider=None, latency_ms=5.0),
    ]
    events_with_nulls += [event(latency_ms=None), event(None)]
    assert collect_sorted_tuples(
        latency.approx_latency_quantiles(
            make_raw_df(spark, *complete_events, *events_with_nulls)
        )
    ) == [
        ("all", None, None, 5, 5, 40, 40),
        ("model", None, "gpt-4o", 1, 5, 5, 5),
        ("model", "openai", None, 1, 40, 40, 40),
        ("model", "openai", "gpt-4o", 3, 0, 30, 30),
        ("provider", None, None, 1, 5, 5, 5),
        ("provider", "openai", None, 4, 0, 40, 40),
    ]


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    calls_df = spark.range(0, 400_000, 1, 300).select(
        "*",
        *(
            F.lit(value).alias(name)
            for name, value in event().items()
            if name not in ("id", "latency_ms")
        ),
    )
    estimates_df = latency.approx_latency_quantiles(
        calls_df.withColumn("latency_ms", F.col("id").cast("double"))
    )
    assert (
        collect_sorted_tuples(estimates_df, "p50_ms", "p90_ms", "p99_ms")
        == [approx((200_000, 360_000, 396_000), abs=2_000)] * 3
    )


def test_exact_percentiles_use_nearest_rank_and_ignore_null_latencies(spark):
    latencies = [-5.0, 0.0, *(1_000 + n / 100 for n in range(97)), 9_000.0, None]
    events_df = make_raw_df(spark, *(event(latency_ms=value) for value in latencies))
    percentiles_df = latency.latency_percentiles(events_df, (1, 2, 50, 99, 100))
    assert collect_sorted_tuples(percentiles_df.drop("event_date", "model")) == [
        (100, -5, 0, 1_000.47, 1_000.96, 9_000, 9_000, 0.01)
    ]


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark, data_dir):
    events_df = read_staged_events(spark, data_dir)
    rows = fetch_duckdb_dicts(data_dir, load_reference_sql("stage_events"))
    costs = {row["id"]: row["cost_usd"] for row in rows if row["cost_usd"] > 0}
    total_cost = sum(costs.values())
    expected_probs = {
        key: min(1, 500 * cost / total_cost) for key, cost in costs.items()
    }

    sample = collect_dicts(spend.audit_sample(spark, data_dir))
    sampled_probs = {row["id"]: row["inclusion_probability"] for row in sample}
    assert (
        len(sample)
        == len(sampled_probs)
        == approx(sum(expected_probs.values()), abs=110)
    )
    assert sampled_probs == approx({key: expected_probs[key] for key in sampled_probs})
    assert {key for key, prob in expected_probs.items() if prob == 1} <= set(
        sampled_probs
    )
    assert sum(row["weighted_cost_usd"] for row in sample) == approx(
        total_cost, rel=0.22
    )

    assert {
        key
        for (key,) in collect_sorted_tuples(
            billing.audit_sample(events_df.union(events_df).repartition(7)), "id"
        )
    } == set(sampled_probs)
    assert {
        key
        for (key,) in collect_sorted_tuples(
            billing.audit_sample(events_df, seed=2), "id"
        )
    } != set(sampled_probs)


def test_audit_sample_deduplicates_and_includes_only_paid_calls(spark):
    expensive_event = event(id=1, cost_usd=99.0, team=None)
    unpaid_events = [event(cost_usd=cost) for cost in (0.0, -5.0, None)]
    events_df = make_staged_df(
        spark,
        expensive_event,
        expensive_event,
        event(id=2, cost_usd=1.0),
        event(None),
        *unpaid_events,
    )
    sample = collect_sorted_tuples(
        billing.audit_sample(events_df),
        "id",
        "team",
        "inclusion_probability",
        "weighted_cost_usd",
    )
    assert sample == [(1, None, 1, 99), (2, "data", 1, 1)]
