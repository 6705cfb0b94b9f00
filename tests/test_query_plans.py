"""Test physical plan properties that matter at scale but are not visible in results on small data."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from usage_ledger.models.backoff import on_each_rung, with_backoff_prediction
from usage_ledger.operators.codec import events_from_messages
from usage_ledger.operators.metering import meter_calls
from usage_ledger.plans.refresh import refresh_with_quality_gate
from usage_ledger.queries import catalog, marts, spend
from usage_ledger.queries.common import (
    read_call_log,
    model_rates,
    read_raw_events,
    read_topic_messages,
)
from usage_ledger.sources.warehouse import Warehouse


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def get_all_plans(query, spark, data_dir) -> str:
    """Return the executed plans of a query's checkpointed DataFrames and its final result."""
    with patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=DataFrame.checkpoint
    ) as checkpoint_spy:
        result_df = query(spark, data_dir)
    return "\n".join(
        get_final_plan(df)
        for df in [*(call.args[0] for call in checkpoint_spy.call_args_list), result_df]
    )


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def test_metering_avoids_shuffle_and_parses_each_body_once(spark, folder):
    session = spark.newSession()
    # Disable auto-broadcast to simulate a rate card with no statistics.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_final_plan(
        meter_calls(read_call_log(session, folder), model_rates(session, folder))
    )
    assert "hashpartitioning" not in plan
    assert plan.count("from_json") == 2
    assert "GreaterThanOrEqual(status,200)" in plan


def test_filters_on_decoded_fields_do_not_reparse_json(spark, folder):
    events_df = events_from_messages(read_topic_messages(spark, folder))
    assert (
        get_final_plan(
            events_df.filter(F.col("team").isNotNull() & (F.col("cost_usd") > 0))
        ).count("from_json")
        == 1
    )


def test_decoding_codegen_stays_well_below_jit_method_size_limit(spark, folder, capsys):
    events_from_messages(read_topic_messages(spark, folder)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000 / 2
    )


def test_anomaly_mart_scans_events_once_with_column_pruning(spark, folder):
    plan = get_final_plan(marts.cost_anomalies(spark, folder))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", columns)) == {
        "event_ts",
        "team",
        "model",
        "cost_usd",
        "latency_ms",
    }


def test_month_comparison_pushes_time_filter_down_to_scan(spark, folder):
    assert "GreaterThanOrEqual(event_ts," in get_final_plan(
        spend.spend_change_drivers(spark, folder)
    )


@pytest.mark.parametrize("name", ["top_users", "costliest_calls", "anomaly_drivers"])
def test_top_n_queries_apply_limit_before_shuffle(spark, folder, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_all_plans(catalog()[name], spark, folder)
    )


@pytest.mark.parametrize("name", ["costliest_calls", "heavy_spenders"])
def test_shared_aggregate_reuses_exchange(spark, folder, name):
    assert "ReusedExchange" in get_all_plans(catalog()[name], spark, folder)


def test_audit_sample_is_drawn_before_shuffle(spark, folder):
    plan = (
        spend.audit_sample(spark, folder)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.startswith("Aggregate")
    assert "xxhash64" in plan


@pytest.mark.parametrize(
    "name",
    ["retry_chains", "peak_concurrency", "spend_concentration", "user_cap_for_budget"],
)
def test_windows_over_large_inputs_are_partitioned_by_slice(spark, folder, name):
    windows = re.findall(
        r"\bWindow \[.*", get_all_plans(catalog()[name], spark, folder)
    )
    assert windows
    assert all("_slice" in window for window in windows)


@pytest.mark.parametrize("name", ["conversation_costs", "team_attribution_model"])
def test_avoids_cartesian_and_nested_loop_joins(spark, folder, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin",
        get_all_plans(catalog()[name], spark, folder),
    )


def test_aggregates_by_team_and_feature_before_rate_card_cross_join(spark, folder):
    plan = (
        spend.model_switch_savings(spark, folder)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("Join Cross") == 1
    assert re.search(r"Join Cross.*\n.*Aggregate \[team#\d+, feature#\d+\]", plan)


def test_coarse_backoff_levels_are_broadcast_when_fine_levels_are_too_large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    backoff_levels = [["user", "feature"], ["user"], ["feature"], ["model"], []]
    input_df = session.range(2_000).selectExpr(
        "id", "nullif(id % 500, 0) AS user", "id % 7 AS feature", "id % 3 AS model"
    )
    lookup_df = (
        on_each_rung(input_df.filter("id < 700"), backoff_levels)
        .groupBy("context")
        .agg(F.max("id").alias("answer"))
    )
    result_df = with_backoff_prediction(
        input_df, backoff_levels, lookup_df, max_broadcast_bytes=1_000
    )
    plan = get_final_plan(result_df)
    assert (
        plan.count("SortMergeJoin") + plan.count("ShuffledHashJoin"),
        plan.count("BroadcastHashJoin"),
    ) == (2, 2)
    assert not re.search(r"hashpartitioning\(_context_[23]", plan)
    assert sorted(result_df.select("id", "answer").collect()) == sorted(
        with_backoff_prediction(input_df, backoff_levels, lookup_df)
        .select("id", "answer")
        .collect()
    )


def test_quality_suite_shuffles_two_partial_counts_per_id(spark, folder):
    plan = get_final_plan(marts.quality_suite(spark, folder))
    (partial_aggregates,) = re.findall(
        r"HashAggregate\(keys=\[id#.*functions=\[(partial_.*?)\]", plan
    )
    assert partial_aggregates.count("partial_") == 2


def test_quality_suite_shuffles_ids_once_and_refresh_scans_events_five_times(
    spark, folder, tmp_path
):
    assert (
        get_final_plan(marts.quality_suite(spark, folder)).count(
            "Exchange hashpartitioning(id#"
        )
        == 1
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        summary_df = refresh_with_quality_gate(
            read_raw_events(spark, folder), Warehouse(str(tmp_path))
        ).summary()
    dfs = [summary_df, *(call.args[0]._df for call in write_spy.call_args_list)]
    plans = "".join(df._jdf.queryExecution().optimizedPlan().toString() for df in dfs)
    assert len(re.findall(r"Relation \[[^]]*\bevent_ts#", plans)) == 5
