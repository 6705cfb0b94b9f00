"""Compare the skew-aware operators with plain windows and joins, on data where one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from usage_ledger.operators.joins import skew_join, join_null_safe, prepare_lookup
from usage_ledger.operators.ordered import (
    running_count,
    running_max,
    running_sum,
    with_previous_value,
    with_running_aggregates,
)


@pytest.fixture(params=[3, 40], ids=["few slices", "many slices"])
def rows(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", request.param)
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 11).cast("string")
    )
    return session.range(600).withColumns(
        {"key": key, "at": F.hash("id") % 5, "n": F.hash("id", "id") % 9}
    )


@pytest.mark.parametrize(
    "every", [1, 97], ids=["every row has a value", "few rows have a value"]
)
def test_previous_value_matches_window_function(rows, every):
    value = F.when(F.col("id") % every == 0, F.struct("id", "n"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "previous", F.last(value, ignorenulls=True).over(preceding_window)
    )
    actual_df = with_previous_value(rows, "previous", value, ["key"], ["at", "id"])
    assert_same_rows(
        *(
            df.select("id", "previous.n", F.col("previous.id").alias("from"))
            for df in (actual_df, expected_df)
        )
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per group", "whole table"])
def test_running_aggregates_match_window_functions(rows, keys):
    order_by = [F.desc("at"), F.asc("id")]
    running_window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = rows.withColumns(
        {
            "rank": F.count("*").over(running_window),
            "total": F.sum("n").over(running_window),
            "most": F.max("n").over(running_window),
        }
    )
    aggregates = {
        "rank": running_count(),
        "total": running_sum("n"),
        "most": running_max("n"),
    }
    assert_same_rows(
        with_running_aggregates(rows, aggregates, order_by, keys), expected_df
    )


def test_hot_key_is_spread_across_partitions(spark):
    single_key_df = spark.range(4_000).withColumn("key", F.lit("hot"))
    result_df = with_previous_value(
        single_key_df, "previous", F.col("id"), ["key"], ["id"]
    ).filter("previous IS NOT NULL")
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 1_500


def test_lookup_is_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = session.range(100).select(F.nullif("id", F.lit(0)).alias("key"))
    for max_bytes, expect_broadcast in ((10_000, True), (100, False)):
        joined_df = join_null_safe(keys_df, prepare_lookup(keys_df, max_bytes), ["key"])
        assert len(joined_df.collect()) == 100
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == expect_broadcast


def test_skew_join_matches_inner_join(rows):
    lookup_df = rows.filter("key <> '3'").groupBy("key").agg(F.min("id").alias("first"))
    assert_same_rows(
        skew_join(rows, lookup_df, "key", hot_keys=3), rows.join(lookup_df, "key")
    )
