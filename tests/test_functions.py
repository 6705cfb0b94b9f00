from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.building import naive_ts
from tests.comparing import collect_single_row, collect_sorted_tuples
from usage_ledger.functions.json_values import with_json_object
from usage_ledger.functions.names import clean_name, is_known
from usage_ledger.functions.numeric import round_numeric, divide_half_up, sum_usd
from usage_ledger.functions.stats import exceeds_limit, mean_usd, spread, upper_limit
from usage_ledger.functions.times import (
    day_start,
    fixed_interval,
    from_epoch_millis,
    hour_start,
    instant,
    month_start,
    week_start,
)


def evaluate_columns(spark, *columns):
    return list(
        collect_single_row(
            spark.range(1).select(
                *(column.alias(f"c{n}") for n, column in enumerate(columns))
            )
        ).values()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_usd_is_exact_regardless_of_partitioning(spark, partitions):
    costs_df = spark.range(0, 1_000, 1, partitions).select(F.lit(0.1).alias("cost_usd"))
    assert costs_df.agg(sum_usd()).first()[0] == 100.0


def test_round_numeric_rounds_half_away_from_zero_despite_float_error(spark):
    numbers = [
        F.lit(1.005),
        F.lit(-1.005),
        F.lit(1.0049999),
        F.lit(0.145) * 100 / 100,
        F.lit(None).cast("double"),
    ]
    assert evaluate_columns(
        spark, *(round_numeric(number, 2) for number in numbers)
    ) == [1.01, -1.01, 1.0, 0.15, None]


def test_integer_division_rounds_half_away_from_zero(spark):
    pairs = [
        (5, 2),
        (-5, 2),
        (5, -2),
        (-5, -2),
        (4, 3),
        (1, 0),
        (10**30 + 10**15 // 2, 10**15),
    ]
    quotients = (
        divide_half_up(F.lit(Decimal(numerator)), F.lit(Decimal(denominator)))
        for numerator, denominator in pairs
    )
    assert evaluate_columns(spark, *quotients) == [3, -3, -3, 3, 1, None, 10**15 + 1]


def test_stddev_is_zero_for_equal_values_and_null_for_a_single_value(spark):
    costs_df = spark.range(0, 999, 1, 7).select(
        (F.col("id") == 0).alias("alone"), F.lit(0.1).alias("cost")
    )
    assert collect_sorted_tuples(costs_df.groupBy("alone").agg(spread("cost"))) == [
        (False, 0.0),
        (True, None),
    ]


@pytest.mark.parametrize("unit", [1.0, 0.1, 0.00000007, 1234.56789])
def test_cost_equal_to_upper_limit_does_not_exceed_it(spark, unit):
    """The mean is 1 unit and the standard deviation is 2, so the last cost has a z-score of exactly 2."""
    costs_df = spark.range(1).select(
        F.explode(F.lit([round(n * unit, 8) for n in (0, 0, 0, 0, 1, 5)])).alias("cost")
    )
    assert (
        costs_df.agg(
            exceeds_limit(
                F.max("cost"), upper_limit(mean_usd("cost"), spread("cost"), 2)
            )
        ).first()[0]
        is False
    )


def test_clean_name_only_trims_spaces_and_lowercases(spark):
    names = [" Data  ", "ÉQUIPE ПОИСК", "a\t", " a", "   ", None]
    cleaned = evaluate_columns(
        spark, *(clean_name(F.lit(name).cast("string")) for name in names)
    )
    assert cleaned == ["data", "équipe поиск", "a\t", " a", "", None]


def test_is_known_rejects_null_empty_and_unknown(spark):
    names = ["data", "", "unknown", None]
    assert evaluate_columns(
        spark, *(is_known(F.lit(name).cast("string")) for name in names)
    ) == [True, False, False, False]


def test_time_buckets_use_utc_regardless_of_session_time_zone(spark):
    timestamp = instant(naive_ts(6 * 86_400 + 59 * 60))
    buckets = evaluate_columns(
        spark,
        hour_start(timestamp),
        day_start(timestamp),
        week_start(timestamp),
        month_start(timestamp),
    )
    assert buckets == [
        naive_ts(6 * 86_400),
        naive_ts(6 * 86_400),
        date(2024, 1, 1),
        date(2024, 1, 1),
    ]


def test_fixed_interval_is_unaffected_by_dst_transitions(spark):
    before_dst = datetime(2025, 3, 8)
    week = timedelta(days=7, microseconds=1)
    later = instant(before_dst) + fixed_interval(week)
    earlier = instant(before_dst + week) - fixed_interval(week)
    assert evaluate_columns(spark, later, earlier) == [before_dst + week, before_dst]


def test_from_epoch_millis_truncates_to_seconds_and_returns_null_on_overflow(spark):
    millis = [1_704_067_201_999, 2**63 - 1, -(2**63) + 1]
    assert evaluate_columns(
        spark, *(from_epoch_millis(F.lit(value)) for value in millis)
    ) == [naive_ts(1), None, None]


def test_accepts_only_a_single_complete_json_object(spark):
    # The rejected inputs are synthetic and include intentionally malformed JSON.
    accepted = ['{"a": 1}', ' {"a": 1}\n', "{}", '{"a": "text"}', '{"a": 2, "a": 1}']
    rejected = [
        "",
        "null",
        "7",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1} x',
    ]
    rejected += ['{"a": 1}{"a": 2}', '{"a": 1},{"a": 2}', '{"a": 1}]', '{"a": 1}]} x']
    input_df = spark.range(1).select(
        F.explode(F.lit(accepted + rejected)).alias("text")
    )
    parsed_df = with_json_object(input_df, "doc", "text", "struct<a int>")
    assert dict(
        collect_sorted_tuples(parsed_df.filter("doc IS NOT NULL"), "text", "doc.a")
    ) == dict(zip(accepted, [1, 1, None, None, 1]))
