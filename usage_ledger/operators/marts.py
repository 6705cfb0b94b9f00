"""The three marts built from staged events: daily cost, model efficiency and hourly anomalies.

Each uses partial aggregation to reduce the events before the shuffle. Windows run only on hourly
aggregates, so their size is bounded by the date range regardless of a team's traffic.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName
from usage_ledger.functions.numeric import (
    mean_ms,
    round_numeric,
    sum_ms,
    sum_usd,
    sum_usd_if,
)
from usage_ledger.functions.stats import exceeds_limit, mean_usd, spread, upper_limit
from usage_ledger.operators.staging import stage_events

FAST_THRESHOLD_MS = 500
SLOW_THRESHOLD_MS = 2_000
ANOMALY_SIGMAS = 2

DAILY_KEYS = ("event_date", "team", "model", "provider")
HOURLY_KEYS = ("event_hour", "team", "model")
BASELINE_KEYS = ("team", "model")


def distinct_counts(**columns: str) -> list[Column]:
    """Build an exact count of distinct non-null values for each ``output_name=column`` argument."""
    return [F.count_distinct(column).alias(name) for name, column in columns.items()]


def latency_band_cost(
    fast_alias: str,
    slow_alias: str,
    fast_under_ms: float = FAST_THRESHOLD_MS,
    slow_over_ms: float = SLOW_THRESHOLD_MS,
) -> list[Column]:
    """Sum the cost of fast calls and of slow calls under the given aliases. Both thresholds are exclusive."""
    latency = F.col("latency_ms")
    return [
        sum_usd_if(latency < fast_under_ms).alias(fast_alias),
        sum_usd_if(latency > slow_over_ms).alias(slow_alias),
    ]


def daily_team_cost(
    staged: DataFrame,
    fast_under_ms: float = FAST_THRESHOLD_MS,
    slow_over_ms: float = SLOW_THRESHOLD_MS,
) -> DataFrame:
    """Aggregate calls, cost, tokens, latency, and distinct users and features by day, team, model and provider."""
    calls = F.count("*")
    return staged.groupBy(*DAILY_KEYS).agg(
        calls.alias("call_count"),
        sum_usd().alias("total_cost_usd"),
        (sum_usd() / calls).alias("avg_cost_per_call"),
        F.sum("input_tokens").alias("total_input_tokens"),
        F.sum("output_tokens").alias("total_output_tokens"),
        (sum_ms() / calls).alias("avg_latency_ms"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        *distinct_counts(unique_users="user_id", unique_features="feature"),
        *latency_band_cost(
            "fast_response_cost_usd",
            "slow_response_cost_usd",
            fast_under_ms,
            slow_over_ms,
        ),
    )


def cost_per_1k_output(cost: ColumnOrName, output_tokens: ColumnOrName) -> Column:
    """Return total cost, including input cost, per 1,000 output tokens; null if there are no output tokens."""
    return round_numeric(F.try_divide(cost, output_tokens) * 1000, 6)


def tokens_per_second(output_tokens: ColumnOrName, latency_ms: ColumnOrName) -> Column:
    """Compute output throughput from two totals or two means; null if the latency is 0."""
    return round_numeric(F.try_divide(output_tokens, latency_ms) * 1000, 2)


def model_efficiency(staged: DataFrame) -> DataFrame:
    """Aggregate unit cost and throughput by model and provider over the full history."""
    calls = F.count("*")
    output_tokens = F.sum("output_tokens")
    return staged.groupBy("model", "provider").agg(
        calls.alias("total_calls"),
        sum_usd().alias("total_cost_usd"),
        (sum_usd() / calls).alias("avg_cost_per_call"),
        (sum_ms() / calls).alias("avg_latency_ms"),
        output_tokens.alias("total_output_tokens"),
        cost_per_1k_output(sum_usd(), output_tokens).alias("cost_per_1k_output_tokens"),
        tokens_per_second(output_tokens, sum_ms()).alias("tokens_per_second"),
        *distinct_counts(teams_using_model="team"),
    )


def drop_null_team_or_model(df: DataFrame) -> DataFrame:
    """Drop rows with a null team or model, which cannot be matched to a baseline."""
    return df.filter(F.col("team").isNotNull() & F.col("model").isNotNull())


def hourly_cost(staged: DataFrame) -> DataFrame:
    """Aggregate calls, cost and mean latency by hour, team and model. Hours without calls have no row."""
    return staged.groupBy(*HOURLY_KEYS).agg(
        F.count("*").alias("call_count"),
        sum_usd().alias("hourly_cost_usd"),
        mean_ms().alias("avg_latency_ms"),
    )


def cost_baseline(hourly: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Compute the mean, standard deviation, maximum and anomaly threshold of hourly cost per team and model."""
    return (
        hourly.groupBy(*BASELINE_KEYS)
        .agg(
            F.count("*").alias("active_hours"),
            mean_usd("hourly_cost_usd").alias("avg_hourly_cost"),
            spread("hourly_cost_usd").alias("stddev_hourly_cost"),
            F.max("hourly_cost_usd").alias("max_hourly_cost"),
        )
        .withColumn(
            "threshold_usd",
            upper_limit("avg_hourly_cost", "stddev_hourly_cost", sigmas),
        )
    )


def attach_baseline(hourly: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """Add the baseline mean and standard deviation per team and model, dropping rows where either key is null.

    If no ``baseline`` is given, it is computed from ``hourly`` with a window so that the input is scanned once.
    """
    if baseline is not None:
        return hourly.join(
            baseline.select(*BASELINE_KEYS, "avg_hourly_cost", "stddev_hourly_cost"),
            list(BASELINE_KEYS),
        )
    window = Window.partitionBy(*BASELINE_KEYS)
    return drop_null_team_or_model(hourly).withColumns(
        {
            "avg_hourly_cost": mean_usd("hourly_cost_usd", window),
            "stddev_hourly_cost": spread("hourly_cost_usd", window),
        }
    )


def cost_ratio(cost: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the ratio of ``cost`` to ``mean``, rounded to 2 decimal places; null if the mean is 0."""
    return round_numeric(F.try_divide(cost, mean), 2)


def flag_anomalies(scored: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Add a non-null ``is_anomaly`` flag for hourly costs more than ``sigmas`` standard deviations above the mean."""
    threshold = upper_limit("avg_hourly_cost", "stddev_hourly_cost", sigmas)
    return scored.withColumn("is_anomaly", exceeds_limit("hourly_cost_usd", threshold))


def cost_anomalies(staged: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Score each active hour of a team and model against that pair's full history, including later hours."""
    return (
        attach_baseline(hourly_cost(staged))
        .withColumn("cost_ratio", cost_ratio("hourly_cost_usd", "avg_hourly_cost"))
        .transform(flag_anomalies, sigmas)
    )


def order_daily(daily: DataFrame) -> DataFrame:
    """Sort by date, then total cost, both descending."""
    return daily.orderBy(
        F.desc_nulls_first("event_date"),
        F.desc_nulls_first("total_cost_usd"),
        *DAILY_KEYS[1:],
    )


def order_efficiency(efficiency: DataFrame) -> DataFrame:
    """Sort by cost per 1,000 output tokens ascending; models with no output come last."""
    return efficiency.orderBy(
        F.asc_nulls_last("cost_per_1k_output_tokens"), "model", "provider"
    )


def order_anomalies(anomalies: DataFrame) -> DataFrame:
    """Sort by hour, then cost ratio, both descending with nulls first."""
    return anomalies.orderBy(
        F.desc_nulls_first("event_hour"),
        F.desc_nulls_first("cost_ratio"),
        *BASELINE_KEYS,
    )


MARTS = {
    "daily_team_cost": daily_team_cost,
    "model_efficiency": model_efficiency,
    "cost_anomalies": cost_anomalies,
}


def register_views(raw: DataFrame, view_names: Mapping[str, str] | None = None) -> None:
    """Register ``stage_events`` and the three marts as temporary views. ``view_names`` overrides the default names."""
    staged = stage_events(raw)
    views = {
        "stage_events": staged,
        **{name: build(staged) for name, build in MARTS.items()},
    }
    for name, view in views.items():
        view.createOrReplaceTempView((view_names or {}).get(name, name))
