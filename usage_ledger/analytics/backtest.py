"""Point-in-time backtest of the hourly alert, using only the data available at each run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import to_units, to_usd, zero_if_null
from usage_ledger.functions.stats import exceeds_limit, upper_limit
from usage_ledger.functions.times import hour_start
from usage_ledger.operators.codec import decode_events
from usage_ledger.operators.marts import (
    ANOMALY_SIGMAS,
    HOURLY_KEYS,
    BASELINE_KEYS,
    attach_baseline,
    flag_anomalies,
    drop_null_team_or_model,
)
from usage_ledger.operators.staging import (
    drop_null_event_time,
    event_time,
    fill_measures,
    normalize_dimensions,
    time_buckets,
)
from usage_ledger.session import materialize


def alert_backtest(messages_df: DataFrame, sigmas: float = ANOMALY_SIGMAS) -> DataFrame:
    """Return the hours per team and model that were flagged live (at the end of the hour), on the full data, or both.

    The live evaluation uses only messages appended before the hour ended, for both the cost and the baseline.
    Runs are not replayed. Instead, each arrival hour contributes deltas to a team/model pair's active hour
    count, sum and sum of squares, and the cumulative sums of those deltas give the baseline for every run.
    """
    events_df = time_buckets(
        event_time(
            fill_measures(
                normalize_dimensions(drop_null_event_time(decode_events(messages_df)))
            )
        )
    )
    grouped_by_arrival = drop_null_team_or_model(events_df).groupBy(
        *HOURLY_KEYS, hour_start("appended_at").alias("run_hour")
    )
    arrivals_df = materialize(
        grouped_by_arrival.agg(F.sum(to_units("cost_usd")).alias("units"))
    )

    on_time_units = F.when(F.col("run_hour") <= F.col("event_hour"), F.col("units"))
    cost_aggs = to_usd(F.sum("units")).alias("hourly_cost_usd"), to_usd(
        F.sum(on_time_units)
    ).alias("live_cost")
    hourly_df = flag_anomalies(
        attach_baseline(arrivals_df.groupBy(*HOURLY_KEYS).agg(*cost_aggs)), sigmas
    )
    # Each team/model pair has at most two rows per hour: its baseline deltas and the hour being evaluated.
    runs_df = hourly_df.withColumn("run_hour", F.col("event_hour"))
    timeline_df = runs_df.unionByName(
        _baseline_deltas(arrivals_df), allowMissingColumns=True
    )
    scored_df = timeline_df.withColumns(_running_baseline()).filter(
        F.col("is_anomaly").isNotNull()
    )

    is_live_anomaly = exceeds_limit(
        "live_cost", upper_limit("live_mean", "live_stddev", sigmas)
    )
    is_final_anomaly = F.col("is_anomaly")
    return scored_df.filter(is_live_anomaly | is_final_anomaly).select(
        *HOURLY_KEYS,
        F.when(~is_live_anomaly, "missed")
        .when(is_final_anomaly, "confirmed")
        .otherwise("retracted")
        .alias("outcome"),
        zero_if_null("live_cost").alias("live_cost_usd"),
        (F.col("live_mean") + sigmas * F.col("live_stddev")).alias(
            "live_threshold_usd"
        ),
        F.col("hourly_cost_usd").alias("final_cost_usd"),
        (F.col("avg_hourly_cost") + sigmas * F.col("stddev_hourly_cost")).alias(
            "final_threshold_usd"
        ),
    )


def _exact_square(units: Column) -> Column:
    """Square ``units`` as a decimal. Null at or above 100 million USD, where doubles also lose integer precision."""
    return units.try_cast("decimal(16,0)") * units.try_cast("decimal(16,0)")


def _baseline_deltas(arrivals_df: DataFrame) -> DataFrame:
    """Compute each arrival hour's deltas to a team/model pair's active ``hours``, ``total`` and sum of ``squares``."""
    arrival_window = Window.partitionBy(*HOURLY_KEYS).orderBy("run_hour")
    cumulative_df = arrivals_df.withColumns(
        {
            "after": F.sum("units").over(arrival_window),
            "step": F.row_number().over(arrival_window),
        }
    )
    units_after = F.col("after")
    units_before = F.col("after") - F.col("units")
    square_delta = _exact_square(units_after) - _exact_square(units_before)
    return cumulative_df.groupBy(*BASELINE_KEYS, "run_hour").agg(
        F.count_if(F.col("step") == 1).alias("hours"),
        F.sum("units").alias("total"),
        F.try_sum(square_delta).alias("squares"),
        F.bool_and(square_delta.isNotNull()).alias("is_exact"),
        F.sum(units_after**2 - units_before**2).alias("rough_squares"),
    )


def _running_baseline() -> dict[str, Column]:
    """Return columns for the running mean and sample standard deviation.

    Squares are summed as decimals, so identical hourly costs give a standard deviation of exactly 0.
    """
    cumulative_window = Window.partitionBy(*BASELINE_KEYS).orderBy("run_hour")
    hour_count, total, approx_sum_squares = (
        F.sum(name).over(cumulative_window)
        for name in ("hours", "total", "rough_squares")
    )
    exact_numerator = F.try_multiply(
        hour_count, F.try_sum("squares").over(cumulative_window)
    ) - _exact_square(total)
    approx_numerator = F.greatest(
        hour_count * approx_sum_squares - total**2, F.lit(0.0)
    )
    variance_numerator = F.coalesce(
        F.when(
            F.bool_and("is_exact").over(cumulative_window),
            exact_numerator.cast("double"),
        ),
        approx_numerator,
    )
    stddev = F.sqrt(F.try_divide(variance_numerator, hour_count * (hour_count - 1)))
    return {
        "live_mean": to_usd(F.try_divide(total, hour_count)),
        "live_stddev": to_usd(stddev),
    }
