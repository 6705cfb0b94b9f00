"""Anomaly detection on daily user activity, to catch leaked keys and runaway clients."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName
from usage_ledger.functions.names import is_known
from usage_ledger.functions.numeric import sum_usd, zero_if_null
from usage_ledger.functions.times import hour_of_day
from usage_ledger.session import materialize

# Day signals describe the day as a whole; call signals are averaged over the day's calls.
_DAY_SIGNALS = ("volume", "burst", "hours_active", "spend")
_CALL_SIGNALS = ("odd_hours", "odd_models", "input_size", "output_size")
SIGNALS = _DAY_SIGNALS + _CALL_SIGNALS

# With independent, normally distributed signals, fewer than 0.1% of days would exceed this score.
ANOMALY_SCORE_THRESHOLD = 5.1

# A user's history may be short or empty, so it is smoothed with a weak prior.
_PRIOR_DAYS = 2
_PRIOR_CALLS = 10
_SMOOTHING_CATEGORIES = 24

# Means over few calls are noisy, so their deviations are shrunk: by half at this call count.
_SHRINKAGE_CALLS = 5

# Keeps the covariance matrix invertible when two signals are perfectly correlated.
_RIDGE_PENALTY = 0.05


def _clipped_log1p(value: ColumnOrName) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


def daily_user_signals(staged: DataFrame) -> DataFrame:
    """Return one row per known user and day, with call count, cost and one column per signal.

    Windows run over each user's totals per hour and model, so the date range bounds their size.
    """
    hourly = (
        staged.filter(is_known("user_id"))
        .groupBy(
            "user_id", "event_date", hour_of_day("event_at").alias("hour"), "model"
        )
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.sum(_clipped_log1p("input_tokens")).alias("input_logs"),
            F.sum(_clipped_log1p("output_tokens")).alias("output_logs"),
        )
        .repartition("user_id")
    )

    def calls_by(*keys: str) -> Column:
        return F.sum("calls").over(Window.partitionBy("user_id", *keys))

    def negative_log_likelihood(category_col: str) -> Column:
        """Return the smoothed negative log-likelihood of this hour or model, given the user's other days."""
        smoothed_count = (
            calls_by(category_col)
            - calls_by("event_date", category_col)
            + _PRIOR_CALLS / _SMOOTHING_CATEGORIES
        )
        return -F.log(
            smoothed_count / (calls_by() - calls_by("event_date") + _PRIOR_CALLS)
        )

    calls = F.sum("calls")
    active_hours_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.col("hour").cast("int"))
    )
    return (
        hourly.withColumn("hour_calls", calls_by("event_date", "hour"))
        .withColumns(
            {
                "by_hour": negative_log_likelihood("hour"),
                "by_model": negative_log_likelihood("model"),
            }
        )
        .groupBy("user_id", "event_date")
        .agg(
            calls.alias("calls"),
            sum_usd().alias("cost_usd"),
            F.log(calls).alias("volume"),
            F.log(F.max("hour_calls")).alias("burst"),
            F.log(F.bit_count(active_hours_mask)).alias("hours_active"),
            (F.sum(F.col("by_hour") * F.col("calls")) / calls).alias("odd_hours"),
            (F.sum(F.col("by_model") * F.col("calls")) / calls).alias("odd_models"),
            (F.sum("input_logs") / calls).alias("input_size"),
            (F.sum("output_logs") / calls).alias("output_size"),
            _clipped_log1p(sum_usd() * 1000).alias("spend"),
        )
    )


def unusual_usage(
    staged: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Compute an anomaly score per known user and day, relative to that user's other days.

    Each signal is compared with the user's own baseline, so a consistently busy service is not flagged.
    The score is the Mahalanobis norm of the positive deviations, using the covariance estimated across
    all users and days, so correlated signals such as calls and spend are not double-counted. Low activity
    is not a risk, so negative deviations are clipped to 0. ``main_signal`` is the signal with the largest
    standardised increase.
    """
    daily = materialize(daily_user_signals(staged))
    global_means = daily.agg(
        *(zero_if_null(F.avg(signal)).alias(signal) for signal in SIGNALS)
    ).first()
    user_window = Window.partitionBy("user_id")

    def deviation_from_baseline(signal: str) -> Column:
        baseline_sum = (
            F.sum(signal).over(user_window)
            - F.col(signal)
            + _PRIOR_DAYS * global_means[signal]
        )
        delta = F.col(signal) - baseline_sum / (
            F.count("*").over(user_window) - 1 + _PRIOR_DAYS
        )
        return (
            delta * F.col("calls") / (F.col("calls") + _SHRINKAGE_CALLS)
            if signal in _CALL_SIGNALS
            else delta
        )

    deviations = materialize(
        daily.withColumns(
            {signal: deviation_from_baseline(signal) for signal in SIGNALS}
        )
    )
    scales, whitening_matrix = _fit_whitening(deviations)

    clipped_z_scores = [
        F.greatest(F.col(signal) / scale, F.lit(0.0))
        for signal, scale in zip(SIGNALS, scales, strict=True)
    ]
    scored = deviations.withColumn("rises", F.array(*clipped_z_scores))
    z_cols = [F.col("rises")[index] for index in range(len(SIGNALS))]
    whitened = [
        reduce(add, (weight * value for weight, value in zip(row, z_cols, strict=True)))
        for row in whitening_matrix
    ]
    score = F.sqrt(reduce(add, (F.pow(component, 2) for component in whitened)))
    top_signal_position = F.array_position("rises", F.array_max("rises")).cast("int")
    return scored.withColumn("score", score).select(
        "user_id",
        "event_date",
        "calls",
        "cost_usd",
        "score",
        F.when(
            F.col("score") > 0, F.element_at(F.lit(list(SIGNALS)), top_signal_position)
        ).alias("main_signal"),
        (F.col("score") > threshold).alias("is_unusual"),
    )


def _fit_whitening(deviations: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Return each signal's RMS scale and the whitening matrix that decorrelates the scaled signals."""
    num_signals = len(SIGNALS)
    rows, columns = np.triu_indices(num_signals)
    pairs = zip(rows, columns, strict=True)
    mean_products = [
        zero_if_null(F.avg(F.col(SIGNALS[row]) * F.col(SIGNALS[column])))
        for row, column in pairs
    ]
    moments = np.zeros((num_signals, num_signals))
    moments[rows, columns] = moments[columns, rows] = deviations.agg(
        F.array(*mean_products)
    ).first()[0]
    scales = np.sqrt(np.maximum(np.diag(moments), 1e-6))
    correlation = (1 - _RIDGE_PENALTY) * moments / np.outer(
        scales, scales
    ) + _RIDGE_PENALTY * np.eye(num_signals)
    return scales.tolist(), np.linalg.inv(np.linalg.cholesky(correlation)).tolist()
