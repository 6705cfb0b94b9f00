"""Seven-day forecast of daily spend per team."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.analytics.spend import daily_spend
from usage_ledger.functions.numeric import round_usd, sum_usd, zero_if_null
from usage_ledger.session import materialize

HALF_LIFE_DAYS = 14
SPIKE_QUANTILE = 0.9

# The call count at which a team's own growth rate and the overall rate are weighted equally.
GROWTH_PRIOR_CALLS = 2_000
DAILY_GROWTH_BOUNDS = (0.98, 1.02)

# Bounds on the total forecast across all teams, as multiples of last week's total spend.
TOTAL_BOUNDS = (0.6, 1.6)


def estimate_team_growth(history: DataFrame) -> DataFrame:
    """Return each team's ``age`` in days and daily ``growth`` factor, given daily call counts and each day's ``age``.

    Growth is estimated from call counts, which are less noisy than spend, by comparing the latest full weeks
    with the same number of preceding weeks. Estimates for small teams are shrunk toward the overall rate.
    """
    age, period_days = F.col("age"), F.col("half")
    team_age = F.max(age).over(Window.partitionBy("team"))
    period_counts = (
        history.withColumn("half", F.floor(team_age / 14) * 7)
        .groupBy("team", "half")
        .agg(
            F.max(age).alias("age"),
            zero_if_null(F.sum(F.when(age <= period_days, F.col("calls")))).alias(
                "newer"
            ),
            zero_if_null(
                F.sum(
                    F.when(
                        age.between(period_days + 1, 2 * period_days), F.col("calls")
                    )
                )
            ).alias("older"),
        )
    )
    overall_ratio = period_counts.agg(
        F.coalesce(F.try_divide(F.sum("newer"), F.sum("older")), F.lit(1.0))
    ).scalar()
    smoothed_ratio = (F.col("newer") + GROWTH_PRIOR_CALLS * overall_ratio) / (
        F.col("older") + GROWTH_PRIOR_CALLS
    )
    growth = F.when(period_days > 0, F.pow(smoothed_ratio, 1 / period_days)).otherwise(
        1.0
    )
    min_growth, max_growth = map(F.lit, DAILY_GROWTH_BOUNDS)
    return period_counts.select(
        "team",
        "age",
        F.least(F.greatest(growth, min_growth), max_growth).alias("growth"),
    )


def spend_forecast(staged: DataFrame, start: date) -> DataFrame:
    """Forecast the seven days from ``start`` using earlier events, alongside actual and prior-week spend.

    Each forecast is the exponentially weighted mean of the team's earlier days of the same type (weekday
    or weekend), extrapolated at the team's growth rate. Inactive days count as 0, and spikes are capped
    at the team's 90th percentile because bursts rarely recur on a schedule.
    """
    day = F.col("spend_date")
    age = F.datediff(F.lit(start), "spend_date")
    daily = materialize(daily_spend(staged.filter(F.col("team").isNotNull())))
    lookback_days = F.greatest("age", F.lit(7))
    date_range = F.sequence(
        F.date_sub(F.lit(start), lookback_days), F.lit(start + timedelta(days=6))
    )
    gap_filled = (
        estimate_team_growth(daily.filter(day < start).withColumn("age", age))
        .select("team", "growth", F.explode(date_range).alias("spend_date"))
        .join(daily, ["team", "spend_date"], "left")
        .withColumn("cost_usd", zero_if_null("cost_usd"))
    )

    day_type_window = Window.partitionBy("team", F.weekday(day) >= 5)
    growth_until_start = F.pow("growth", age)
    adjusted_cost = F.when(day < start, F.col("cost_usd") * growth_until_start)
    weight = F.when(day < start, F.pow(F.lit(0.5), age / HALF_LIFE_DAYS))
    level = F.sum(F.least(adjusted_cost, "spike_usd") * weight).over(
        day_type_window
    ) / F.sum(weight).over(day_type_window)
    forecast = materialize(
        gap_filled.withColumn(
            "last_week_usd",
            F.lag("cost_usd", 7).over(Window.partitionBy("team").orderBy(day)),
        )
        .withColumn(
            "spike_usd",
            F.percentile(adjusted_cost, SPIKE_QUANTILE).over(day_type_window),
        )
        .withColumn("usual_usd", F.greatest(level / growth_until_start, F.lit(0.0)))
        .filter(day >= start)
    )

    total = F.sum("usual_usd")
    last_week_total = sum_usd("last_week_usd")
    min_total, max_total = (
        bound * F.greatest(last_week_total, F.lit(0.0)) for bound in TOTAL_BOUNDS
    )
    scale = forecast.agg(
        zero_if_null(
            F.try_divide(F.least(F.greatest(total, min_total), max_total), total)
        )
    ).scalar()
    return forecast.select(
        "team",
        day.alias("forecast_date"),
        round_usd(F.col("usual_usd") * scale).alias("forecast_usd"),
        F.col("cost_usd").alias("actual_usd"),
        "last_week_usd",
    )
