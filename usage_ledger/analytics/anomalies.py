"""Other baselines for hourly cost, and what lies behind a flagged hour.

Windows and lists here hold hourly totals of one team or pair, so the calendar bounds their size.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import round_usd, sum_usd, to_units, to_usd
from usage_ledger.functions.stats import exceeds_limit, mean_usd, spread, upper_limit
from usage_ledger.functions.times import (
    HOUR,
    fixed_interval,
    hour_of_day,
    is_weekend,
    period_index,
)
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.operators.marts import (
    ANOMALY_SIGMAS,
    HOURLY_KEYS,
    BASELINE_KEYS,
    cost_anomalies,
    hourly_cost,
    drop_null_team_or_model,
)
from usage_ledger.operators.ordered import top_per_group

MIN_BASELINE_HOURS = 6


def trailing_anomalies(
    staged: DataFrame, lookback_hours: int = 168, sigmas: float = ANOMALY_SIGMAS
) -> DataFrame:
    """Score each hour against its pair's active hours of the week before, so later data never changes a flag."""
    before = (
        Window.partitionBy(*BASELINE_KEYS)
        .orderBy(period_index("event_hour", HOUR))
        .rangeBetween(-lookback_hours, -1)
    )
    scored = hourly_cost(drop_null_team_or_model(staged)).select(
        *HOURLY_KEYS,
        "hourly_cost_usd",
        F.count("hourly_cost_usd").over(before).alias("baseline_hours"),
        mean_usd("hourly_cost_usd", before).alias("baseline_mean"),
        spread("hourly_cost_usd", before).alias("baseline_stddev"),
    )
    too_costly = exceeds_limit(
        "hourly_cost_usd", upper_limit("baseline_mean", "baseline_stddev", sigmas)
    )
    return scored.withColumn(
        "is_anomaly", (F.col("baseline_hours") >= MIN_BASELINE_HOURS) & too_costly
    )


def seasonal_anomalies(staged: DataFrame, deviations: float = 5) -> DataFrame:
    """Score each team's hour against the same hour on its other weekdays, or weekend days.

    The baseline is the median and the median absolute deviation, which spikes don't move.
    """
    peers = Window.partitionBy(
        "team", hour_of_day("event_hour"), is_weekend("event_hour")
    )
    cost = to_units("hourly_cost_usd")
    median = F.col("median")
    mad = F.col("mad")
    is_anomaly = (
        (F.col("peer_hours") >= MIN_BASELINE_HOURS)
        & (mad > 0)
        & (cost > median + deviations * mad)
    )
    return (
        staged.filter(F.col("team").isNotNull())
        .groupBy("event_hour", "team")
        .agg(sum_usd().alias("hourly_cost_usd"))
        .withColumns(
            {
                "peer_hours": F.count("*").over(peers),
                "median": F.median(cost).over(peers),
            }
        )
        .withColumn("mad", F.median(F.abs(cost - median)).over(peers))
        .select(
            "event_hour",
            "team",
            "hourly_cost_usd",
            "peer_hours",
            to_usd(median).alias("median_usd"),
            to_usd(mad).alias("mad_usd"),
            is_anomaly.alias("is_anomaly"),
        )
    )


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge the flagged hours of the anomaly mart that follow each other on the clock into incidents."""
    # Within an unbroken run, the hour and the row number rise together, so their difference names the run.
    run = period_index("event_hour", HOUR) - F.row_number().over(
        Window.partitionBy(*BASELINE_KEYS).orderBy("event_hour")
    )
    hours = F.count("*")
    cost = sum_usd("hourly_cost_usd")
    return (
        anomalies.filter("is_anomaly")
        .withColumn("run", run)
        .groupBy(*BASELINE_KEYS, "run")
        .agg(
            F.min("event_hour").alias("episode_start"),
            (F.max("event_hour") + fixed_interval(timedelta(hours=1))).alias(
                "episode_end"
            ),
            hours.alias("flagged_hours"),
            F.sum("call_count").alias("calls"),
            cost.alias("cost_usd"),
            (cost - hours * F.max("avg_hourly_cost")).alias("excess_usd"),
            F.max("hourly_cost_usd").alias("peak_hour_usd"),
        )
        .drop("run")
    )


def anomaly_drivers(staged: DataFrame, limit: int = 3) -> DataFrame:
    """The user and feature combinations that spent most in each flagged hour.

    The events are read twice, which is cheaper than shuffling every user's share of every normal hour.
    """
    flagged = (
        cost_anomalies(staged)
        .filter("is_anomaly")
        .select(*HOURLY_KEYS, "hourly_cost_usd")
    )
    spenders = (
        staged.join(prepare_lookup(flagged), list(HOURLY_KEYS))
        .groupBy(*HOURLY_KEYS, "user_id", "feature")
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.try_divide(sum_usd(), F.max("hourly_cost_usd")).alias("hour_share"),
        )
    )
    order = [
        F.desc("cost_usd"),
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("feature"),
    ]
    return top_per_group(spenders, HOURLY_KEYS, order, limit, "driver_rank").select(
        *HOURLY_KEYS,
        "driver_rank",
        "user_id",
        "feature",
        "calls",
        "cost_usd",
        "hour_share",
    )


def clipped_baseline(staged: DataFrame, sigmas: float = 3) -> DataFrame:
    """Each pair's baseline after repeatedly removing the hours more than ``sigmas`` deviations above the mean.

    Only the costliest hours are ever removed, so what remains is always the cheapest so many. A running
    window gives the mean and deviation of every such remainder, and one walk down from the costliest
    hour then plays out all the passes, with no job per pass.
    """
    cheapest = (
        Window.partitionBy(*BASELINE_KEYS)
        .orderBy("hourly_cost_usd")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remainders = hourly_cost(drop_null_team_or_model(staged)).select(
        *BASELINE_KEYS,
        F.struct(
            F.count("*").over(cheapest).alias("hours"),
            F.col("hourly_cost_usd").alias("top"),
            sum_usd("hourly_cost_usd", cheapest).alias("total"),
            spread("hourly_cost_usd", cheapest).alias("stddev"),
        ).alias("remainder"),
    )

    def progress(passes: Column, limit: Column, kept: Column) -> Column:
        return F.struct(
            passes.alias("passes"),
            limit.cast("double").alias("limit"),
            kept.cast("long").alias("kept"),
        )

    def step(state: Column, remainder: Column) -> Column:
        own_limit = upper_limit(
            remainder["total"] / remainder["hours"], remainder["stddev"], sigmas
        )
        return (
            F.when(
                state["kept"].isNotNull()
                | exceeds_limit(remainder["top"], state["limit"]),
                state,
            )
            .when(
                exceeds_limit(remainder["top"], own_limit),
                progress(state["passes"] + 1, own_limit, F.lit(None)),
            )
            .otherwise(progress(state["passes"], own_limit, remainder["hours"]))
        )

    largest_first = F.col("largest_first")
    kept = F.element_at(largest_first, -F.col("outcome.kept").cast("int"))
    return (
        remainders.groupBy(*BASELINE_KEYS)
        .agg(
            F.sort_array(F.collect_list("remainder"), asc=False).alias("largest_first")
        )
        .withColumn(
            "outcome",
            F.aggregate(
                largest_first, progress(F.lit(0), F.lit(None), F.lit(None)), step
            ),
        )
        .select(
            *BASELINE_KEYS,
            largest_first[0]["hours"].alias("active_hours"),
            kept["hours"].alias("kept_hours"),
            F.col("outcome.passes").alias("rounds"),
            (kept["total"] / kept["hours"]).alias("clipped_mean"),
            kept["stddev"].alias("clipped_stddev"),
            round_usd(largest_first[0]["total"] - kept["total"]).alias(
                "removed_cost_usd"
            ),
        )
    )
