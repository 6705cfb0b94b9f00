"""User analytics: spend rankings, cohorts and active users. User count grows with traffic, so users are never collected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.names import is_known
from usage_ledger.functions.numeric import sum_usd, to_units
from usage_ledger.functions.stats import exceeds_limit
from usage_ledger.functions.times import (
    DAY,
    month_start,
    period_index,
    utc_date,
    week_start,
)
from usage_ledger.operators.joins import join_null_safe
from usage_ledger.operators.ordered import (
    running_count,
    running_sum,
    top_per_group,
    with_running_aggregates,
)
from usage_ledger.session import materialize

# 2**14 one-byte registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def top_users(staged: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top users by spend per team and month, with their share of the team's total."""
    keys = ["event_month", "team"]
    user_spend = materialize(
        staged.groupBy(
            month_start("event_at").alias("event_month"), "team", "user_id"
        ).agg(F.count("*").alias("calls"), sum_usd().alias("cost_usd"))
    )
    non_null_users = user_spend.filter(F.col("user_id").isNotNull())
    top_spenders = top_per_group(
        non_null_users,
        keys,
        [F.desc("cost_usd"), F.asc("user_id")],
        limit,
        "spend_rank",
    )
    team_totals = user_spend.groupBy(*keys).agg(sum_usd().alias("team_usd"))
    return join_null_safe(top_spenders, team_totals, keys).select(
        *keys,
        "spend_rank",
        "user_id",
        "calls",
        "cost_usd",
        F.try_divide("cost_usd", "team_usd").alias("team_share"),
    )


def spend_concentration(staged: DataFrame) -> DataFrame:
    """Rank known users by spend, with their cumulative share and a flag for those needed to reach 80% of the total."""
    user_spend = materialize(
        staged.filter(is_known("user_id"))
        .groupBy("user_id")
        .agg(sum_usd().alias("cost_usd"))
    )
    cost_units = to_units("cost_usd")
    running_aggs = {"spend_rank": running_count(), "so_far": running_sum(cost_units)}
    ranked = with_running_aggregates(
        user_spend, running_aggs, [F.desc("cost_usd"), F.asc("user_id")]
    )
    return ranked.withColumn(
        "total", user_spend.agg(F.sum(cost_units)).scalar()
    ).select(
        "user_id",
        "cost_usd",
        "spend_rank",
        F.try_divide("so_far", "total").alias("cumulative_share"),
        ((F.col("so_far") - cost_units) * 5 < F.col("total") * 4).alias("in_top_80"),
    )


def user_cohorts(staged: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for known users, grouped into cohorts by the week of their first call."""
    weekly_spend = (
        staged.filter(is_known("user_id"))
        .groupBy("user_id", week_start("event_at").alias("week"))
        .agg(sum_usd().alias("cost_usd"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every member is active in the first week, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        weekly_spend.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"), sum_usd().alias("cost_usd"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_users.alias("cohort_users"),
            "active_users",
            (F.col("active_users") / cohort_users).alias("retention"),
            "cost_usd",
            (F.col("cost_usd") / F.col("active_users")).alias("cost_per_active_user"),
        )
    )


def team_membership_history(staged: DataFrame) -> DataFrame:
    """Return each known user's team membership periods, so spend is charged to the right budget after a team change.

    A user's team on a given day is the known team with most of their calls, with ties broken by name.
    Inactive days don't end a period. ``calls`` and ``cost_usd`` cover only the calls made for that team.
    """
    daily_team_usage = (
        staged.filter(is_known("user_id") & is_known("team"))
        .groupBy("user_id", utc_date("event_at").alias("day"), "team")
        .agg(F.count("*").alias("calls"), sum_usd().alias("cost_usd"))
        .repartition("user_id")
    )
    primary_teams = top_per_group(
        daily_team_usage,
        ["user_id", "day"],
        [F.desc("calls"), F.asc("team")],
        1,
        "place",
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    team_changed = F.col("team") != F.lag("team").over(user_window)
    return (
        primary_teams.withColumns(
            {
                "moved": team_changed,
                "is_latest": F.lead("day").over(user_window).isNull(),
            }
        )
        .withColumn("moves_so_far", F.count_if("moved").over(user_window))
        .groupBy("user_id", "team", "moves_so_far")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("calls").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.bool_or("is_latest").alias("is_current"),
        )
        .drop("moves_so_far")
    )


def heavy_spenders(staged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (user, feature) pairs that account for at least ``min_share`` of all positive spend.

    Map-side aggregation makes an exact result about as cheap as a sketch, so ``estimated_cost_usd``
    is exact. The per-pair and overall totals reuse the same shuffle.
    """
    user_feature_spend = (
        staged.filter(F.col("cost_usd") > 0)
        .groupBy("user_id", "feature")
        .agg(sum_usd().alias("estimated_cost_usd"))
    )
    total = user_feature_spend.agg(sum_usd("estimated_cost_usd")).scalar()
    return user_feature_spend.withColumn("total_cost_usd", total).filter(
        ~exceeds_limit(F.col("total_cost_usd") * min_share, "estimated_cost_usd")
    )


def daily_user_sketches(staged: DataFrame) -> DataFrame:
    """Return the call count and a HyperLogLog sketch of users per day and team, mergeable over any date range."""
    # Hash the ID first, because the sketch ignores empty strings.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    return staged.groupBy("event_date", "team").agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg(user_hash, HLL_LG_CONFIG_K).alias("users"),
    )


def approx_active_users(
    sketches: DataFrame, spans_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate each team's distinct users over trailing windows that end on each of its active days."""
    team_window = Window.partitionBy("team").orderBy(period_index("event_date", DAY))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(team_window.rangeBetween(1 - days, 0))
        ).alias(f"users_{days}d")
        for days in spans_days
    ]
    return sketches.select("event_date", "team", "calls", *estimates)
