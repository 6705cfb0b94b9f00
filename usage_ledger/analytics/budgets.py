"""Track team spend against monthly budgets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.analytics.spend import daily_spend
from usage_ledger.functions.names import clean_name
from usage_ledger.functions.numeric import sum_usd, sum_usd_if, to_units, zero_if_null
from usage_ledger.functions.times import month_start
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.operators.ordered import (
    running_count,
    running_sum,
    with_running_aggregates,
)
from usage_ledger.session import materialize

TEAM_MONTH_KEY = ["team", "budget_month"]


def monthly_budgets(budget_lines: DataFrame) -> DataFrame:
    """Sum budget lines into a net budget per non-null team and month. The budget is null if all amounts are null."""
    return (
        budget_lines.filter(F.col("team").isNotNull())
        .groupBy(
            clean_name("team").alias("team"),
            F.trunc("budget_month", "month").alias("budget_month"),
        )
        .agg(F.sum("amount_usd").cast("double").alias("budget_usd"))
    )


def budget_burn(staged: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return spend, budget and the date the budget was first exceeded, per team and month with spend or a budget."""
    month_to_date_window = Window.partitionBy(*TEAM_MONTH_KEY).orderBy("spend_date")
    daily = (
        daily_spend(staged.filter(F.col("team").isNotNull()))
        .withColumn("budget_month", F.trunc("spend_date", "month"))
        .withColumn("month_to_date_usd", sum_usd(over=month_to_date_window))
    )
    budget = F.max("budget_usd")
    spend = zero_if_null(sum_usd())
    return (
        daily.join(budgets, TEAM_MONTH_KEY, "full")
        .groupBy(*TEAM_MONTH_KEY)
        .agg(
            budget.alias("budget_usd"),
            spend.alias("spend_usd"),
            F.when(budget > 0, spend / budget).alias("used_share"),
            F.min(
                F.when(
                    F.col("month_to_date_usd") > F.col("budget_usd"),
                    F.col("spend_date"),
                )
            ).alias("exceeded_on"),
        )
    )


def user_cap_for_budget(staged: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each over-budget team and month, compute the per-user cap at which spend would equal the budget.

    Uses water-filling over users sorted by ascending spend. A cap equal to one user's spend would cost
    the running total plus that amount for each remaining user. If this exceeds the budget, the user is
    capped. Capped users split equally the budget left after the uncapped users' spend.
    """
    user_spend = materialize(
        staged.filter(F.col("team").isNotNull())
        .groupBy("team", month_start("event_at").alias("budget_month"), "user_id")
        .agg(F.greatest(sum_usd(), F.lit(0.0)).alias("cost_usd"))
    )
    over_budget = (
        user_spend.groupBy(*TEAM_MONTH_KEY)
        .agg(sum_usd().alias("spend_usd"), F.count("*").alias("team_users"))
        .join(budgets, TEAM_MONTH_KEY)
        .filter((F.col("budget_usd") > 0) & (F.col("spend_usd") > F.col("budget_usd")))
    )
    cost_units = to_units("cost_usd")
    ranked = with_running_aggregates(
        user_spend.join(prepare_lookup(over_budget), TEAM_MONTH_KEY),
        {"users_so_far": running_count(), "spend_so_far": running_sum(cost_units)},
        order=["cost_usd", "user_id"],
        keys=TEAM_MONTH_KEY,
    )
    is_capped = F.col("spend_so_far") + cost_units * (
        F.col("team_users") - F.col("users_so_far")
    ) > to_units("budget_usd")
    return ranked.groupBy(*TEAM_MONTH_KEY, "budget_usd", "spend_usd", "team_users").agg(
        ((F.col("budget_usd") - sum_usd_if(~is_capped)) / F.count_if(is_capped)).alias(
            "cap_usd"
        ),
        F.count_if(is_capped).alias("capped_users"),
    )
