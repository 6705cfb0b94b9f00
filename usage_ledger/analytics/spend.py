"""Spend reports over staged events: chargeback statements, trends and unit costs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.names import is_known
from usage_ledger.functions.numeric import (
    round_usd,
    divide_half_up,
    sum_usd,
    sum_usd_if,
    to_units,
    to_usd,
    total_tokens,
    zero_if_null,
)
from usage_ledger.functions.stats import mean_usd
from usage_ledger.functions.times import month_start, utc_date, week_start
from usage_ledger.operators.joins import join_null_safe, prepare_lookup
from usage_ledger.operators.marts import BASELINE_KEYS, latency_band_cost
from usage_ledger.operators.ordered import top_per_group
from usage_ledger.operators.pricing import PROVIDER_PREFIXES
from usage_ledger.operators.staging import each_id_once, finished_between, stage_events
from usage_ledger.session import materialize

# Team and model scorecard query over the views created by ``marts.register_views``.
SCORECARD_SQL = """
WITH team_use AS (
    SELECT team, model,
           count(DISTINCT event_date) AS active_days,
           sum(call_count) AS calls,
           sum(total_cost_usd) AS cost_usd,
           sum(total_output_tokens) AS output_tokens
    FROM daily_team_cost
    WHERE team IS NOT NULL AND model IS NOT NULL
    GROUP BY team, model
),
model_use AS (
    SELECT model, try_divide(sum(total_cost_usd), sum(total_output_tokens)) * 1000 AS model_cost_per_1k
    FROM model_efficiency
    GROUP BY model
),
flagged AS (
    SELECT team, model, count_if(is_anomaly) AS anomaly_hours
    FROM cost_anomalies
    GROUP BY team, model
)
SELECT team, model, active_days, calls, cost_usd, anomaly_hours,
       try_divide(cost_usd, output_tokens) * 1000 AS team_cost_per_1k,
       model_cost_per_1k
FROM team_use
JOIN flagged USING (team, model)
JOIN model_use USING (model)
"""


def monthly_chargeback(staged: DataFrame) -> DataFrame:
    """Build the monthly chargeback statement from deduplicated calls, with subtotals by team, feature and model.

    ``level`` distinguishes the nulls in subtotal rows from null dimension values in the data.
    """
    dimensions = ["team", "feature", "model"]
    token_columns = ["input_tokens", "output_tokens"]
    keys = ["event_month", *dimensions]
    calls = each_id_once(
        staged.withColumn("event_month", month_start("event_at")),
        *keys,
        *token_columns,
        "cost_usd",
    )
    sums = [
        *(F.sum(column).alias(column) for column in token_columns),
        sum_usd().alias("cost_usd"),
    ]
    # Pre-aggregate at the finest grain so the grouping sets don't replicate every event once per level.
    pre_aggregated = calls.groupBy(*keys).agg(F.count("*").alias("calls"), *sums)
    subtotals = pre_aggregated.groupingSets(
        [keys[:depth] for depth in range(1, len(keys) + 1)], *keys
    )
    level = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in reversed(dimensions)),
        F.lit("month"),
    )
    line_items = materialize(
        subtotals.agg(level.alias("level"), F.sum("calls").alias("calls"), *sums)
    )
    monthly_totals = line_items.filter(F.col("level") == "month").select(
        "event_month", F.col("cost_usd").alias("month_usd")
    )
    return join_null_safe(line_items, monthly_totals, ["event_month"]).select(
        "level",
        *keys,
        "calls",
        *token_columns,
        "cost_usd",
        F.try_divide("cost_usd", "month_usd").alias("month_share"),
    )


def daily_spend(staged: DataFrame) -> DataFrame:
    """Aggregate calls and cost per team and ``spend_date``. Days without events are omitted."""
    return staged.groupBy("team", utc_date("event_at").alias("spend_date")).agg(
        F.count("*").alias("calls"), sum_usd().alias("cost_usd")
    )


def rolling_team_spend(staged: DataFrame) -> DataFrame:
    """Return daily spend per team with rolling 7-day and month-to-date totals.

    Missing days are zero-filled from the team's first day through the latest day of any team.
    """
    daily = materialize(daily_spend(staged))
    last_day = daily.agg(F.max("spend_date")).scalar()
    team_window = Window.partitionBy("team").orderBy("spend_date")
    month_to_date_window = Window.partitionBy(
        "team", F.trunc("spend_date", "month")
    ).orderBy("spend_date")
    is_active_day = F.col("day") == F.col("spend_date")
    return (
        # Fill date gaps by exploding each active day into itself and the inactive days that follow it.
        daily.withColumn(
            "idle_until",
            F.coalesce(F.date_sub(F.lead("spend_date").over(team_window), 1), last_day),
        )
        .withColumn("day", F.explode(F.sequence("spend_date", "idle_until")))
        .select(
            "team",
            F.col("day").alias("spend_date"),
            zero_if_null(F.when(is_active_day, F.col("calls"))).alias("calls"),
            zero_if_null(F.when(is_active_day, F.col("cost_usd"))).alias("cost_usd"),
        )
        .withColumns(
            {
                "trailing_7d_usd": sum_usd(over=team_window.rowsBetween(-6, 0)),
                "prior_7d_usd": zero_if_null(
                    sum_usd(over=team_window.rowsBetween(-13, -7))
                ),
                "month_to_date_usd": sum_usd(over=month_to_date_window),
            }
        )
        .withColumn("week_ratio", F.try_divide("trailing_7d_usd", "prior_7d_usd"))
    )


def spend_change_drivers(raw: DataFrame, before: date, after: date) -> DataFrame:
    """Decompose the change in spend between two months into price and volume effects, per team and model.

    The price effect is the later month's cost minus the cost of its tokens at the earlier month's cost per
    token; the volume effect is the remainder. ``before`` and ``after`` can be any dates in the two months.
    Takes raw events so that the date filter is pushed down and the scan skips all other months.
    """
    months = {"before": before.replace(day=1), "after": after.replace(day=1)}
    scan_filters = [
        finished_between(start, (start + timedelta(days=31)).replace(day=1))
        for start in months.values()
    ]
    in_month = {
        period: month_start("event_at") == F.lit(start)
        for period, start in months.items()
    }
    totals = (
        stage_events(raw.filter(scan_filters[0] | scan_filters[1]))
        .groupBy(*BASELINE_KEYS)
        .agg(
            *(
                zero_if_null(F.sum(F.when(in_month[period], total_tokens()))).alias(
                    f"tokens_{period}"
                )
                for period in months
            ),
            *(
                sum_usd_if(in_month[period]).alias(f"cost_{period}_usd")
                for period in months
            ),
        )
    )
    tokens_before, tokens_after = (
        F.col(f"tokens_{period}").cast("decimal(18,0)") for period in months
    )
    cost_before, cost_after = (
        to_units(f"cost_{period}_usd").cast("decimal(19,0)") for period in months
    )
    price_effect = divide_half_up(
        cost_after * tokens_before - cost_before * tokens_after, tokens_before
    )
    return totals.withColumn(
        "price_effect_usd", to_usd(zero_if_null(price_effect))
    ).withColumn(
        "volume_effect_usd",
        round_usd(
            F.col("cost_after_usd")
            - F.col("cost_before_usd")
            - F.col("price_effect_usd")
        ),
    )


def costliest_calls(staged: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most expensive calls per day, with each cost as a multiple of the model's mean cost.

    Only four columns are shuffled and ranked; the remaining columns are joined back from a second scan.
    """
    costs = each_id_once(staged, "event_date", "model", "cost_usd")
    top_calls = top_per_group(
        costs, ["event_date"], [F.desc("cost_usd"), F.asc("id")], top_n, "cost_rank"
    )
    model_means = costs.groupBy("model").agg(mean_usd("cost_usd").alias("model_mean"))
    ranked = join_null_safe(top_calls, model_means, ["model"]).select(
        "id",
        "cost_rank",
        F.try_divide("cost_usd", "model_mean").alias("times_model_mean"),
    )
    detail_columns = [
        "team",
        "user_id",
        "feature",
        "model",
        "input_tokens",
        "output_tokens",
        "cost_usd",
    ]
    enriched = staged.join(prepare_lookup(ranked), "id")
    return enriched.select(
        "event_date", "cost_rank", "id", *detail_columns, "times_model_mean"
    ).distinct()


def feature_unit_costs(staged: DataFrame) -> DataFrame:
    """Return each feature's unit costs, distinct users and teams, fast and slow spend, and highest-spend model.

    Grouping sets aggregate each feature by model, by user and by team in one pass. The model rows provide
    the totals; the user and team rows are only used for distinct counts.
    """
    dimensions = ["model", "user_id", "team"]
    subtotals = staged.groupingSets(
        [["feature", name] for name in dimensions], "feature", *dimensions
    ).agg(
        (F.grouping("model") == 0).alias("by_model"),
        F.count("*").alias("calls"),
        sum_usd().alias("cost_usd"),
        *latency_band_cost("fast_cost_usd", "slow_cost_usd"),
    )
    is_model_row = F.col("by_model")
    calls = F.sum(F.when(is_model_row, F.col("calls")))
    cost = sum_usd_if(is_model_row)
    users = F.count("user_id")
    model_sort_key = F.when(
        F.col("model").isNotNull(), F.struct(-F.col("cost_usd"), "model")
    )
    return subtotals.groupBy("feature").agg(
        calls.alias("calls"),
        cost.alias("cost_usd"),
        users.alias("unique_users"),
        F.count("team").alias("unique_teams"),
        (cost / calls).alias("cost_per_call"),
        F.try_divide(cost, users).alias("cost_per_user"),
        *(
            sum_usd_if(is_model_row, column).alias(column)
            for column in ("fast_cost_usd", "slow_cost_usd")
        ),
        F.min(model_sort_key)["model"].alias("main_model"),
    )


def provider_mix(staged: DataFrame) -> DataFrame:
    """Pivot each team's weekly spend by provider and add the largest provider's share of the total."""
    provider = F.col("provider")
    provider_filters = {f"{name}_usd": provider == name for name in PROVIDER_PREFIXES}
    provider_filters["other_usd"] = provider.isNull() | ~provider.isin(
        *PROVIDER_PREFIXES
    )
    return (
        staged.groupBy(week_start("event_at").alias("week_start"), "team")
        .agg(
            *(
                sum_usd_if(condition).alias(name)
                for name, condition in provider_filters.items()
            ),
            sum_usd().alias("total_usd"),
        )
        .withColumn(
            "largest_share", F.try_divide(F.greatest(*provider_filters), "total_usd")
        )
    )


def unattributed_spend(staged: DataFrame) -> DataFrame:
    """Return the daily calls and spend with a missing team, user, feature, or any of the three."""
    missing_filters = {name: ~is_known(name) for name in ("team", "user_id", "feature")}
    missing_filters["any"] = (
        missing_filters["team"]
        | missing_filters["user_id"]
        | missing_filters["feature"]
    )

    def summarize_dimension(dimension: str, is_missing: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.count_if(is_missing).alias("missing_calls"),
            sum_usd_if(is_missing).alias("missing_cost_usd"),
        )

    return (
        staged.groupBy("event_date")
        .agg(
            F.array(
                *(summarize_dimension(*item) for item in missing_filters.items())
            ).alias("lines")
        )
        .select("event_date", F.inline("lines"))
        .withColumn("missing_share", F.try_divide("missing_cost_usd", "cost_usd"))
    )
