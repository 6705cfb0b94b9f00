"""Detect the date on which a team migrated from one primary model to another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import (
    NANOSECONDS_PER_MS,
    to_units,
    to_usd,
    zero_if_null,
)
from usage_ledger.functions.times import utc_date
from usage_ledger.operators.marts import BASELINE_KEYS, drop_null_team_or_model
from usage_ledger.operators.ordered import top_per_group
from usage_ledger.operators.staging import each_id_once
from usage_ledger.session import materialize

_SUM_COLUMNS = ("calls", "units", "nanoseconds")
_SWITCH_KEY = ["team", "switch_date"]


def model_migrations(
    staged: DataFrame, min_gained_calls: int = 10, min_gained_percent: int = 5
) -> DataFrame:
    """Find each team's highest-scoring model switch, with the cost and latency before and after it.

    A switch's score is the number of calls to the old model before the switch date plus those to the new model
    from that date on. It is reported if the score exceeds the call count of the team's most used model by at least
    ``min_gained_calls`` and ``min_gained_percent`` of the team's calls. Ties are broken by earliest date, then by
    model name. Scores are computed from daily aggregates, and only the top two models before and after each date
    are paired, since the best pair of distinct models must be among them.
    """
    events = each_id_once(
        drop_null_team_or_model(staged),
        *BASELINE_KEYS,
        "event_at",
        "cost_usd",
        "latency_ms",
    )
    aggs = (
        F.count("*"),
        F.sum(to_units("cost_usd")),
        F.sum(F.rint(F.col("latency_ms") * NANOSECONDS_PER_MS)),
    )
    grouped = events.filter(F.col("event_at").isNotNull()).groupBy(
        *BASELINE_KEYS, utc_date("event_at").alias("switch_date")
    )
    daily = materialize(
        grouped.agg(
            *(agg.alias(name) for name, agg in zip(_SUM_COLUMNS, aggs, strict=True))
        )
    )

    model_totals = daily.groupBy(*BASELINE_KEYS).agg(F.sum("calls").alias("uses"))
    active_days = daily.groupBy("team").agg(F.collect_set("switch_date").alias("days"))
    first_day = F.array_min("days").alias("first_day")
    switch_date = F.explode("days").alias("switch_date")
    grid = (
        model_totals.join(active_days, "team")
        .select(*BASELINE_KEYS, first_day, switch_date)
        .join(daily, [*_SWITCH_KEY, "model"], "left")
    )
    date_window = Window.partitionBy(*BASELINE_KEYS).orderBy("switch_date")
    windows = {
        "old": date_window.rowsBetween(Window.unboundedPreceding, -1),
        "new": date_window.orderBy(F.desc("switch_date")).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    running_totals = {
        f"{side}_{name}": zero_if_null(F.sum(name).over(window))
        for side, window in windows.items()
        for name in _SUM_COLUMNS
    }
    candidates = materialize(
        grid.withColumns(running_totals).filter("switch_date > first_day")
    )

    def get_top_two_models(side: str) -> DataFrame:
        calls = F.col(f"{side}_calls")
        return top_per_group(
            candidates, _SWITCH_KEY, [calls.desc(), F.col("model")], 2, "place"
        ).select(
            *_SWITCH_KEY,
            F.col("model").alias(f"{side}_model"),
            calls,
            F.try_divide(to_usd(f"{side}_units"), calls).alias(f"{side}_cost_per_call"),
            F.try_divide(
                F.col(f"{side}_nanoseconds") / NANOSECONDS_PER_MS, calls
            ).alias(f"{side}_latency_ms"),
        )

    score = F.col("old_calls") + F.col("new_calls")
    switches = (
        get_top_two_models("old")
        .join(get_top_two_models("new"), _SWITCH_KEY)
        .filter("old_model != new_model")
    )
    best_switches = top_per_group(
        switches,
        ["team"],
        [score.desc(), "switch_date", "old_model", "new_model"],
        1,
        "place",
    )
    team_totals = model_totals.groupBy("team").agg(
        F.max("uses").alias("most_used"), F.sum("uses").alias("all_calls")
    )
    gained_calls = score - F.col("most_used")
    is_migration = (gained_calls >= min_gained_calls) & (
        100 * gained_calls >= min_gained_percent * F.col("all_calls")
    )
    metric_columns = [
        f"{side}_{metric}"
        for metric in ("calls", "cost_per_call", "latency_ms")
        for side in windows
    ]
    migrations = best_switches.join(team_totals, "team").filter(is_migration)
    return migrations.select(
        *_SWITCH_KEY,
        "old_model",
        "new_model",
        gained_calls.alias("gained_calls"),
        *metric_columns,
    )
