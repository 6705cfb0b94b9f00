"""Team attribution for calls that have no known team."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.names import is_known
from usage_ledger.functions.times import instant, utc_date, week_start
from usage_ledger.models.backoff import on_each_rung, with_backoff_prediction
from usage_ledger.operators.staging import each_id_once

# The user is the strongest predictor, especially within the same week, because users change teams.
_BACKOFF_LEVELS = [
    ["user", "week"],
    ["user"],
    ["feature", "model"],
    ["feature"],
    ["model"],
    [],
]
_DECAY_WEEKS = 8


def team_attribution_model(staged: DataFrame, train_before: date) -> DataFrame:
    """Predict the team for calls outside the training set: unattributed calls and a held-out ``test`` split.

    The prediction is a weighted majority vote in the most specific context seen in training, with
    weights decaying at a half-life of one week. ``confidence`` is the predicted team's share of the
    vote, shrunk toward 0 for contexts with few calls.
    """
    calls = staged.withColumns(
        {
            "user": F.when(is_known("user_id"), F.col("user_id")),
            "week": week_start("event_at"),
            "team": F.when(is_known("team"), F.col("team")),
            "trains": is_known("team")
            & F.coalesce(F.col("event_at") < instant(train_before), F.lit(False)),
        }
    )
    input_cols = ["user", "week", "feature", "model", "team"]

    age_weeks = F.floor(F.datediff(utc_date(instant(train_before)), "week") / 7)
    weight = F.pow(F.lit(2), _DECAY_WEEKS - F.least(age_weeks, F.lit(_DECAY_WEEKS)))
    votes = (
        each_id_once(calls.filter("trains"), *input_cols)
        .groupBy(*input_cols)
        .agg(F.count("*").alias("calls"))
        .transform(on_each_rung, _BACKOFF_LEVELS)
        .groupBy("context", "team")
        .agg(
            F.sum(F.col("calls") * weight).alias("weight"),
            F.sum("calls").alias("calls"),
        )
    )
    top_team = F.min(F.struct(-F.col("weight"), "team"))["team"]
    confidence = (
        F.max("weight") / F.sum("weight") * F.sum("calls") / (F.sum("calls") + 1)
    )
    prediction = F.struct(top_team.alias("team"), confidence.alias("confidence"))
    context_predictions = votes.groupBy("context").agg(prediction.alias("answer"))

    inference_df = each_id_once(calls.filter(~F.col("trains")), *input_cols)
    return with_backoff_prediction(
        inference_df, _BACKOFF_LEVELS, context_predictions
    ).select(
        "id",
        F.when(F.col("team").isNull(), "unattributed")
        .otherwise("test")
        .alias("split_name"),
        F.col("team").alias("actual_team"),
        F.col("answer.team").alias("predicted_team"),
        F.coalesce("answer.confidence", F.lit(0.0)).alias("confidence"),
    )
