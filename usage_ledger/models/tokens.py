"""Token usage prediction from the request alone."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.json_values import variant_to_int
from usage_ledger.functions.names import clean_name
from usage_ledger.functions.numeric import zero_if_null
from usage_ledger.functions.times import instant
from usage_ledger.models.backoff import on_each_rung, with_backoff_prediction
from usage_ledger.models.regression import fit_two_predictor_ols
from usage_ledger.operators.metering import with_event_fields
from usage_ledger.session import materialize

# Output length depends on the task and the model.
_BACKOFF_LEVELS = [["task", "model"], ["task"], ["model"], []]
_MIN_EXAMPLES = 2
_CHARACTERS_PER_TOKEN = 4


def request_sizes(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Return deduplicated metered calls that report both token counts, with the features known at request time."""
    max_tokens = variant_to_int(F.col("request.max_tokens"))
    message_texts = F.col("request.messages.content")
    return (
        with_event_fields(
            calls,
            rates,
            request_fields=[
                "messages array<struct<content string>>",
                "max_tokens variant",
            ],
        )
        .filter("usage_complete")
        .select(
            "call_id",
            "started_at",
            "model",
            clean_name("feature").alias("task"),
            F.coalesce(
                F.length(F.array_join(message_texts, "")), F.length("request_body")
            ).alias("characters"),
            zero_if_null(F.array_size(message_texts)).alias("messages"),
            F.when(max_tokens > 0, max_tokens).alias("max_tokens"),
            "input_tokens",
            "output_tokens",
        )
        .distinct()
    )


def precall_token_estimate(
    calls: DataFrame, rates: DataFrame, train_before: date
) -> DataFrame:
    """Predict token counts for calls started on or after ``train_before``, alongside the actual counts.

    Input tokens are a linear function of the request's character and message counts. Output tokens are the
    training median for the most specific matching context, capped at the request's ``max_tokens``.
    """
    features_df = materialize(request_sizes(calls, rates))
    is_training = F.col("started_at") < instant(train_before)
    train_df = features_df.filter(is_training)

    fit = fit_two_predictor_ols(
        train_df, [], "characters", "messages", "input_tokens"
    ).first()
    if fit.intercept is None:
        predicted_input = F.col("characters") / _CHARACTERS_PER_TOKEN
    else:
        predicted_input = (
            fit.intercept
            + fit.first_slope * F.col("characters")
            + fit.second_slope * F.col("messages")
        )

    # The median's aggregation buffer holds one counter per distinct token count, however many calls a context has.
    median_output = (
        on_each_rung(train_df, _BACKOFF_LEVELS)
        .groupBy("context")
        .agg(F.median("output_tokens").alias("answer"), F.count("*").alias("examples"))
        .filter(F.col("examples") >= _MIN_EXAMPLES)
    )
    return with_backoff_prediction(
        features_df.filter(~is_training), _BACKOFF_LEVELS, median_output
    ).select(
        "call_id",
        "model",
        "input_tokens",
        "output_tokens",
        F.greatest(F.round(predicted_input, 2), F.lit(0.0)).alias(
            "predicted_input_tokens"
        ),
        F.least(F.greatest("answer", F.lit(0)), "max_tokens")
        .cast("double")
        .alias("predicted_output_tokens"),
    )
