"""Gateway traffic analytics: failures, retries, peak load, repeated requests and truncated responses.

Request bodies are never shuffled. Calls are compared by a hash of the full body instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.json_values import variant_to_int
from usage_ledger.functions.names import digest
from usage_ledger.functions.numeric import (
    sum_usd,
    sum_usd_if,
    total_tokens,
    zero_if_null,
)
from usage_ledger.functions.times import DAY, day_start, fixed_interval, hour_start
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.operators.marts import BASELINE_KEYS
from usage_ledger.operators.metering import (
    attribute_calls,
    with_event_fields,
    parse_request,
    resolve_billed_model,
    resolve_request_model,
    is_successful,
)
from usage_ledger.operators.ordered import (
    running_sum,
    with_previous_value,
    with_running_aggregates,
)

RETRY_WINDOW = timedelta(minutes=5)
CACHE_TTL = timedelta(hours=1)

_CALL_SORT_COLUMNS = ["started_at", "call_id"]


def upstream_error_rates(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Count successful calls and failures by type, per hour and model that would be billed."""
    attempts = (
        resolve_billed_model(resolve_request_model(parse_request(calls), rates))
        .select(
            "call_id", hour_start("started_at").alias("call_hour"), "model", "status"
        )
        .distinct()
    )
    status = F.col("status")
    rate_limited = status == 429
    server_error = status.between(500, 599)
    return attempts.groupBy("call_hour", "model").agg(
        F.count("*").alias("calls"),
        F.count_if(is_successful()).alias("succeeded"),
        F.count_if(rate_limited).alias("rate_limited"),
        F.count_if(server_error).alias("server_errors"),
        F.count_if(status.isNull()).alias("no_response"),
        F.count_if(~(is_successful() | rate_limited | server_error)).alias(
            "other_errors"
        ),
        (F.count_if(~is_successful()) / F.count("*")).alias("failure_rate"),
    )


def retry_chains(calls: DataFrame, within: timedelta = RETRY_WINDOW) -> DataFrame:
    """Summarise each failed call and its retries: the user's identical requests made ``within`` a preceding failure."""
    request_keys = ["request", "user_id"]
    hashed_calls = (
        attribute_calls(calls.filter(F.col("request_body").isNotNull()))
        .select(
            "call_id",
            "user_id",
            digest("request_body").alias("request"),
            "status",
            "started_at",
            "finished_at",
        )
        .withColumn("failed", ~is_successful())
    )
    # Most requests never fail and belong to no chain, so filter them out before the sort.
    failed_requests = prepare_lookup(
        hashed_calls.filter("failed").select(*request_keys).distinct()
    )
    attempts = hashed_calls.join(failed_requests, request_keys, "left_semi").distinct()
    with_previous = with_previous_value(
        attempts,
        "previous",
        F.struct("failed", "finished_at"),
        request_keys,
        _CALL_SORT_COLUMNS,
    )
    is_retry = F.col("previous.failed") & (
        F.col("started_at") <= F.col("previous.finished_at") + fixed_interval(within)
    )
    flagged = with_previous.withColumn(
        "is_retry", F.coalesce(is_retry, F.lit(False))
    ).drop("previous")
    chain_attempts = flagged.filter("failed OR is_retry")
    chain_start_id = F.when(~F.col("is_retry"), F.col("call_id"))
    last_attempt = F.max(
        F.struct(*_CALL_SORT_COLUMNS, "status", "failed", "finished_at")
    )
    return (
        with_previous_value(
            chain_attempts,
            "opened_by",
            chain_start_id,
            request_keys,
            _CALL_SORT_COLUMNS,
        )
        .groupBy(
            F.coalesce(chain_start_id, "opened_by").alias("first_call_id"), "user_id"
        )
        .agg(
            F.count("*").alias("attempts"),
            last_attempt["status"].alias("last_status"),
            (~last_attempt["failed"]).alias("recovered"),
            (
                (
                    F.unix_micros(last_attempt["finished_at"])
                    - F.unix_micros(F.min("started_at"))
                )
                / 1000
            ).alias("elapsed_ms"),
        )
    )


def repeated_request_savings(
    calls: DataFrame, rates: DataFrame, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Estimate the savings per team and feature from a response cache scoped to each team and model.

    A call is a cache hit if the same request was last billed, or served from the cache, within ``ttl``.
    """
    billed_calls = (
        with_event_fields(calls, rates)
        .select(
            "call_id",
            "team",
            "feature",
            "model",
            digest("request_body").alias("body"),
            "started_at",
            "cost_usd",
        )
        .distinct()
    )
    is_cache_hit = F.col("started_at") <= F.col("last_asked") + fixed_interval(ttl)
    return (
        with_previous_value(
            billed_calls,
            "last_asked",
            F.col("started_at"),
            ["body", "team", "model"],
            _CALL_SORT_COLUMNS,
        )
        .groupBy("team", "feature")
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.count_if(is_cache_hit).alias("repeat_calls"),
            sum_usd_if(is_cache_hit).alias("repeat_cost_usd"),
            F.try_divide(sum_usd_if(is_cache_hit), sum_usd()).alias("saving_share"),
        )
    )


def output_cap_usage(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute output token utilisation and the cost of truncated responses, per feature and ``max_tokens``."""
    max_tokens = variant_to_int(F.col("request.max_tokens"))
    responses = (
        with_event_fields(
            calls,
            rates,
            request_fields=["max_tokens variant"],
            response_fields=["choices array<struct<finish_reason string>>"],
        )
        .select(
            "call_id",
            "feature",
            F.when(max_tokens > 0, max_tokens).alias("max_tokens"),
            (F.get("response.choices", 0)["finish_reason"] == "length").alias(
                "cut_off"
            ),
            "output_tokens",
            "cost_usd",
        )
        .distinct()
    )
    return (
        responses.groupBy("feature", "max_tokens")
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.count_if("cut_off").alias("cut_calls"),
            sum_usd_if(F.col("cut_off")).alias("cut_cost_usd"),
            F.avg("output_tokens").alias("avg_output_tokens"),
        )
        .withColumn("cap_fill", F.col("avg_output_tokens") / F.col("max_tokens"))
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return each hour's peak number of in-flight calls, measured at call starts, and when it was first reached.

    Uses a sweep line: each call contributes +1 at its start and -1 at its end, and the running sum is the concurrency.
    """
    intervals = calls.filter(F.col("finished_at") > F.col("started_at")).select(
        "call_id", "started_at", "finished_at"
    )
    deltas = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("finished_at").alias("at"), F.lit(-1).alias("change")),
    )
    net_deltas = (
        intervals.distinct()
        .select(F.inline(deltas))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    peak = F.min(F.struct((-F.col("in_flight")).alias("depth"), "at"))
    return (
        with_running_aggregates(
            net_deltas, {"in_flight": running_sum("change")}, ["at"]
        )
        .filter(F.col("starts") > 0)
        .groupBy(hour_start("at").alias("call_hour"))
        .agg(
            F.sum("starts").alias("calls"),
            (-peak["depth"]).alias("peak_in_flight"),
            peak["at"].alias("peak_at"),
        )
    )


def peak_token_rate(staged: DataFrame, span_s: int = 60) -> DataFrame:
    """Return peak tokens and calls over a sliding window of ``span_s`` seconds, per day, team and model.

    Events are pre-aggregated per second, and each day's last seconds are replicated into the next day. Days can
    then be processed independently, and window partition size is bounded by seconds rather than by traffic.
    """
    if not 0 < span_s <= DAY:
        raise ValueError("the span must be between a second and a day")
    per_second = staged.groupBy(*BASELINE_KEYS, "event_at").agg(
        F.sum(total_tokens()).alias("tokens"), F.count("*").alias("calls")
    )
    event_day = day_start("event_at")
    span_end_day = day_start(
        F.col("event_at") + fixed_interval(timedelta(seconds=span_s - 1))
    )
    day_window = Window.partitionBy("event_date", *BASELINE_KEYS).orderBy(
        F.unix_seconds("event_at")
    )

    def rolling_sum(column: str) -> Column:
        """Sum over the span by subtracting two running totals; a sliding frame would be recomputed for each row."""
        total_before_span = F.sum(column).over(
            day_window.rangeBetween(Window.unboundedPreceding, -span_s)
        )
        return F.sum(column).over(day_window) - zero_if_null(total_before_span)

    peak = F.min(F.struct((-F.col("tokens")).alias("depth"), "event_at"))
    return (
        per_second.withColumn(
            "event_date", F.explode(F.array_distinct(F.array(event_day, span_end_day)))
        )
        .withColumns({"tokens": rolling_sum("tokens"), "calls": rolling_sum("calls")})
        .filter(F.col("event_at") >= F.col("event_date"))
        .groupBy("event_date", *BASELINE_KEYS)
        .agg(
            (-peak["depth"]).alias("peak_tokens"),
            F.max("calls").alias("peak_calls"),
            peak["event_at"].alias("peak_tokens_at"),
        )
    )
