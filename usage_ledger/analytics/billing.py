"""Reconcile recorded costs against rate cards, price history and provider charges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.names import clean_name, has_request_id
from usage_ledger.functions.numeric import (
    round_usd,
    sum_usd,
    sum_usd_if,
    to_units,
    zero_if_null,
)
from usage_ledger.functions.times import utc_date
from usage_ledger.operators.joins import broadcast_if_small, prepare_lookup
from usage_ledger.operators.metering import with_event_fields
from usage_ledger.operators.pricing import (
    attach_rates,
    price_calls,
    infer_provider,
    token_cost,
)
from usage_ledger.operators.staging import (
    drop_null_event_time,
    each_id_once,
    fill_measures,
)
from usage_ledger.schemas import RATE_CHANGE


def rate_card_usage(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return rates and usage for every model in the rate card or the events, without normalizing model names."""
    usage = (
        raw.filter(F.col("model").isNotNull())
        .groupBy("model")
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("cost_usd"),
            F.max("event_ts").alias("last_used_ts"),
        )
    )
    return attach_rates(
        usage.join(rates.select("model"), "model", "full"), rates
    ).select(
        "model",
        "listed",
        infer_provider("model").alias("provider"),
        "input_per_1k",
        "output_per_1k",
        zero_if_null("calls").alias("calls"),
        zero_if_null("cost_usd").alias("stored_cost_usd"),
        "last_used_ts",
    )


def pricing_audit(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare stored costs with the current rate card per normalized model name.

    ``respelled_calls`` counts the mispriced calls whose model name was changed by normalization.
    """
    events = fill_measures(drop_null_event_time(raw)).withColumns(
        {"sent_model": F.col("model"), "model": clean_name("model")}
    )
    priced = attach_rates(events, rates).withColumn("card_usd", token_cost())
    is_mispriced = to_units("cost_usd") != to_units("card_usd")
    return priced.groupBy("model", "listed").agg(
        F.count("*").alias("calls"),
        F.count_if(is_mispriced).alias("mispriced_calls"),
        F.count_if(is_mispriced & (F.col("sent_model") != F.col("model"))).alias(
            "respelled_calls"
        ),
        sum_usd().alias("stored_cost_usd"),
        sum_usd("card_usd").alias("card_cost_usd"),
        round_usd(sum_usd() - sum_usd("card_usd")).alias("difference_usd"),
    )


def price_periods(rate_changes: DataFrame) -> DataFrame:
    """Drop rate changes with null fields and give the rest a validity interval [``effective_at``, ``replaced_at``).

    A change superseded by a correction with the same ``effective_at`` gets an empty interval.
    """
    model_window = Window.partitionBy("model").orderBy("effective_at", "change_id")
    return rate_changes.dropna(subset=RATE_CHANGE.names).withColumn(
        "replaced_at", F.lead("effective_at").over(model_window)
    )


def reprice_history(
    staged: DataFrame, rate_changes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Reprice each call as of its completion time, using the price history, then the rate card, then the fallback.

    A model's validity intervals don't overlap, so this as-of lookup is an equi-join that preserves the row count.
    """
    calls = attach_rates(
        each_id_once(
            staged, "event_at", "model", "input_tokens", "output_tokens", "cost_usd"
        ),
        rates,
    )
    periods = price_periods(rate_changes).withColumnsRenamed(
        {
            "model": "changed_model",
            "input_per_1k": "dated_input",
            "output_per_1k": "dated_output",
        }
    )
    as_of_condition = [
        F.col("model") == F.col("changed_model"),
        F.col("event_at") >= F.col("effective_at"),
        F.col("replaced_at").isNull() | (F.col("event_at") < F.col("replaced_at")),
    ]
    price_source = (
        F.when(F.col("change_id").isNotNull(), "history")
        .when(F.col("listed"), "card")
        .otherwise("fallback")
    )
    return (
        calls.join(broadcast_if_small(periods), as_of_condition, "left")
        .withColumns(
            {
                f"{side}_per_1k": F.coalesce(f"dated_{side}", f"{side}_per_1k")
                for side in ("input", "output")
            }
        )
        .select(
            "id",
            "event_at",
            "model",
            F.col("cost_usd").alias("stored_cost_usd"),
            price_source.alias("price_source"),
            "change_id",
            token_cost().alias("repriced_cost_usd"),
        )
    )


def stale_price_periods(repriced: DataFrame) -> DataFrame:
    """Find the date ranges in which the gateway billed a model at rates other than the effective ones.

    ``repriced`` is the output of ``reprice_history``; calls priced at the fallback rate are excluded. A day is
    stale if most of the model's calls are mispriced, so a few misspelled model names can't trigger it. Days
    without calls don't split a range.
    """
    priced = repriced.filter(F.col("price_source") != "fallback")
    daily = priced.groupBy("model", utc_date("event_at").alias("day")).agg(
        F.count("*").alias("calls"),
        F.count_if(to_units("stored_cost_usd") != to_units("repriced_cost_usd")).alias(
            "mispriced_calls"
        ),
        sum_usd("stored_cost_usd").alias("stored_cost_usd"),
        sum_usd("repriced_cost_usd").alias("repriced_cost_usd"),
    )
    is_stale = 2 * F.col("mispriced_calls") > F.col("calls")
    stored_cost = sum_usd("stored_cost_usd")
    repriced_cost = sum_usd("repriced_cost_usd")
    return (
        daily.withColumn(
            "good_days_so_far",
            F.count_if(~is_stale).over(Window.partitionBy("model").orderBy("day")),
        )
        .filter(is_stale)
        .groupBy("model", "good_days_so_far")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("calls").alias("calls"),
            F.sum("mispriced_calls").alias("mispriced_calls"),
            stored_cost.alias("stored_cost_usd"),
            round_usd(stored_cost - repriced_cost).alias("overbilled_usd"),
        )
        .drop("good_days_so_far")
    )


def charge_reconciliation(staged: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the requests whose metered cost and provider charges don't match, for providers that export charges.

    The two sides are unioned and aggregated. Unlike a join, this partially aggregates the rows of a
    skewed request id before the shuffle.
    """
    keys = ["provider", "request_id"]
    charges = charges.withColumn("provider", clean_name("provider"))
    exporting_providers = prepare_lookup(charges.select("provider").distinct())
    metered = each_id_once(
        staged.filter(has_request_id()).join(
            exporting_providers, "provider", "left_semi"
        ),
        *keys,
        "cost_usd",
    )
    charged = (
        charges.filter(has_request_id())
        .select("charge_id", *keys, "amount_usd")
        .distinct()
    )
    is_event = F.col("id").isNotNull()
    totals = (
        metered.unionByName(charged, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("id").alias("metered_events"),
            sum_usd_if(is_event).alias("metered_usd"),
            F.count("charge_id").alias("charge_lines"),
            sum_usd_if(~is_event, "amount_usd").alias("charged_usd"),
        )
    )
    status = (
        F.when(F.col("charge_lines") == 0, "not_charged")
        .when(F.col("metered_events") == 0, "not_metered")
        .when(F.col("metered_usd") != F.col("charged_usd"), "amount_differs")
    )
    return totals.select(*keys, status.alias("status"), *totals.columns[2:]).filter(
        F.col("status").isNotNull()
    )


def model_switch_savings(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate the cost of each team and feature on every rate card model, assuming the same token counts.

    Events are aggregated to one row per team and feature before the cross join with the rate card.
    """
    keys = ["team", "feature"]
    token_sums = [
        F.sum(column).alias(column) for column in ("input_tokens", "output_tokens")
    ]
    per_model = staged.groupBy(*keys, "model").agg(
        F.count("*").alias("calls"), sum_usd().alias("cost_usd"), *token_sums
    )
    listed_calls = F.collect_list(F.when(F.col("listed"), F.struct("model", "calls")))
    per_feature = (
        attach_rates(per_model, rates)
        .groupBy(*keys)
        .agg(
            sum_usd().alias("current_cost_usd"),
            *token_sums,
            F.map_from_entries(listed_calls).alias("calls_by_model"),
        )
    )
    candidate_rates = rates.select(
        F.col("model").alias("candidate_model"), "input_per_1k", "output_per_1k"
    )
    return (
        per_feature.crossJoin(broadcast_if_small(candidate_rates))
        .withColumn("candidate_cost_usd", token_cost())
        .select(
            *keys,
            "candidate_model",
            "current_cost_usd",
            "candidate_cost_usd",
            round_usd(F.col("current_cost_usd") - F.col("candidate_cost_usd")).alias(
                "saving_usd"
            ),
            zero_if_null(
                F.try_element_at("calls_by_model", F.col("candidate_model"))
            ).alias("calls_on_candidate"),
            F.rank()
            .over(Window.partitionBy(*keys).orderBy("candidate_cost_usd"))
            .alias("price_rank"),
        )
    )


def billed_model_overrides(calls: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarize, per team and model pair, the calls whose billed model a header overrode and the cost difference."""
    overridden = (
        with_event_fields(calls, rates)
        .filter(F.col("model") != F.col("request_model"))
        .select(
            "call_id",
            "team",
            "request_model",
            "model",
            "input_tokens",
            "output_tokens",
            "cost_usd",
        )
        .distinct()
    )
    return (
        price_calls(overridden, rates, model="request_model", cost="called_usd")
        .groupBy(
            "team",
            F.col("request_model").alias("called_model"),
            F.col("model").alias("billed_model"),
        )
        .agg(
            F.count("*").alias("calls"),
            sum_usd().alias("billed_cost_usd"),
            sum_usd("called_usd").alias("called_cost_usd"),
            round_usd(sum_usd() - sum_usd("called_usd")).alias("difference_usd"),
        )
    )


def audit_sample(staged: DataFrame, sample_size: int = 500, seed: int = 1) -> DataFrame:
    """Sample about ``sample_size`` calls with probability proportional to cost.

    Summing the weighted costs of any subset gives an unbiased (Horvitz-Thompson) estimate of that
    subset's spend. Each call's random draw is a hash of its id and the seed, so the sample doesn't
    depend on row order, partitioning or task retries.
    """
    paid_calls = staged.filter(F.col("cost_usd") > 0)
    total_cost = each_id_once(paid_calls, "cost_usd").agg(sum_usd()).scalar()
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(
        1 << 53
    )
    return (
        paid_calls.withColumn(
            "inclusion_probability",
            F.least(F.lit(1.0), sample_size * F.col("cost_usd") / total_cost),
        )
        .filter(uniform_draw < F.col("inclusion_probability"))
        .transform(each_id_once, "team", "model", "cost_usd", "inclusion_probability")
        .withColumn(
            "weighted_cost_usd", F.col("cost_usd") / F.col("inclusion_probability")
        )
    )
