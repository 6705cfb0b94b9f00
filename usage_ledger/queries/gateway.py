"""Queries on the gateway's call log."""

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.analytics import billing, conversations, traffic
from usage_ledger.operators import metering
from usage_ledger.operators.pricing import DEFAULT_MODEL, FALLBACK_PRICES, Prices
from usage_ledger.queries.common import read_call_log, model_rates, resolve_output_dir
from usage_ledger.sources.warehouse import Warehouse


def meter_calls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    default_model: str = DEFAULT_MODEL,
    fallback: Prices = FALLBACK_PRICES,
) -> DataFrame:
    """Convert successful calls to priced events attributed to a team, user and feature, and write the events."""
    events_df = metering.meter_calls(
        read_call_log(spark, data_dir),
        model_rates(spark, data_dir),
        default_model,
        fallback,
    )
    return (
        Warehouse(resolve_output_dir(spark, target, "metering"))
        .table("metered_events")
        .replace(events_df)
    )


def unmetered_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged calls that produced no event, with the reason. Includes unbilled successful calls."""
    return metering.unmetered_calls(read_call_log(spark, data_dir))


def billed_model_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost impact per team of billing calls as a different model from the one called."""
    return billing.billed_model_overrides(
        read_call_log(spark, data_dir), model_rates(spark, data_dir)
    )


def repeated_request_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings per team and feature from a response cache with a one-hour TTL."""
    return traffic.repeated_request_savings(
        read_call_log(spark, data_dir), model_rates(spark, data_dir)
    )


def conversation_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each conversation, including the context resent on every turn."""
    return conversations.conversation_costs(
        read_call_log(spark, data_dir), model_rates(spark, data_dir)
    )


def upstream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upstream error rates and types per hour and model. These cannot be derived from events alone."""
    return traffic.upstream_error_rates(
        read_call_log(spark, data_dir), model_rates(spark, data_dir)
    )


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed calls with their retries and report attempt count, duration and whether they recovered."""
    return traffic.retry_chains(read_call_log(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of in-flight gateway calls per hour."""
    return traffic.peak_concurrency(read_call_log(spark, data_dir))


def output_cap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature's responses hit the requested output token limit, and their cost."""
    return traffic.output_cap_usage(
        read_call_log(spark, data_dir), model_rates(spark, data_dir)
    )
