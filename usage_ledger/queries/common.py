"""Shared query helpers: default reporting dates, input readers and output directory resolution."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.analytics.budgets import monthly_budgets
from usage_ledger.operators.reports import grand_total_cost, order_report
from usage_ledger.operators.staging import stage_events
from usage_ledger.session import new_run_dir
from usage_ledger.sources.inputs import read_input

log = logging.getLogger(__name__)

# Default reporting period, used unless the caller passes other dates.
PREVIOUS_MONTH = date(2025, 2, 1)
SECOND_WEEK = date(2025, 2, 8)
CURRENT_MONTH = date(2025, 3, 1)
LAST_WEEK = date(2025, 3, 25)
LAST_DAY = date(2025, 3, 31)
PERIOD_CLOSE = datetime(2025, 3, 31, 23, tzinfo=UTC)
MID_MONTH = date(2025, 3, 15)
NEXT_MONTH = date(2025, 4, 1)


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "inference_events")


def read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_events(read_raw_events(spark, data_dir))


def read_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "event_messages")


def read_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_calls")


def model_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_rates")


def read_team_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_budgets(read_input(spark, data_dir, "budget_lines"))


def resolve_output_dir(spark: SparkSession, target: str | None, job_name: str) -> str:
    """Return ``target``, or a new run directory on the cluster's shared storage. Reusing a target resumes the job."""
    return str(target).rstrip("/") if target else new_run_dir(spark, job_name)


def finalise_report(report_df: DataFrame, **counts: int) -> DataFrame:
    """Add the grand total and any ``counts`` to a materialized team report as literal columns, then sort it."""
    grand_total = grand_total_cost(report_df).first()[0]
    log.info("all teams together spent %.6f USD", grand_total)
    count_cols = {name: F.lit(value).cast("long") for name, value in counts.items()}
    return order_report(
        report_df.withColumns({"grand_total_usd": F.lit(grand_total), **count_cols})
    )
