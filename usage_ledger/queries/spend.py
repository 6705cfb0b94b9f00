"""Queries on spend: statements, trends, users, budgets and prices."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from usage_ledger.analytics import billing, budgets, migrations, spend, users
from usage_ledger.plans import books
from usage_ledger.queries.common import (
    CURRENT_MONTH,
    PREVIOUS_MONTH,
    model_rates,
    resolve_output_dir,
    read_staged_events,
    read_raw_events,
    read_team_budgets,
    read_topic_messages,
)
from usage_ledger.sources.inputs import read_input
from usage_ledger.sources.warehouse import Warehouse


def monthly_chargeback(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the monthly chargeback statement, with subtotals by team, feature and model."""
    statement_df = spend.monthly_chargeback(read_staged_events(spark, data_dir))
    return (
        Warehouse(resolve_output_dir(spark, target, "chargeback"))
        .table("monthly_chargeback")
        .replace(statement_df)
    )


def month_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    grace: timedelta = books.GRACE,
    as_of: date | None = None,
) -> DataFrame:
    """Append each closed month's statement to the ledger, with late events as adjustments, and return the ledger."""
    ledger = books.ledger_of(Warehouse(resolve_output_dir(spark, target, "books")))
    books.close_months(read_topic_messages(spark, data_dir), ledger, as_of, grace)
    return ledger.read(spark)


def allocate_provider_bills(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Allocate each provider's monthly bill to teams, including unattributed charges, and write the result."""
    table = Warehouse(resolve_output_dir(spark, target, "allocation")).table(
        "bill_allocation"
    )
    charges_df = read_input(spark, data_dir, "provider_charges")
    return books.publish_allocation(
        read_staged_events(spark, data_dir), charges_df, table
    )


def rolling_team_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily spend per team, with trailing-week, prior-week and month-to-date totals."""
    return spend.rolling_team_spend(read_staged_events(spark, data_dir))


def spend_change_drivers(
    spark: SparkSession,
    data_dir: str,
    before: date = PREVIOUS_MONTH,
    after: date = CURRENT_MONTH,
) -> DataFrame:
    """Decompose the change in spend between two months into volume and price effects per team and model."""
    return spend.spend_change_drivers(read_raw_events(spark, data_dir), before, after)


def model_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each team's primary model, with the migration date and the cost and latency impact."""
    return migrations.model_migrations(read_staged_events(spark, data_dir))


def costliest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most expensive calls per day."""
    return spend.costliest_calls(read_staged_events(spark, data_dir))


def feature_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's cost per call, cost per user, reach and primary model."""
    return spend.feature_unit_costs(read_staged_events(spark, data_dir))


def provider_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly spend per provider and its concentration in the top provider."""
    return spend.provider_mix(read_staged_events(spark, data_dir))


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spend that cannot be attributed to a team, user or feature."""
    return spend.unattributed_spend(read_staged_events(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by spend per team and month."""
    return users.top_users(read_staged_events(spark, data_dir))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by spend, with their cumulative share of the total for Pareto analysis."""
    return users.spend_concentration(read_staged_events(spark, data_dir))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by cohort age for weekly cohorts of new users."""
    return users.user_cohorts(read_staged_events(spark, data_dir))


def team_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's team membership periods and the spend in each."""
    return users.team_membership_history(read_staged_events(spark, data_dir))


def heavy_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and feature combinations that account for at least 0.1% of total spend."""
    return users.heavy_spenders(read_staged_events(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily distinct-user sketches per team and use them to estimate daily, weekly and monthly active users."""
    table = Warehouse(resolve_output_dir(spark, target, "active-users")).table(
        "daily_user_sketches"
    )
    return users.approx_active_users(
        table.replace(users.daily_user_sketches(read_staged_events(spark, data_dir)))
    )


def budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's monthly spend with its budget and report the date the budget was exhausted."""
    return budgets.budget_burn(
        read_staged_events(spark, data_dir), read_team_budgets(spark, data_dir)
    )


def user_cap_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly per-user cap that would have kept each overspending team exactly on budget."""
    return budgets.user_cap_for_budget(
        read_staged_events(spark, data_dir), read_team_budgets(spark, data_dir)
    )


def rate_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate card with actual traffic to find unused models and spend billed at fallback prices."""
    return billing.rate_card_usage(
        read_raw_events(spark, data_dir), model_rates(spark, data_dir)
    )


def pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-model discrepancies between recorded cost and cost recomputed from the current rate card."""
    return billing.pricing_audit(
        read_raw_events(spark, data_dir), model_rates(spark, data_dir)
    )


def reprice_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reprice every event at the rate in effect when the call finished, and write the result."""
    table = Warehouse(resolve_output_dir(spark, target, "repricing")).table(
        "repriced_events"
    )
    return table.replace(_build_repriced_events(spark, data_dir))


def stale_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when the gateway billed a model at stale prices, with the amount over- or undercharged."""
    return billing.stale_price_periods(_build_repriced_events(spark, data_dir))


def _build_repriced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    rate_changes_df = read_input(spark, data_dir, "rate_changes")
    return billing.reprice_history(
        read_staged_events(spark, data_dir),
        rate_changes_df,
        model_rates(spark, data_dir),
    )


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests whose metered cost does not match the provider's charges."""
    charges_df = read_input(spark, data_dir, "provider_charges")
    return billing.charge_reconciliation(
        read_staged_events(spark, data_dir), charges_df
    )


def model_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost per team and feature on every model in the rate card."""
    return billing.model_switch_savings(
        read_staged_events(spark, data_dir), model_rates(spark, data_dir)
    )


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Sample about 500 calls for a cost audit, oversampling expensive ones, with weights for unbiased totals."""
    return billing.audit_sample(read_staged_events(spark, data_dir), seed=seed)
