"""Allocate monthly provider bills to teams so that each bill reconciles to the cent.

Amounts are integer multiples of 1e-8 USD stored as decimals, and shares remain exact fractions until
they are rounded, so floating-point error never affects how cents are allocated.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.names import clean_name, has_request_id, is_known
from usage_ledger.functions.numeric import (
    UNITS_PER_USD,
    divide_half_up,
    to_usd,
    zero_if_null,
)
from usage_ledger.functions.times import month_start

BILL_KEY = ("provider", "bill_month")

_UNITS_PER_CENT = 1_000_000


def _deduplicate_charges(charges_df: DataFrame) -> DataFrame:
    """Return distinct charges with their bill key. Null amounts become 0, and credits are negative."""
    return charges_df.select(
        "charge_id",
        clean_name("provider").alias("provider"),
        month_start("charged_at").alias("bill_month"),
        "request_id",
        zero_if_null("amount_usd").alias("amount_usd"),
    ).distinct()


def charges_by_team(staged_df: DataFrame, charges_df: DataFrame) -> DataFrame:
    """Sum ``amount_usd`` by bill and team. Unattributed charges form the shared pool, which has a null team.

    A charge is attributed to the team of the first stored event with the same provider and request id and a
    known team. Both sides are aggregated by request before the join, so a hot request id cannot fan out.
    """
    join_keys = ["provider", "request_id"]
    attributed_df = staged_df.filter(has_request_id() & is_known("team"))
    request_teams_df = attributed_df.groupBy(*join_keys).agg(
        F.min_by("team", "id").alias("team")
    )
    request_totals_df = (
        _deduplicate_charges(charges_df)
        .groupBy(*join_keys, "bill_month")
        .agg(F.sum("amount_usd").alias("amount_usd"))
    )
    return (
        request_totals_df.join(request_teams_df, join_keys, "left")
        .groupBy(*BILL_KEY, "team")
        .agg(F.sum("amount_usd").alias("amount_usd"))
    )


def allocate_bills(team_charges_df: DataFrame) -> DataFrame:
    """Compute each team's ``direct_usd``, ``shared_usd`` and ``payable_usd`` from the output of ``charges_by_team``.

    The shared pool is split pro rata among teams with positive direct charges. If there are none, it is
    assigned to a null-team row. Rounding uses the largest remainder method: every row is rounded down to a
    cent, and the leftover cents go to the largest remainders, with ties broken by team. Each window
    partition holds only one row per team.
    """
    bill_window = Window.partitionBy(*BILL_KEY)
    is_pool = F.col("team").isNull()
    units = F.col("units")
    df = _with_pool_rows(team_charges_df).withColumn(
        "weight", F.when(~is_pool & (units > 0), units).otherwise(0)
    )
    df = df.withColumns(
        {
            "direct": F.when(is_pool, 0).otherwise(units),
            "pool": F.max(F.when(is_pool, units)).over(bill_window),
            "total": F.sum(units).over(bill_window),
            "all_weight": F.sum("weight").over(bill_window),
        }
    )
    df = df.filter(~is_pool | (F.col("all_weight") == 0)).withColumns(
        {
            "weight": F.when(is_pool, 1).otherwise(F.col("weight")),
            "all_weight": F.greatest("all_weight", F.lit(1)),
        }
    )

    shared_numerator = F.col("pool") * F.col("weight")
    payable_numerator = F.col("direct") * F.col("all_weight") + shared_numerator
    cent_denominator = F.col("all_weight") * _UNITS_PER_CENT
    remainder = F.pmod(payable_numerator, cent_denominator)
    df = df.withColumns(
        {
            "cents": F.call_function(
                "div", payable_numerator - remainder, cent_denominator
            ),
            "remainder": remainder,
        }
    )
    leftover_cents = divide_half_up(F.col("total"), F.lit(_UNITS_PER_CENT)) - F.sum(
        "cents"
    ).over(bill_window)
    is_rounded_up = (
        F.row_number().over(
            bill_window.orderBy(F.desc("remainder"), F.asc_nulls_last("team"))
        )
        <= leftover_cents
    )
    return df.select(
        *BILL_KEY,
        "team",
        to_usd(F.col("direct").cast("double")).alias("direct_usd"),
        to_usd(shared_numerator.cast("double") / F.col("all_weight")).alias(
            "shared_usd"
        ),
        _cents_to_usd(F.col("cents") + is_rounded_up.cast("long")).alias("payable_usd"),
    )


def _with_pool_rows(team_charges_df: DataFrame) -> DataFrame:
    """Convert amounts to ``units`` and ensure every bill has a shared pool row, even if its amount is zero."""
    team_row = F.struct(
        "team",
        (F.col("amount_usd").cast("decimal(27,8)") * int(UNITS_PER_USD)).alias("units"),
    )
    empty_pool_row = F.struct(F.lit(None).alias("team"), F.lit(0).alias("units"))
    exploded_df = team_charges_df.select(
        *BILL_KEY, F.inline(F.array(team_row, empty_pool_row))
    )
    return exploded_df.groupBy(*BILL_KEY, "team").agg(
        F.sum("units").cast("decimal(19,0)").alias("units")
    )


def _cents_to_usd(cents: Column) -> Column:
    return (cents.cast("decimal(18,0)") * Decimal("0.01")).cast("decimal(18,2)")


def find_unreconciled_bills(
    allocation_df: DataFrame, charges_df: DataFrame
) -> DataFrame:
    """Return bills whose total, recomputed from the charges and rounded to cents, differs from the allocated total."""
    payable_df = allocation_df.select(*BILL_KEY, "payable_usd")
    totals_df = (
        _deduplicate_charges(charges_df)
        .unionByName(payable_df, allowMissingColumns=True)
        .groupBy(*BILL_KEY)
        .agg(
            F.round(F.sum("amount_usd"), 2).alias("billed_usd"),
            F.sum("payable_usd").alias("recovered_usd"),
        )
    )
    return totals_df.filter(~F.col("billed_usd").eqNullSafe(F.col("recovered_usd")))
