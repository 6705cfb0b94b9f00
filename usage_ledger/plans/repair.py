"""Jobs that quarantine or repair invalid rows so that a refresh passes its quality checks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.analytics.hygiene import TEAM_LOOKBACK, missing_team_sources
from usage_ledger.analytics.topic_health import validate_messages
from usage_ledger.functions.times import from_epoch_millis, truncating_divide
from usage_ledger.operators.codec import to_event_rows
from usage_ledger.operators.joins import broadcast_if_small
from usage_ledger.plans.refresh import Refresh, refresh_with_quality_gate
from usage_ledger.schemas import POSITION
from usage_ledger.session import materialize, run_concurrently
from usage_ledger.sources.versioned import VersionedTable, collect_distinct_days
from usage_ledger.sources.warehouse import Warehouse

# Raw columns that fail a check when null, mapped to their quarantine reason.
QUARANTINE_REASONS = {
    "id": "no_id",
    "team": "no_team",
    "model": "no_model",
    "cost_usd": "no_cost",
}

_COPIES_PER_ROW = 10_000


def split_for_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and quarantined rows with a ``reason``. No rows are dropped.

    Rows with the same id are identical, so duplicates are counted with an aggregate instead of
    ranked with a window, which would send all duplicates of an id to one task.
    """
    reason = F.coalesce(
        *(
            F.when(F.col(column).isNull(), reason_code)
            for column, reason_code in QUARANTINE_REASONS.items()
        ),
        F.when(
            F.col("event_ts").isNotNull() & from_epoch_millis("event_ts").isNull(),
            "impossible_time",
        ),
    )
    counts_df = materialize(
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("reason", reason)
    )
    is_valid = F.col("reason").isNull()
    quarantined_df = counts_df.withColumns(
        {
            "copies": F.col("copies") - is_valid.cast("long"),
            "reason": F.coalesce("reason", F.lit("duplicate_id")),
        }
    )
    return counts_df.filter(is_valid).select(*raw.columns), _repeat_rows(
        quarantined_df, "copies"
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two steps to spread large counts across tasks."""
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(
            "_portion",
            F.explode(
                F.sequence(
                    F.lit(0), truncating_divide(F.col(count_col) - 1, _COPIES_PER_ROW)
                )
            ),
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_portion"
        )
        .withColumn(
            "_size",
            F.least(
                F.lit(_COPIES_PER_ROW),
                F.col(count_col) - F.col("_portion") * _COPIES_PER_ROW,
            ),
        )
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_size")))
        .drop(count_col, "_portion", "_size", "_copy")
    )


def quarantine_and_refresh(
    raw: DataFrame, warehouse: Warehouse, as_of: datetime | None = None
) -> Refresh:
    """Write rows that would fail a check to the ``quarantine`` table and refresh from the valid rows."""
    valid_df, quarantined_df = split_for_quarantine(raw)
    warehouse.table("quarantine").replace(quarantined_df)
    return refresh_with_quality_gate(valid_df, warehouse, as_of)


def route_messages(
    messages: DataFrame, accepted: VersionedTable, dead_letters: VersionedTable
) -> None:
    """Decode each message once and write it as an event, or as a dead letter with its raw payload and reason."""
    is_rejected = F.col("reason").isNotNull()
    validated_df = materialize(
        validate_messages(messages).withColumn(
            "payload", F.when(is_rejected, F.col("payload"))
        )
    )
    dead_letters_df = validated_df.filter(is_rejected).select(
        *POSITION.names, "appended_at", "reason", "payload_bytes", "payload"
    )
    run_concurrently(
        messages.sparkSession,
        lambda: accepted.replace(to_event_rows(validated_df.filter(~is_rejected))),
        lambda: dead_letters.replace(dead_letters_df),
    )


def store_for_repair(staged: DataFrame, table: VersionedTable) -> None:
    """Write deduplicated staged events with a null ``source_id`` column for tracking repairs.

    ``table`` must be partitioned by the day of ``event_at``.
    """
    table.replace(staged.distinct().withColumn("source_id", F.lit(None).cast("long")))


def backfill_attribution(
    spark: SparkSession, table: VersionedTable, lookback: timedelta = TEAM_LOOKBACK
) -> DataFrame:
    """Backfill missing teams in a ``store_for_repair`` table with each user's last known team.

    Returns every event that originally had no team, with its backfilled value. Repaired events are
    never used as a source, so the job is idempotent: a rerun returns the same result and writes
    nothing. Only day partitions with new repairs are rewritten.
    """
    events = table.read(spark)
    is_repaired = F.col("source_id").isNotNull()
    team_sources = materialize(
        missing_team_sources(
            events.withColumn("team", F.when(~is_repaired, F.col("team"))), lookback
        )
    )
    new_repairs = team_sources.filter(is_repaired).join(
        events.filter(is_repaired), ["id", "source_id"], "left_anti"
    )
    updates_df = materialize(
        new_repairs.select(
            "id", "event_at", "filled_team", F.col("source_id").alias("filled_from")
        )
    )
    if affected_days := collect_distinct_days(updates_df, "event_at"):
        updated_cols = {
            "team": F.coalesce("filled_team", "team"),
            "source_id": F.coalesce("filled_from", "source_id"),
        }
        merged_df = table.read(spark, affected_days).join(
            broadcast_if_small(updates_df.drop("event_at")), "id", "left"
        )
        table.replace_days(merged_df.withColumns(updated_cols).select(*events.columns))
    return team_sources
