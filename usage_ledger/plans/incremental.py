"""Incremental updates to the daily cost mart."""

from datetime import date

from pyspark.sql import DataFrame

from usage_ledger.operators.codec import events_from_messages
from usage_ledger.operators.marts import daily_team_cost
from usage_ledger.operators.staging import stage_events
from usage_ledger.schemas import STAGED_EVENT
from usage_ledger.session import materialize
from usage_ledger.sources.tables import ParquetTable
from usage_ledger.sources.versioned import VersionedTable, collect_distinct_days
from usage_ledger.sources.warehouse import Warehouse


def merged_events_table(warehouse: Warehouse) -> ParquetTable:
    """Return the table of staged events already merged into the mart, needed to recompute distinct counts."""
    return ParquetTable(
        f"{warehouse.root}/merged_events", STAGED_EVENT, day_of="event_date"
    )


def merged_daily_cost_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("merged_daily_cost", day_of="event_date")


def merge_message_batch(messages: DataFrame, warehouse: Warehouse) -> list[date]:
    """Merge a batch of messages into the mart and return the affected days, regardless of age.

    Only those day partitions are read and rebuilt. Messages are identified by topic position, so
    batches may be redelivered or overlap. Events are recorded as merged only after the mart is
    written: if the job fails in between, a retry reprocesses them and produces the same mart.
    """
    spark = messages.sparkSession
    events_table = merged_events_table(warehouse)
    mart = merged_daily_cost_table(warehouse)
    new_events = materialize(stage_events(events_from_messages(messages)))
    affected_days = collect_distinct_days(new_events, "event_date")
    events = new_events
    if affected_days and events_table.exists(spark):
        new_events = materialize(
            new_events.join(
                events_table.read(spark, affected_days).select("id"), "id", "left_anti"
            )
        )
        affected_days = collect_distinct_days(new_events, "event_date")
        events = events_table.read(spark, affected_days).unionByName(new_events)
    if affected_days or not mart.exists(spark):
        mart.replace_days(daily_team_cost(events))
        events_table.append(new_events)
    return affected_days
