"""Retention: roll expired events up into daily aggregates without user IDs, preserving the full spend history."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import sum_usd
from usage_ledger.functions.times import date_from_epoch_millis, to_utc
from usage_ledger.operators.staging import fill_measures, normalize_dimensions
from usage_ledger.sources.versioned import VersionedTable, collect_distinct_days
from usage_ledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION = timedelta(days=30)
ARCHIVE_KEYS = ("event_date", "team", "feature", "model", "provider")


def daily_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate calls, tokens and cost by UTC date and normalized dimensions.

    Duplicate rows are counted, and rows with a null timestamp get a null date.
    """
    cleaned_df = fill_measures(normalize_dimensions(raw_df))
    return _sum_by_archive_keys(
        cleaned_df.withColumns(
            {"event_date": date_from_epoch_millis("event_ts"), "calls": F.lit(1)}
        )
    )


def _sum_by_archive_keys(df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("calls", "input_tokens", "output_tokens")
    ]
    return df.groupBy(*ARCHIVE_KEYS).agg(*sum_exprs, sum_usd().alias("cost_usd"))


@dataclass(frozen=True)
class EventHistory:
    """A table of recent raw events and an archive of aggregates for older ones, both partitioned by day.

    Each run has a single commit point: the new archive version records the event partition directories
    it has archived. Those are never read again, and this run or the next drops them from the event table,
    so a failure at any step causes neither data loss nor double counting. No files are deleted;
    ``events.superseded`` lists the directories of expired partitions for the storage operator to purge.
    """

    warehouse: Warehouse

    @property
    def events(self) -> VersionedTable:
        return self.warehouse.table("retained_events", day_of="event_ts")

    @property
    def archive(self) -> VersionedTable:
        return self.warehouse.table("event_archive", day_of="event_date")

    def add(self, raw_df: DataFrame) -> None:
        """Append raw events. Late events for an archived day are merged into its totals on the next run."""
        spark = raw_df.sparkSession
        if not self.archive.exists(spark):
            self.archive.replace(daily_totals(raw_df.limit(0)))
        self._drop_absorbed(spark)
        if self.events.exists(spark):
            raw_df = self.events.read(
                spark, collect_distinct_days(raw_df, "event_ts")
            ).unionByName(raw_df)
        self.events.replace_days(raw_df)

    def retire(
        self, spark: SparkSession, as_of: date, retention: timedelta = RETENTION
    ) -> list[date]:
        """Archive the day partitions that ended at least ``retention`` before ``as_of`` and return their dates.

        Only those partitions are read. Events with a null timestamp never expire.
        """
        self._drop_absorbed(spark)
        cutoff = (to_utc(as_of) - retention).date()
        expired = {
            day: path
            for day, path in self.events.current(spark).days.items()
            if day and day < cutoff
        }
        if expired:
            totals_df = daily_totals(self.events.read(spark, expired)).unionByName(
                self.archive.read(spark, expired)
            )
            self.archive.replace_days(
                _sum_by_archive_keys(totals_df), absorbed=expired.values()
            )
            self._drop_absorbed(spark)
        log.info("retired %d days before %s", len(expired), cutoff)
        return sorted(expired)

    def spend(self, spark: SparkSession) -> DataFrame:
        """Return daily totals for all history, with the source (``archive`` or ``events``) in the ``store`` column."""
        retained_days = self.events.current(spark).days.keys() - self._absorbed_days(
            spark
        )
        archived_df = self.archive.read(spark).select(
            F.lit("archive").alias("store"), "*"
        )
        recent_df = daily_totals(self.events.read(spark, retained_days)).select(
            F.lit("events").alias("store"), "*"
        )
        return archived_df.unionByName(recent_df)

    def _absorbed_days(self, spark: SparkSession) -> list[date]:
        """Return the dates of partitions that are archived but not yet dropped from the event table."""
        archived_paths = set(self.archive.current(spark).absorbed)
        return [
            day
            for day, path in self.events.current(spark).days.items()
            if path in archived_paths
        ]

    def _drop_absorbed(self, spark: SparkSession) -> None:
        if days := self._absorbed_days(spark):
            self.events.drop_days(spark, days)
