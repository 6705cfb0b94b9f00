"""Storage layout for the tables and checkpoints that scheduled jobs write under one root directory."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from usage_ledger.schemas import INGESTED_EVENT, MINUTE_WINDOW
from usage_ledger.sources.files import Folder
from usage_ledger.sources.tables import ParquetTable
from usage_ledger.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Warehouse:
    root: str

    @property
    def events(self) -> ParquetTable:
        """The event table, with one row per consumed message, partitioned by day."""
        return ParquetTable(
            f"{self.root}/event_table", INGESTED_EVENT, day_of="event_at"
        )

    @property
    def minute_windows(self) -> ParquetTable:
        """The table of finalized one-minute windows from the live stream."""
        return ParquetTable(f"{self.root}/window_table", MINUTE_WINDOW)

    @property
    def checkpoints(self) -> str:
        """The checkpoint root for the streaming queries that write these tables."""
        return f"{self.root}/checkpoints"

    def table(self, name: str, day_of: str | None = None) -> VersionedTable:
        """Return the versioned table with the given name, such as a mart."""
        return VersionedTable(f"{self.root}/{name}", day_of)

    def register_views(self, spark: SparkSession) -> list[str]:
        """Register current snapshots of the ingested and published tables as temp views and return their names."""
        tables = {name: self.table(name) for name in Folder(spark, self.root).names()}
        tables |= {"event_table": self.events, "window_table": self.minute_windows}
        view_names = sorted(
            name for name, table in tables.items() if table.exists(spark)
        )
        if not view_names:
            raise FileNotFoundError(f"there are no tables under {self.root}")
        for name in view_names:
            tables[name].read(spark).createOrReplaceTempView(name)
        return view_names
