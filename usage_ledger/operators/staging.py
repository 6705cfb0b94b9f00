"""Staging transforms that clean raw events. Every mart and analysis starts from ``stage_events``."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.names import clean_name
from usage_ledger.functions.numeric import zero_if_null
from usage_ledger.functions.times import (
    day_start,
    epoch_millis,
    from_epoch_millis,
    hour_start,
)
from usage_ledger.schemas import DIMENSIONS, MEASURES, STAGED_EVENT


def has_event_time() -> Column:
    return F.col("event_ts").isNotNull()


def drop_null_event_time(raw: DataFrame) -> DataFrame:
    return raw.filter(has_event_time())


def normalize_dimensions(raw: DataFrame) -> DataFrame:
    """Normalize dimension values so that, for example, ``" Data "`` and ``"data"`` are the same team."""
    return raw.withColumns({name: clean_name(name) for name in DIMENSIONS})


def fill_measures(raw: DataFrame) -> DataFrame:
    """Fill null token counts, cost and latency with 0."""
    return raw.withColumns({name: zero_if_null(name) for name in MEASURES})


def event_time(events: DataFrame) -> DataFrame:
    """Derive ``event_at`` from ``event_ts``, in whole seconds. Any writer-supplied value is not trusted."""
    return events.withColumn("event_at", from_epoch_millis("event_ts"))


def time_buckets(events: DataFrame) -> DataFrame:
    """Add ``event_hour`` and ``event_date``, both as timestamps."""
    return events.withColumns(
        {"event_hour": hour_start("event_at"), "event_date": day_start("event_at")}
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Clean raw events, dropping those with a null ``event_ts``. Duplicates are preserved."""
    return (
        drop_null_event_time(raw)
        .transform(normalize_dimensions)
        .transform(fill_measures)
        .transform(event_time)
        .transform(time_buckets)
        .select(*STAGED_EVENT.names)
    )


def each_id_once(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``id`` and the given columns, removing duplicates caused by replayed loads.

    Rows with the same id are identical, so ``distinct`` is sufficient. It runs as a hash aggregate
    that partially deduplicates before the shuffle and shuffles only the selected columns.
    """
    return events.select("id", *columns).distinct()


def finished_between(start: date | None = None, end: date | None = None) -> Column:
    """Build a predicate for raw events in ``[start, end)`` that is pushed down to the file scan."""
    condition = F.col("event_ts").isNotNull()
    if start is not None:
        condition &= F.col("event_ts") >= epoch_millis(start)
    if end is not None:
        condition &= F.col("event_ts") < epoch_millis(end)
    return condition
