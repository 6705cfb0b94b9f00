"""Data quality checks on raw events: duplicates, name variants, clock drift and missing teams."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usage_ledger.functions.names import clean_name, has_request_id, is_known
from usage_ledger.functions.numeric import sum_usd, zero_if_null
from usage_ledger.functions.times import (
    MINUTE,
    day_start,
    fixed_interval,
    from_epoch_millis,
    truncating_divide,
)
from usage_ledger.operators.joins import prepare_lookup
from usage_ledger.operators.ordered import with_previous_value
from usage_ledger.schemas import DIMENSIONS, EVENT_FIELDS

TEAM_LOOKBACK = timedelta(days=7)


def dedupe_events(raw: DataFrame) -> DataFrame:
    """Deduplicate events to one row per call, keeping the lowest id and counting the merged rows in ``copies``.

    Rows with a request id are duplicates if all event fields are equal. Rows without one must also
    share an id. A single aggregation handles both cases and merges duplicates before the shuffle.
    """
    return (
        raw.groupBy(
            *EVENT_FIELDS, F.when(~has_request_id(), F.col("id")).alias("own_id")
        )
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", *EVENT_FIELDS, "copies")
    )


def name_variants(raw: DataFrame) -> DataFrame:
    """Return calls and spend per raw spelling, for dimension values that have more than one spelling."""
    return (
        raw.unpivot("cost_usd", list(DIMENSIONS), "dimension", "raw_name")
        .filter(F.col("raw_name").isNotNull())
        .groupBy("dimension", "raw_name")
        .agg(
            clean_name("raw_name").alias("clean_name"),
            F.count("*").alias("calls"),
            zero_if_null(sum_usd()).alias("cost_usd"),
        )
        .withColumn(
            "spellings",
            F.count("*").over(Window.partitionBy("dimension", "clean_name")),
        )
        .filter(F.col("spellings") > 1)
    )


def writer_clock_drift(raw: DataFrame) -> DataFrame:
    """Count raw events whose ``event_at`` differs from ``event_ts`` by at least a minute, per day and drift.

    A writer in the wrong time zone causes this. Staging ignores the stored ``event_at``, but dashboards
    that read it directly assign the ``wrong_day_events`` to a different day than the marts do.
    """
    finished_at = from_epoch_millis("event_ts")
    drift_minutes = truncating_divide(
        F.unix_seconds("event_at") - F.unix_seconds(finished_at), MINUTE
    )
    return (
        raw.filter(drift_minutes != 0)
        .groupBy(
            day_start(finished_at).alias("event_date"),
            drift_minutes.alias("drift_minutes"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(day_start("event_at") != day_start(finished_at)).alias(
                "wrong_day_events"
            ),
            zero_if_null(sum_usd()).alias("cost_usd"),
        )
    )


def missing_team_sources(
    events: DataFrame, lookback: timedelta = TEAM_LOOKBACK
) -> DataFrame:
    """Return events with a missing team, forward-filled from the user's latest event with a team within ``lookback``.

    ``events`` must be staged and deduplicated by id. ``filled_team`` and ``source_id`` are null if the user is
    unknown or there is no source event.
    """
    events = events.select(
        "id",
        "user_id",
        "event_at",
        "cost_usd",
        "team",
        (~is_known("team")).alias("lacks_team"),
    )
    source_candidate = F.when(~F.col("lacks_team"), F.struct("team", "id", "event_at"))
    # Within the same second, sort events with a team first so they can fill those without one.
    sort_columns = ["event_at", "lacks_team", "id"]
    # Only sort the events of users with at least one missing team.
    affected_users = prepare_lookup(
        events.filter(F.col("lacks_team") & is_known("user_id"))
        .select("user_id")
        .distinct()
    )
    filled = with_previous_value(
        events.join(affected_users, "user_id", "left_semi"),
        "source",
        source_candidate,
        ["user_id"],
        sort_columns,
    )
    source = F.when(
        F.col("event_at") <= F.col("source.event_at") + fixed_interval(lookback),
        F.col("source"),
    )
    return (
        filled.unionByName(
            events.filter(~is_known("user_id")), allowMissingColumns=True
        )
        .filter("lacks_team")
        .withColumns({"filled_team": source["team"], "source_id": source["id"]})
        .select("id", "user_id", "event_at", "cost_usd", "filled_team", "source_id")
    )
