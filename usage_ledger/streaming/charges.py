"""Stream-stream join of provider charges to metered events."""

import json
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usage_ledger.functions.names import has_request_id
from usage_ledger.functions.numeric import to_units
from usage_ledger.functions.times import (
    fixed_interval,
    from_epoch_millis,
    period_index,
    truncating_divide,
)
from usage_ledger.operators.staging import stage_events
from usage_ledger.session import default_settings
from usage_ledger.sources.files import Folder
from usage_ledger.sources.tables import Table
from usage_ledger.streaming.runner import StreamRun, observe_row_count, start_stream

EARLY_CHARGE_TOLERANCE = timedelta(minutes=1)
LATE_CHARGE_TOLERANCE = timedelta(hours=24)
ALLOWED_LATENESS = "3 days"
ROWS_PER_TASK = 100_000

_QUERY_NAME = "charge_match"
_MAX_NEW_SALT_RULES = 100
_MAX_SALT_BUCKETS = 64
_MIN_PERIOD = -(1 << 62)
_JOIN_SETTINGS = {
    # Every row is written to three state stores, and tracking their row counts would add a lookup to each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class SaltRule(NamedTuple):
    """Salts a hot request id across ``event_ways`` x ``charge_ways`` buckets, starting at ``first_period``."""

    request_hash: int
    first_period: int
    event_ways: int
    charge_ways: int


def _period_seconds(early_tolerance: timedelta, late_tolerance: timedelta) -> int:
    return int(4 * (early_tolerance + late_tolerance).total_seconds())


def _salt_rules_folder(spark: SparkSession, run: StreamRun) -> Folder:
    return Folder(spark, f"{run.checkpoint_root}/{_QUERY_NAME}_spreads")


def load_salt_rules(spark: SparkSession, run: StreamRun) -> list[SaltRule]:
    folder = _salt_rules_folder(spark, run)
    return [
        SaltRule(*fields)
        for name in folder.names()
        for fields in json.loads(folder.read_text(name))
    ]


def record_hot_key_salt_rules(
    events: DataFrame,
    charges: DataFrame,
    run: StreamRun,
    rows_per_task: int = ROWS_PER_TASK,
) -> list[SaltRule]:
    """Persist a salt rule for each request id with more than ``rows_per_task`` rows on either side of the join.

    Call this before starting the join. Both tables must contain everything the streams have delivered so far.
    Rows already in the state store can't be repartitioned, so rules are immutable and, if the query has run before,
    take effect after the last period that has rows. Each call adds rules for at most the 100 hottest new ids;
    any remaining id accounts for under 1% of the rows.
    """
    spark = events.sparkSession
    request_hash_col = F.xxhash64("request_id").alias("request")
    event_keys = events.filter(has_request_id()).select(
        request_hash_col, from_epoch_millis("event_ts"), F.lit(True)
    )
    max_event_at = F.col("charged_at") + fixed_interval(EARLY_CHARGE_TOLERANCE)
    keys = event_keys.union(
        charges.filter(has_request_id()).select(
            request_hash_col, max_event_at, F.lit(False)
        )
    )
    keys = keys.toDF("request", "at", "is_event")
    salted_hashes = [rule.request_hash for rule in load_salt_rules(spark, run)]

    count_exprs = F.count_if("is_event").alias("events"), F.count_if(
        ~F.col("is_event")
    ).alias("charges")
    counts = keys.groupBy("request").agg(*count_exprs)
    max_count = F.greatest("events", "charges")
    hot_keys = counts.filter(
        (max_count > rows_per_task) & ~F.col("request").isin(salted_hashes)
    ).orderBy(max_count.desc(), "request")
    if not (top_keys := hot_keys.limit(_MAX_NEW_SALT_RULES).collect()):
        return []
    first_period = _MIN_PERIOD
    if Folder(spark, run.checkpoint_root).exists(_QUERY_NAME):
        first_period = (
            keys.agg(
                F.max(
                    period_index(
                        "at",
                        _period_seconds(EARLY_CHARGE_TOLERANCE, LATE_CHARGE_TOLERANCE),
                    )
                )
            ).first()[0]
            + 1
        )
    new_rules = [
        SaltRule(
            request_hash,
            first_period,
            *(
                min(count // rows_per_task + 1, _MAX_SALT_BUCKETS)
                for count in side_counts
            ),
        )
        for request_hash, *side_counts in top_keys
    ]
    _salt_rules_folder(spark, run).write_text(
        f"{len(salted_hashes):010d}.json", json.dumps(new_rules)
    )
    return new_rules


def _salt_buckets(
    spreads: Sequence[SaltRule],
    request_col: str,
    period_col: str,
    id_col: str,
    of_events: bool,
) -> Column:
    """Return the array of salt buckets to replicate a row to.

    A salted id's buckets form a grid. Each event goes to one grid row and each charge to one grid column,
    so every event-charge pair shares exactly one bucket.
    """
    if not spreads:
        return F.array(F.lit(0).cast("long"))
    hashes = [rule.request_hash for rule in spreads]
    rule_index = (
        F.array_position(F.lit(hashes).cast("array<long>"), F.xxhash64(request_col)) - 1
    ).cast("int")
    _, first_period, grid_rows, grid_cols = (
        F.get(F.lit(list(values)), rule_index).cast("long") for values in zip(*spreads)
    )
    salt = F.pmod(F.xxhash64(id_col), grid_rows if of_events else grid_cols)
    if of_events:
        buckets = F.sequence(salt * grid_cols, (salt + 1) * grid_cols - 1)
    else:
        buckets = F.sequence(salt, grid_rows * grid_cols - 1, grid_cols)
    return F.when(
        F.xxhash64(request_col).isin(hashes) & (F.col(period_col) >= first_period),
        buckets,
    ).otherwise(F.lit([0]))


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch to reduce the shuffle for heavily duplicated ids.

    A streaming aggregation won't work here because it would buffer every row until the watermark passes it.
    """

    def drop_duplicates(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(drop_duplicates, rows.schema)


def match_charges(
    events: DataFrame,
    charges: DataFrame,
    early_tolerance: timedelta = EARLY_CHARGE_TOLERANCE,
    late_tolerance: timedelta = LATE_CHARGE_TOLERANCE,
    allowed_lateness: str = ALLOWED_LATENESS,
    spreads: Sequence[SaltRule] = (),
) -> DataFrame:
    """Join events to charges on request id, returning one row per matching pair.

    A charge matches if it falls between ``early_tolerance`` before the event and ``late_tolerance`` after it.
    This time-range condition lets Spark evict state that can no longer match. The join key also includes
    the period in which the call finished, so a request id that a faulty upstream reuses for weeks is
    distributed across tasks, and its rows are compared only with those close in time.
    An id that is hot even within one period is split further by its salt rule in ``spreads``.
    """
    period_s = _period_seconds(early_tolerance, late_tolerance)
    salted_events = (
        stage_events(events)
        .filter(has_request_id())
        .select("id", "event_at", "request_id", "team", "cost_usd")
        .transform(_deduplicate_within_batches)
        .withWatermark("event_at", allowed_lateness)
        .dropDuplicates(["id", "event_at"])
        .withColumn("period", period_index("event_at", period_s))
        .withColumn(
            "cell",
            F.explode(
                _salt_buckets(spreads, "request_id", "period", "id", of_events=True)
            ),
        )
    )
    charged_at = F.col("charged_at")
    event_at = F.col("event_at")
    candidate_periods = F.sequence(
        period_index(charged_at - fixed_interval(late_tolerance), period_s),
        period_index(charged_at + fixed_interval(early_tolerance), period_s),
    )
    charge_buckets = _salt_buckets(
        spreads, "charged_request", "charged_period", "charge_id", of_events=False
    )
    salted_charges = (
        charges.filter(has_request_id())
        .select(
            "charge_id",
            "charged_at",
            F.col("request_id").alias("charged_request"),
            "amount_usd",
        )
        .transform(_deduplicate_within_batches)
        .withWatermark("charged_at", allowed_lateness)
        .dropDuplicates(["charge_id", "charged_at"])
        .withColumn("charged_period", F.explode(candidate_periods))
        .withColumn("charged_cell", F.explode(charge_buckets))
    )
    join_conditions = [
        F.col("request_id") == F.col("charged_request"),
        F.col("period") == F.col("charged_period"),
        F.col("cell") == F.col("charged_cell"),
        charged_at >= event_at - fixed_interval(early_tolerance),
        charged_at <= event_at + fixed_interval(late_tolerance),
    ]
    return salted_events.join(salted_charges, join_conditions).select(
        "id",
        "charge_id",
        "request_id",
        "team",
        "cost_usd",
        "amount_usd",
        truncating_divide(
            F.unix_micros(charged_at) - F.unix_micros(event_at), 1_000_000
        ).alias("delay_seconds"),
        (~to_units("amount_usd").eqNullSafe(to_units("cost_usd"))).alias(
            "amount_differs"
        ),
    )


def start_charge_match(
    events: DataFrame,
    charges: DataFrame,
    target: Table,
    run: StreamRun,
    allowed_lateness: str = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Start a query that appends each match as soon as both sides arrive, using the run's saved salt rules."""
    spark = events.sparkSession
    matches = match_charges(
        events,
        charges,
        allowed_lateness=allowed_lateness,
        spreads=load_salt_rules(spark, run),
    )
    with default_settings(spark, _JOIN_SETTINGS):
        return start_stream(
            spark, target.stream_writer(observe_row_count(matches)), run, _QUERY_NAME
        )
