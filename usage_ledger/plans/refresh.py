"""Rebuild staging and the marts, run quality checks, and publish alerts and the report if they pass."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import sum_usd, zero_if_null
from usage_ledger.operators.marts import MARTS
from usage_ledger.operators.quality import Check, quality_suite
from usage_ledger.operators.reports import (
    ALERT_LOOKBACK,
    recent_anomalies,
    team_cost_report,
)
from usage_ledger.operators.staging import stage_events
from usage_ledger.session import run_concurrently
from usage_ledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GATED_OUTPUTS = ("recent_anomalies", "team_cost_report")

_COST_COLUMNS = {"cost_usd", "total_cost_usd", "hourly_cost_usd"}


class QualityCheckError(RuntimeError):
    """The data failed quality checks, so alerts and the report were not published."""


@dataclass(frozen=True)
class Refresh:
    """The result of a refresh. ``outputs`` is keyed by name, with None for outputs blocked by the quality gate."""

    outputs: dict[str, DataFrame | None]
    failed_checks: tuple[Check, ...]

    def raise_if_failed(self) -> "Refresh":
        if self.failed_checks:
            raise QualityCheckError(", ".join(map(str, self.failed_checks)))
        return self

    def summary(self) -> DataFrame:
        """Return each output's build status, row count and total cost, computed from the published data."""
        spark = self.outputs["quality_suite"].sparkSession
        summaries = []
        for name, df in self.outputs.items():
            if df is None:
                status = "withheld"
                metrics = spark.range(1, numPartitions=1).drop("id")
            else:
                cost_aggs = [
                    zero_if_null(sum_usd(column)).alias("cost_usd")
                    for column in _COST_COLUMNS & set(df.columns)
                ]
                status = "built"
                metrics = df.agg(F.count("*").alias("row_count"), *cost_aggs)
            summaries.append(
                metrics.withColumns(
                    {"output_name": F.lit(name), "status": F.lit(status)}
                )
            )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), summaries
        ).select(
            "output_name",
            "status",
            "row_count",
            "cost_usd",
            F.lit(len(self.failed_checks)).alias("failed_checks"),
        )


def refresh_with_quality_gate(
    raw: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    lookback: timedelta = ALERT_LOOKBACK,
    store_staging: bool = False,
) -> Refresh:
    """Publish staging, the marts and the check results, then alerts and the report if every check passes.

    Each output is registered as a temp view, and all but staging are written to the warehouse. Staging
    is as large as the raw events and cheaper to recompute than to write, so set ``store_staging``
    only for a source that is slow to read, such as a database.

    Data is never repaired to make a check pass, and anomalies do not block publishing. If checks fail,
    the previous alerts and report are unpublished, since they no longer match the marts.
    """
    spark = raw.sparkSession
    outputs: dict[str, DataFrame | None] = {}

    def register_output(name: str, df: DataFrame) -> None:
        df.createOrReplaceTempView(name)
        outputs[name] = df

    def write_output(name: str, df: DataFrame) -> None:
        register_output(name, warehouse.table(name).replace(df))

    def write_concurrently(dfs: dict[str, DataFrame]) -> None:
        outputs.update(dict.fromkeys(dfs))
        run_concurrently(
            spark, *(partial(write_output, name, df) for name, df in dfs.items())
        )

    if store_staging:
        write_output("stage_events", stage_events(raw))
    else:
        warehouse.table("stage_events").withdraw(spark)
        register_output("stage_events", stage_events(raw))
    staged = outputs["stage_events"]
    write_concurrently({name: build(staged) for name, build in MARTS.items()})
    write_output("quality_suite", quality_suite(raw, outputs["daily_team_cost"]))

    failures = outputs["quality_suite"].filter("should_error").collect()
    for row in failures:
        log.warning(
            "check failed: %s on %s.%s, %d times",
            row.check_name,
            row.relation,
            row.column_name,
            row.failures,
        )
    if failures:
        for name in GATED_OUTPUTS:
            warehouse.table(name).withdraw(spark)
            spark.catalog.dropTempView(name)
            outputs[name] = None
    else:
        alerts = recent_anomalies(outputs["cost_anomalies"], as_of, lookback)
        write_concurrently(
            {
                "recent_anomalies": alerts,
                "team_cost_report": team_cost_report(outputs["daily_team_cost"]),
            }
        )
    return Refresh(
        outputs,
        tuple(Check(row.relation, row.column_name, row.check_name) for row in failures),
    )
