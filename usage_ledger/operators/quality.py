"""Not-null and uniqueness checks over the raw, staged and daily relations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usage_ledger.functions.numeric import zero_if_null
from usage_ledger.operators.staging import (
    fill_measures,
    has_event_time,
    normalize_dimensions,
)


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    kind: Literal["not_null", "unique"]

    def __str__(self) -> str:
        return f"{self.kind}({self.relation}.{self.column})"


# Checks that must pass before alerts and the report are published.
CHECKS = (
    Check("raw", "id", "unique"),
    Check("raw", "id", "not_null"),
    Check("raw", "team", "not_null"),
    Check("raw", "cost_usd", "not_null"),
    Check("staged", "id", "unique"),
    Check("staged", "id", "not_null"),
    Check("staged", "team", "not_null"),
    Check("staged", "cost_usd", "not_null"),
    Check("staged", "model", "not_null"),
    Check("daily", "event_date", "not_null"),
    Check("daily", "team", "not_null"),
    Check("daily", "total_cost_usd", "not_null"),
)


def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value of ``column`` with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def _result_columns(failures: Column) -> list[Column]:
    return [
        failures.alias("failures"),
        (failures != 0).alias("should_warn"),
        (failures != 0).alias("should_error"),
    ]


def _label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.relation).alias("relation"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
    ]


def summarise_violations(violations: DataFrame) -> DataFrame:
    """Return a single row with a check's violation count and whether it failed."""
    return violations.agg(*_result_columns(F.count("*")))


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one result row per check. A relation's not-null checks share one scan and shuffle no data rows."""
    results = []
    for name, relation in relations.items():
        relation_checks = [check for check in checks if check.relation == name]
        null_counts = [
            F.struct(
                *_label_columns(check),
                *_result_columns(F.count_if(F.col(check.column).isNull())),
            )
            for check in relation_checks
            if check.kind == "not_null"
        ]
        if null_counts:
            results.append(
                relation.agg(F.array(*null_counts).alias("verdicts")).select(
                    F.inline("verdicts")
                )
            )
        results += [
            summarise_violations(duplicate_keys(relation, check.column)).select(
                *_label_columns(check), "*"
            )
            for check in relation_checks
            if check.kind == "unique"
        ]
    return reduce(DataFrame.unionByName, results)


def quality_suite(raw: DataFrame, daily: DataFrame) -> DataFrame:
    """Run all twelve checks and return their results, even if some fail."""
    return _run_event_checks(raw).unionByName(run_checks({"daily": daily}, CHECKS))


def _run_event_checks(raw: DataFrame) -> DataFrame:
    """Run the raw and staged checks in one scan and one shuffle, which is possible because staging is row-wise.

    Every row is counted by id. Rows that fail not-null checks are also counted by a low-cardinality
    bitmask of the failed checks, so only the raw and staged counts are shuffled for each id.
    """
    checks = [check for check in CHECKS if check.relation in ("raw", "staged")]
    with_raw_values = raw.withColumn(
        "_raw", F.struct(*sorted({check.column for check in checks}))
    )
    raw_and_staged = fill_measures(normalize_dimensions(with_raw_values))

    def null_bit(bit_index: int, check: Check) -> Column:
        value = (
            F.col("_raw")[check.column]
            if check.relation == "raw"
            else F.col(check.column)
        )
        return F.when(value.isNull(), 1 << bit_index).otherwise(0)

    def count_failures(bit_index: int, check: Check) -> Column:
        row_count = F.col(check.relation)
        if check.kind == "unique":
            return F.count_if(F.col("id").isNotNull() & (row_count > 1))
        return zero_if_null(F.sum(row_count * F.getbit("nulls", F.lit(bit_index))))

    null_mask = sum(
        null_bit(bit_index, check)
        for bit_index, check in enumerate(checks)
        if check.kind == "not_null"
    )
    masks = F.when(F.col("nulls") == 0, F.lit([0])).otherwise(
        F.array(F.lit(0), "nulls")
    )
    counts = (
        raw_and_staged.select(
            "id", has_event_time().alias("is_staged"), null_mask.alias("nulls")
        )
        .withColumn("nulls", F.explode(masks))
        .withColumn("id", F.when(F.col("nulls") == 0, F.col("id")))
        .groupBy("id", "nulls")
        .agg(F.count("*").alias("raw"), F.count_if("is_staged").alias("staged"))
    )
    results = [
        F.struct(
            *_label_columns(check), *_result_columns(count_failures(bit_index, check))
        )
        for bit_index, check in enumerate(checks)
    ]
    return counts.agg(F.array(*results).alias("verdicts")).select(F.inline("verdicts"))


def violating_rows(
    relations: Mapping[str, DataFrame],
    keep: Sequence[str],
    checks: Sequence[Check] = CHECKS,
) -> DataFrame:
    """Return one row per not-null violation, with the ``keep`` columns. Each relation is scanned once."""
    violations = []
    for name, relation in relations.items():
        columns = [
            check.column
            for check in checks
            if check.relation == name and check.kind == "not_null"
        ]
        any_null = reduce(Column.__or__, (F.col(column).isNull() for column in columns))
        failed_columns = F.array(
            *(F.when(F.col(column).isNull(), column) for column in columns)
        )
        violations.append(
            relation.filter(any_null)
            .select(
                F.lit(name).alias("relation"),
                F.explode(failed_columns).alias("column_name"),
                *keep,
            )
            .filter(F.col("column_name").isNotNull())
        )
    return reduce(DataFrame.unionByName, violations)
