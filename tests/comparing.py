"""Reading results, and comparing them with DuckDB's."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_dicts(df: DataFrame) -> list[dict]:
    """The rows in order, with timestamps as UTC without a zone."""
    return _arrow_to_dicts(df.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Some or all columns of the rows, sorted with nulls first."""
    return sorted(
        (
            tuple(row.values())
            for row in collect_dicts(df.select(*columns or df.columns))
        ),
        key=_nulls_first_key,
    )


def collect_single_row(df: DataFrame) -> dict:
    (row,) = collect_dicts(df)
    return row


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_duckdb_dicts(data_dir: str, sql: str) -> list[dict]:
    return _arrow_to_dicts(run_duckdb_query(data_dir, sql))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Equal columns and equal rows in any order. Doubles may differ in their last few digits only."""
    found, wanted = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert found.column_names == wanted.column_names
    assert [_normalize_type_name(column.type) for column in found.schema] == [
        _normalize_type_name(column.type) for column in wanted.schema
    ]
    assert found.num_rows == wanted.num_rows
    ordered = (
        sorted(
            (tuple(row.values()) for row in _arrow_to_dicts(table)),
            key=_doubles_last_key,
        )
        for table in (found, wanted)
    )
    for got, want in zip(*ordered, strict=True):
        assert all(
            map(_values_match, got, want)
        ), f"{found.column_names}\n got {got}\nwant {want}"


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    def naive(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [
        {name: naive(value) for name, value in row.items()} for row in table.to_pylist()
    ]


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _doubles_last_key(row: tuple) -> list:
    """Doubles come last, so that their last digits can't pair the wrong rows."""
    exact = [value if not isinstance(value, float) else 0 for value in row]
    return _nulls_first_key(
        (*exact, *(value if isinstance(value, float) else None for value in row))
    )


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-12)
    return got == want
