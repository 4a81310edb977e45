"""Helpers for comparing a job's output with its reference SQL query in DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(
    data_dir: str | Path, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the extracts and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for extract in Path(data_dir).glob("*.parquet"):
            files = extract / "*.parquet" if extract.is_dir() else extract
            connection.execute(
                f"""CREATE VIEW "{extract.stem}" AS SELECT * FROM '{files}'"""
            )
        schema_rows = connection.sql(f"DESCRIBE {query}").fetchall()
        columns = [
            (name, _SPARK_TYPE_NAMES.get(data_type, data_type.lower()))
            for name, data_type, *_ in schema_rows
        ]
        return columns, connection.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> int:
    """Assert that column names, types and rows match the query result, and return the row count."""
    columns, rows = run_sql(data_dir, query)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows)
    return len(rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    utc_rows = (
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    )
    return sorted(utc_rows, key=sort_key)


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
