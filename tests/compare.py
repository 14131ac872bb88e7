"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from orderlake.definitions import prepend_definitions
from orderlake.sources.snapshot import TABLES


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    return _sort_rows(records(df.select(*columns) if columns else df))


def get_plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_plan_text(df).partition("== Initial Plan ==")[0]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch_sql_records(data_dir: str, statement: str) -> list[dict]:
    """Run a statement that may reference the SQL definitions and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(prepend_definitions(statement))
        .to_arrow_table()
        .to_pylist()
    )


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` matches the SQL result, ignoring row order and floating-point error."""
    expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(records(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return got == wanted


def _sort_rows(rows: list[dict]) -> list[tuple]:
    def normalize(value):
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    normalized_rows = [tuple(map(normalize, row.values())) for row in rows]
    return sorted(normalized_rows, key=lambda row: tuple(map(sort_key, row)))
