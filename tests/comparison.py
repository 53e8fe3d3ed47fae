"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same input tables."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return the query named after the job in its companion ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(query).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, rows: list | None = None
) -> None:
    """Assert that ``df`` has the query's schema and rows, ignoring row order. Pass ``rows`` if already collected."""
    connection = connect_duckdb(data_dir)
    sql_schema = connection.sql(f"DESCRIBE SELECT * FROM ({query})").fetchall()
    assert df.dtypes == [
        (name, SPARK_TYPES.get(data_type, data_type))
        for name, data_type, *_ in sql_schema
    ]
    assert_same_rows(
        df.collect() if rows is None else rows, connection.sql(query).fetchall()
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> list:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    return [
        repr(exact_values),
        [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ],
    ]


def _same(found, wanted) -> bool:
    if found == wanted:
        return True
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_same, found, wanted))
    return False
