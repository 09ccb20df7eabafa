"""Helpers for comparing Spark results with reference results computed by DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftbite.catalog import build_standalone_sql


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def get_expected_rows(query_name: str, input_dir: str) -> pa.Table:
    """Return the result of the reference SQL for ``query_name``."""
    return run_sql(build_standalone_sql(query_name), input_dir)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that rows match on the expected columns, ignoring order and floating-point error."""
    float_columns = {
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    }
    columns = sorted(expected.column_names, key=float_columns.__contains__)
    actual_rows = _sorted_rows(actual, columns)
    expected_rows = _sorted_rows(expected, columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row}, expected {expected_row}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    def sort_key(value):
        return value is None, (
            float(f"{value + 1e-4:.8g}") if isinstance(value, float) else value
        )

    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect one column as scalars or several as tuples, sorted by ``by`` (default: ``columns``)."""
    rows = df.orderBy(by or list(columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
