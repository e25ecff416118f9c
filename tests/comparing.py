"""Helpers for comparing a Spark result with a DuckDB query over the same data folder."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table_path in Path(data_folder).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_folder: str) -> None:
    """Assert that columns, types and rows match in any order, with a tolerance for floats."""
    actual = result_df.toArrow()
    expected = pa.table(connect_duckdb(data_folder).sql(sql))
    assert _column_types(actual) == _column_types(expected)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows, expected_rows = (
        _sorted_rows(table, exact_cols + float_cols) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{exact_cols + float_cols}: {actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
        )
        for field in table.schema
    }


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    values = (
        [
            v.astimezone(UTC) if isinstance(v, datetime) else v
            for v in table[name].to_pylist()
        ]
        for name in columns
    )
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
