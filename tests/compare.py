"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlake.sources.tables import TABLES, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    return sorted((tuple(record.values()) for record in records(result)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual_rows, expected_rows = (
        sorted(result, key=_sort_key) if isinstance(result, list) else rows(result)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so rounding errors rarely affect row order."""
    normalized = [
        value.timestamp() if hasattr(value, "timestamp") else value for value in row
    ]
    return (
        [
            repr(key)
            for key, value in zip(normalized, row)
            if not isinstance(value, float)
        ],
        [f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row],
    )
