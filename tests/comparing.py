"""Helpers for comparing Spark results with DuckDB results and literal rows."""

import math
from pathlib import Path

import duckdb
import pytest

from kerbflow.equivalent_sql import inline_dependencies


def run_sql(data_dir, statement):
    """Run a statement in DuckDB with its SQL file dependencies inlined; return an Arrow table."""
    return run_plain_sql(data_dir, inline_dependencies(statement))


def run_plain_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir, statement):
    return collect_rows(run_sql(data_dir, statement))


def collect_rows(result):
    """Collect a DataFrame or an Arrow table into a list of tuples."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(df, expected, ordered=False):
    """Assert that columns, types and rows match, tolerating float error from summation order."""
    actual = df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    if ordered or not _rows_match_exactly(actual, expected):
        assert_same_rows(collect_rows(actual), collect_rows(expected), ordered)


def assert_same_rows(actual, expected, ordered=False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def _rows_match_exactly(actual, expected):
    """Check exact equality in DuckDB, a fast path that avoids comparing large tables in Python."""
    with duckdb.connect() as connection:
        connection.register("actual", actual).register("expected", expected)
        extra_rows = connection.sql(
            "FROM actual EXCEPT ALL FROM expected"
        ).to_arrow_table()
    return len(actual) == len(expected) and len(extra_rows) == 0


def _get_column_types(table):
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _approx_if_float(value):
    is_float = isinstance(value, float)
    return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True) if is_float else value


def _sort_key(row):
    """Sort by non-float values first, so floating-point error does not change the row order."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (True, 0.0) if math.isnan(value) else (False, value) for value in floats
    ]
