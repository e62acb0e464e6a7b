"""Helpers for comparing a job's output with its equivalent SQL or with another result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from warnpanel.equivalent_sql import equivalent_sql
from warnpanel.schema import TABLE_COLUMNS


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, job, data_dir) -> None:
    """Assert that the DataFrame's columns, types and rows match the job's equivalent SQL."""
    actual = result.toArrow()
    expected = run_sql(equivalent_sql(job), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_rows(actual), _to_rows(expected))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return False
