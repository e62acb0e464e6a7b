"""Helpers for building expressions over many columns.

Expressions are built as SQL strings and parsed in one call. Creating a hundred ``Column`` objects
individually takes about a second, longer than most jobs take to run on a small input.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_array(names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into one array, preserving their order."""
    return F.expr(f"array({', '.join(map(quoted, names))})").cast(
        f"array<{element_type}>"
    )


def double_sql(value: float | None) -> str:
    """Return a lossless SQL expression for a double, including null, NaN and infinity."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(values: Iterable[float | None]) -> Column:
    """Return an array literal of doubles."""
    return F.expr(f"array({', '.join(map(double_sql, values))})").cast("array<double>")


def array_literal(values: Iterable, array_type: str) -> Column:
    """Return an array literal of strings, finite numbers or dicts containing them."""
    return F.from_json(F.lit(json.dumps(list(values))), array_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reuses it."""
    return F.transform(F.array(value), func)[0]


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Return a DDL schema string for columns that share one data type."""
    return ", ".join(f"{quoted(name)} {data_type}" for name in names)
