"""Helpers for indexing calendar months as consecutive integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(date: Column | str) -> Column:
    """Return months since year 0, so consecutive months differ by 1 regardless of the day."""
    return F.year(date) * 12 + F.month(date) - 1


def is_month_start(date: Column | str) -> Column:
    """Return whether the date is the first day of its month."""
    return F.dayofmonth(date) == 1
