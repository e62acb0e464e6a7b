"""Numeric expressions with explicit handling of nulls, NaN, infinities and rounding ties."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Replace non-finite values with null. Spark sorts NaN above infinity, so one test suffices."""
    return F.when(F.abs(value) < math.inf, value)


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole``, or null when ``whole`` is 0."""
    return F.try_divide(part, whole)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation aggregate: exactly 0 if constant, null for one value.

    Merging partial aggregates can leave ``stddev_samp`` of a constant column at 1e-16, which is
    unsafe to divide by.
    """
    std_dev = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_samp(value))
    return F.when(F.count(value) > 1, std_dev)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def percent_text(share: Column) -> Column:
    """Format a non-negative fraction as a percentage like ``7.13%``, matching Python's ``.2%``.

    ``format_string`` and ``bround`` use a double's shortest decimal representation, so they treat
    1.015 as a tie although its binary value is slightly lower. Splitting the percentage into high
    and low parts that can each be multiplied by 100 exactly gives the correct rounding direction.
    Exact ties round half to even.
    """
    percent = share * 100
    high = percent.cast("float").cast("double")
    floored = F.floor(percent * 100)
    excess = (high * 100 - (floored + 0.5)) + (percent - high) * 100
    hundredths = floored + F.when(excess > 0, 1).when(excess < 0, 0).otherwise(
        floored % 2
    )
    return F.concat((hundredths / 100).cast("decimal(12,2)").cast("string"), F.lit("%"))
