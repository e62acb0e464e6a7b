"""Operators for time series with at most one row per date.

Series length is bounded by the date range, so ordinary window functions are safe from skew here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnpanel.functions.months import month_index
from warnpanel.operators.joins import LookupTable

# Each flag (null, 0 or 1) takes two bits, so 32 flags fit in a bigint.
_MONTHS_PER_WORD = 32


def value_at_month_offset(column: str, keys: Sequence[str], offset: int) -> Column:
    """Return the value ``offset`` months from ``date`` in a monthly series, or null if missing."""
    window = Window.partitionBy(*keys).orderBy(month_index("date"))
    return F.first(column).over(window.rangeBetween(offset, offset))


def aggregate_consecutive_months(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive months in ``date`` into one row with ``agg_exprs``.

    Uses gaps and islands: the month index minus the row number is constant within a run.
    """
    run_id = month_index("date") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("months"),
            *agg_exprs,
        )
        .drop("_run")
    )


def get_future_flags(flags: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return a ``flags`` array of ``recession`` at each month horizon, per ``area_id`` and ``date``.

    Each flag is shifted back to its origin dates, so wide rows need only one join for all horizons.
    Adding months clamps the day to the month end, so a month-end date can have several origins:
    28 to 31 January all map to 28 February.
    """
    earliest = F.add_months("flag_date", -F.col("horizon"))
    is_month_end = F.col("flag_date") == F.last_day("flag_date")
    origins = F.sequence(
        earliest, F.when(is_month_end, F.last_day(earliest)).otherwise(earliest)
    )
    shifted_df = (
        flags.select("area_id", F.col("date").alias("flag_date"), "recession")
        .repartition("area_id")
        .withColumn("horizon", F.explode(F.lit(list(horizons))))
        .withColumn("date", F.explode(origins))
        .filter(F.add_months("date", F.col("horizon")) == F.col("flag_date"))
    )
    flag_exprs = ", ".join(f"max(if(horizon = {h}, recession, NULL))" for h in horizons)
    return shifted_df.groupBy("area_id", "date").agg(
        F.expr(f"array({flag_exprs})").alias("flags")
    )


class FlagLookup:
    """A bit-packed lookup of `get_future_flags` for joining 0/1 flags to wide rows.

    With one row per date, the flags quickly exceed the broadcast limit and force a shuffle of the
    wide rows. Each packed row holds an area's flags for the same day of 32 consecutive months.
    """

    def __init__(self, flags: DataFrame, horizons: Sequence[int]):
        self.words = [f"_word_{index}" for index in range(len(horizons))]
        codes = (
            F.col("flags")[index].cast("bigint") + 1 for index in range(len(horizons))
        )
        words = (
            F.bit_or(F.call_function("shiftleft", code, _bit_offset()))
            for code in codes
        )
        grouped = get_future_flags(flags, horizons).groupBy(
            "area_id", _word_key().alias("_span")
        )
        packed_df = grouped.agg(
            *(word.alias(name) for word, name in zip(words, self.words))
        )
        self.lookup = LookupTable(
            packed_df, ["area_id", "_span"], row_bytes=64 + 8 * len(horizons)
        )

    def join_to(self, df: DataFrame, row_id: Sequence[str]) -> DataFrame:
        """Add the ``flags`` array by area and date, dropping rows with no flag at any horizon."""
        shifted = (
            F.call_function("shiftright", F.col(w), _bit_offset()) for w in self.words
        )
        flags = [F.nullifzero(word.bitwiseAND(3).cast("int")) - 1 for word in shifted]
        return (
            self.lookup.join_to(df.withColumn("_span", _word_key()), row_id)
            .filter(F.coalesce(*flags).isNotNull())
            .withColumn("flags", F.array(*flags))
            .drop("_span", *self.words)
        )


def _word_key() -> Column:
    """Return a packed word's join key: its first month index (a multiple of 32) plus the day."""
    month = month_index("date")
    return month - F.pmod(month, _MONTHS_PER_WORD) + F.dayofmonth("date")


def _bit_offset() -> Column:
    return 2 * F.pmod(month_index("date"), _MONTHS_PER_WORD)
