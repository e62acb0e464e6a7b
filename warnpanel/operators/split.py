"""Chronological 80/20 train/test split: train on earlier rows, test on later rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.operators.blocks import BlockLayout
from warnpanel.operators.series import with_row_numbers

TRAIN_PERCENT = 80
_ID_BINS = 4_096


@dataclass(frozen=True)
class TimeSplit:
    """A train/test split expressed as a filter predicate, which avoids shuffling wide rows."""

    train_rows: int
    test_rows: int
    is_train: Column


def split_name(is_train: Column) -> Column:
    """Return the ``split`` column, with the value ``train`` or ``test``."""
    return F.when(is_train, "train").otherwise("test").alias("split")


def number_and_split(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split per series, adding ``row_no``, ``series_rows``, ``train_rows`` and ``split``."""
    numbered_df = with_row_numbers(rows, BlockLayout.of(rows, keys, order))
    cutoff_df = numbered_df.withColumn(
        "train_rows", F.expr(f"series_rows * {TRAIN_PERCENT} div 100")
    )
    return cutoff_df.select("*", split_name(F.col("row_no") <= F.col("train_rows")))


def split_by_time(rows: DataFrame, order: Sequence[str]) -> TimeSplit:
    """Split a table chronologically by the ``order`` columns.

    ``order`` must be a date column followed by integer IDs that make it unique, all non-null.

    The last training row is found without sorting: a date histogram locates its date, then
    histograms over ID ranges narrow the search. Each pass reads only the order columns, collects
    one row per bin, and shrinks the candidate ID range by a factor of about 4,000.
    """
    keys_df = rows.select(*order)
    buckets = _histogram(keys_df, F.col(order[0]), order)
    total_rows = sum(row["rows"] for row in buckets)
    rank = train_rows = total_rows * TRAIN_PERCENT // 100
    if not train_rows:
        return TimeSplit(0, total_rows, F.lit(False))

    while True:
        for bucket in buckets:
            if rank <= bucket["rows"]:
                break
            rank -= bucket["rows"]
        low, high = bucket["low"], bucket["high"]
        search_column = next(
            (column for column in order if low[column] != high[column]), None
        )
        if search_column is None:
            return TimeSplit(
                train_rows, total_rows - train_rows, _at_or_before(order, low)
            )
        for column in order:
            keys_df = keys_df.filter(F.col(column).between(low[column], high[column]))
        shift = ((high[search_column] - low[search_column]) // _ID_BINS).bit_length()
        buckets = _histogram(keys_df, F.shiftright(search_column, shift), order)


def _histogram(keys: DataFrame, bin_expr: Column, order: Sequence[str]) -> list:
    """Collect the row count and the min and max of each order column per bin, sorted by bin."""
    histogram_df = keys.groupBy(bin_expr.alias("bin")).agg(
        F.count("*").alias("rows"),
        F.struct(*(F.min(column).alias(column) for column in order)).alias("low"),
        F.struct(*(F.max(column).alias(column) for column in order)).alias("high"),
    )
    return sorted(histogram_df.collect(), key=lambda row: row["bin"])


def _at_or_before(order: Sequence[str], cutoff: Sequence) -> Column:
    """Build the lexicographic ``order <= cutoff`` per column, for Parquet predicate pushdown."""
    column, value = F.col(order[0]), F.lit(cutoff[0])
    if len(order) == 1:
        return column <= value
    return (column < value) | ((column == value) & _at_or_before(order[1:], cutoff[1:]))
