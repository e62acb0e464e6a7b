"""Reshaping of indicators between wide, array and long formats.

Jobs store each row's indicators in the array column ``indicators``. An expression over an array
compiles once, whereas repeating it over a hundred columns exceeds Spark's codegen limits.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import column_array, array_literal, quoted
from warnpanel.functions.numbers import finite

_COLUMNS_PER_SCAN = 32


def pack(
    df: DataFrame, names: Sequence[str], element_type: str = "double"
) -> DataFrame:
    """Replace the named columns with an ``indicators`` array at the position of the leftmost one."""
    indicator_cols = set(names)
    columns = [quoted(column) for column in df.columns if column not in indicator_cols]
    insert_at = min(map(df.columns.index, names), default=len(columns))
    array = column_array(names, element_type).alias("indicators")
    return df.select(*columns[:insert_at], array, *columns[insert_at:])


def unpack_indicators(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``indicators`` array with one named column per element."""
    elements = [
        f"indicators[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    ]
    columns = [quoted(column) for column in df.columns]
    insert_at = df.columns.index("indicators")
    return df.selectExpr(*columns[:insert_at], *elements, *columns[insert_at + 1 :])


def melt(df: DataFrame, *id_cols: str | Column) -> DataFrame:
    """Explode ``indicators`` to long format with ``id_cols``, ``position`` and ``value``."""
    # With a non-outer explode, Spark infers an "array is not empty" filter and pushes it down,
    # which computes the array twice.
    long_df = df.select(
        *id_cols, F.posexplode_outer("indicators").alias("position", "value")
    )
    return long_df.filter(F.col("position").isNotNull())


def melt_columns(
    df: DataFrame, names: Sequence[str], *id_cols: str | Column
) -> DataFrame:
    """Unpivot a wide columnar table like `melt`. All indicator columns must have the same type.

    Each column group is scanned separately. This keeps scans narrow enough for vectorized reads
    and lets several tasks read a file that cannot be split by rows.
    """

    def select_group(start: int) -> DataFrame:
        columns = ", ".join(map(quoted, names[start : start + _COLUMNS_PER_SCAN]))
        return df.select(
            *id_cols,
            F.lit(start).alias("_start"),
            F.expr(f"array({columns})").alias("indicators"),
        )

    groups_df = reduce(
        DataFrame.union, map(select_group, range(0, len(names), _COLUMNS_PER_SCAN))
    )
    long_df = melt(groups_df, *groups_df.columns[:-1])
    return long_df.withColumn("position", F.col("_start") + F.col("position")).drop(
        "_start"
    )


def finite_values(
    df: DataFrame, names: Sequence[str], *id_cols: str | Column
) -> DataFrame:
    """Unpivot with `melt_columns` and drop null, NaN and infinite values."""
    return melt_columns(df, names, *id_cols).filter(finite(F.col("value")).isNotNull())


def indicator_name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the ``indicator_name`` for an array position."""
    return F.get(array_literal(names, "array<string>"), F.col(position_col)).alias(
        "indicator_name"
    )


def build_indicator_positions(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row per indicator position, so reports can include indicators with no values."""
    return spark.range(0, len(names), numPartitions=1).select(
        F.col("id").cast("int").alias("position")
    )


def add_missing_indicators(
    report_df: DataFrame, names: Sequence[str], *count_cols: str
) -> DataFrame:
    """Replace positions with indicator names and add missing indicators with ``count_cols`` of 0."""
    positions_df = build_indicator_positions(report_df.sparkSession, names)
    joined_df = positions_df.join(F.broadcast(report_df), "position", "left")
    metric_cols = [column for column in report_df.columns if column != "position"]
    return joined_df.select(indicator_name_at(names), *metric_cols).fillna(
        0, list(count_cols)
    )
