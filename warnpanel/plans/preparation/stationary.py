"""Detrend indicators using the codes in the ``Transform:`` rows of their source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.months import is_month_start
from warnpanel.functions.numbers import finite, ratio
from warnpanel.functions.text import is_transform_row
from warnpanel.operators.joins import shuffled
from warnpanel.operators.latest import get_latest_records
from warnpanel.operators.monthly import value_at_month_offset
from warnpanel.operators.panel import pack
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    ROW_ARRIVAL_ORDER,
    parse_indicators,
    read_current_panel,
)
from warnpanel.sources.tables import read_wide_table


def detrend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert trending levels to differences and growth rates that are comparable across decades.

    An area's last received ``Transform:`` row has a code for each indicator: 1 is the level, 2 and
    3 are its first and second differences, 4 to 6 are the log level and its first and second
    differences, and 7 is the first difference of the growth rate. Any other code keeps the level.

    Returns the current rows dated the first of a month. Differences are between calendar months;
    a value is null if any month it depends on is missing or non-finite.
    """
    raw, names = read_wide_table(spark, data_dir, "indicator_rows")
    code_rows = pack(raw.filter(is_transform_row(F.col("sasdate"))), names, "string")
    codes = get_latest_records(
        parse_indicators(code_rows), ["area_id"], ROW_ARRIVAL_ORDER, ["indicators"]
    )
    rows, _ = read_current_panel(spark, data_dir)
    lags = {
        f"back_{n}": value_at_month_offset("indicators", ["area_id"], -n)
        for n in (1, 2)
    }
    return (
        rows.filter(is_month_start("date"))
        .withColumn("indicators", F.transform("indicators", finite))
        .withColumns(lags)
        .join(shuffled(codes.toDF("area_id", "codes")), "area_id", "left")
        .select(
            *AREA_DATE_KEY,
            "row_id",
            F.transform("indicators", _detrend).alias("indicators"),
        )
    )


def _detrend(now: Column, position: Column) -> Column:
    code, lag_1, lag_2 = (
        F.get(column, position) for column in ("codes", "back_1", "back_2")
    )
    return (
        F.when(code == 2, now - lag_1)
        .when(code == 3, (now - lag_1) - (lag_1 - lag_2))
        .when(code == 4, F.ln(now))
        .when(code == 5, F.ln(now) - F.ln(lag_1))
        .when(code == 6, F.ln(now) - 2 * F.ln(lag_1) + F.ln(lag_2))
        .when(code == 7, ratio(now, lag_1) - ratio(lag_1, lag_2))
        .otherwise(now)
    )
