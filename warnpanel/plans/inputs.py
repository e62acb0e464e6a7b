"""Shared readers that provide typed views of the input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.text import (
    parse_flag,
    parse_indicator_date,
    parse_iso_date,
    parse_numbers,
)
from warnpanel.operators.joins import LookupTable
from warnpanel.operators.latest import get_latest_records
from warnpanel.operators.panel import pack
from warnpanel.schema import TARGET
from warnpanel.sources.tables import read_table, read_wide_table

AREA_DATE_KEY = ["area_id", "date"]
FORECAST_KEY = ["area_id", "date", "model_name"]
# Sort orders for deduplication: the last row for each key is the current version.
ROW_ARRIVAL_ORDER = ["received_at", "row_id"]
FLAG_ARRIVAL_ORDER = ["received_at", "flag_id"]
FORECAST_ARRIVAL_ORDER = ["scored_at", "forecast_id"]


def with_row_date(raw_df: DataFrame) -> DataFrame:
    """Add a ``date`` column parsed from ``sasdate``, or null if it cannot be parsed."""
    return raw_df.select("*", parse_indicator_date(F.col("sasdate")).alias("date"))


def filter_dated_rows(raw_df: DataFrame) -> DataFrame:
    """Add ``date`` and drop indicator rows without one, such as ``Transform:`` rows and notes."""
    return with_row_date(raw_df).filter(F.col("date").isNotNull())


def parse_indicators(rows: DataFrame) -> DataFrame:
    """Parse the ``indicators`` string array as numbers; missing or invalid values become null."""
    return rows.withColumn("indicators", parse_numbers(F.col("indicators")))


def parse_indicator_rows(
    raw_df: DataFrame, indicator_names: Sequence[str]
) -> DataFrame:
    """Return the dated rows with their values parsed into the numeric ``indicators`` array."""
    return parse_indicators(
        filter_dated_rows(pack(raw_df, indicator_names, "string"))
    ).drop("sasdate")


def read_row_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs and ``date`` of the dated indicator rows without scanning indicator columns."""
    return filter_dated_rows(read_table(spark, data_dir, "indicator_rows"))


def read_panel(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Read and parse the dated indicator rows, and return them with the indicator names."""
    raw_df, indicator_names = read_wide_table(
        spark, data_dir, "indicator_rows", spread=True
    )
    return parse_indicator_rows(raw_df, indicator_names), indicator_names


def current_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate dated indicator rows, keeping the latest received per area and date."""
    return get_latest_records(rows, AREA_DATE_KEY, ROW_ARRIVAL_ORDER)


def read_current_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``area_id``, ``date`` and ``row_id`` of the current rows, skipping indicator columns."""
    return get_latest_records(
        read_row_dates(spark, data_dir), AREA_DATE_KEY, ROW_ARRIVAL_ORDER, ["row_id"]
    )


def read_current_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Deduplicate `read_panel` using only the ID and date columns, to avoid sorting wide rows."""
    panel_df, indicator_names = read_panel(spark, data_dir)
    current_ids_df = read_current_row_ids(spark, data_dir).select("row_id")
    return (
        LookupTable(current_ids_df, ["row_id"], row_bytes=32).join_to(panel_df),
        indicator_names,
    )


def parse_flag_rows(raw_df: DataFrame) -> DataFrame:
    """Parse ``date`` and ``recession`` from raw flag rows; unparseable values become null."""
    return raw_df.select(
        "flag_id",
        "area_id",
        "received_at",
        parse_iso_date(F.col("observation_date")).alias("date"),
        parse_flag(F.col("rec_flag")).alias("recession"),
    )


def read_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all recession flag rows."""
    return parse_flag_rows(read_table(spark, data_dir, "recession_flags"))


def read_dated_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed flag rows that have a valid date, even if the flag is null."""
    return read_flags(spark, data_dir).filter(F.col("date").isNotNull())


def filter_valid_flags(flags: DataFrame) -> DataFrame:
    """Keep the parsed flag rows whose date and flag are both non-null."""
    return flags.filter(F.col("date").isNotNull() & F.col("recession").isNotNull())


def current_flags(flags: DataFrame) -> DataFrame:
    """Return the latest received valid flag for each area and date."""
    return get_latest_records(
        filter_valid_flags(flags), AREA_DATE_KEY, FLAG_ARRIVAL_ORDER
    )


def read_current_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid ``recession`` flag for each ``area_id`` and ``date``."""
    return current_flags(read_flags(spark, data_dir)).select(
        *AREA_DATE_KEY, "recession"
    )


def is_usable() -> Column:
    """Check whether a forecast has a prediction of 0 or 1 and a probability in [0, 1]."""
    return F.col("prediction").isin(0.0, 1.0) & F.col("prob_recession").between(
        0.0, 1.0
    )


def is_graded() -> Column:
    """Check whether a forecast is usable and has a known target."""
    return is_usable() & F.col(TARGET).isin(0, 1)


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored forecasts, renaming ``obs_date`` to ``date``."""
    return read_table(spark, data_dir, "past_forecasts").withColumnRenamed(
        "obs_date", "date"
    )


def read_usable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts with a valid prediction and probability, including duplicates."""
    return read_forecasts(spark, data_dir).filter(is_usable())


def read_graded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable forecasts with a known target, including duplicates."""
    return read_forecasts(spark, data_dir).filter(is_graded())


def get_current_forecasts(usable_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest scored usable forecast per model, area and date."""
    dated_df = usable_df.filter(F.col("date").isNotNull())
    return get_latest_records(dated_df, FORECAST_KEY, FORECAST_ARRIVAL_ORDER, columns)
