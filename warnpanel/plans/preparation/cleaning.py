"""Parse raw indicator rows and recession flags into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.operators.latest import mark_superseded
from warnpanel.operators.panel import pack, unpack_indicators
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    FLAG_ARRIVAL_ORDER,
    read_flags,
    read_panel,
    filter_valid_flags,
)
from warnpanel.sources.storage import join_path, output_folder, store_parquet


def clean_indicator_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw indicator strings into a typed panel without imputing missing values.

    Undated rows are dropped and duplicates are kept. Missing-value markers and unparseable strings
    become null, while NaN and infinities are preserved. The rows are also written to ``panel/`` in
    wide format, with one column per indicator.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    wide_df = unpack_indicators(
        panel_df.select("row_id", "economy_id", "area_id", "date", "indicators"),
        indicator_names,
    )
    output_path = output_folder(spark, output_dir, "clean_indicator_panel")
    return pack(
        store_parquet(wide_df, join_path(output_path, "panel")), indicator_names
    )


def type_recession_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every flag row and assign it a ``status``.

    The status is ``bad_date`` or ``bad_flag`` for invalid rows, ``current`` for the latest
    received valid row per area and date, and ``superseded`` for earlier valid rows.
    """
    flags_df = read_flags(spark, data_dir)
    status = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("recession").isNull(), "bad_flag")
        .when(F.col("superseded"), "superseded")
        .otherwise("current")
    )
    marked_df = mark_superseded(
        flags_df, filter_valid_flags(flags_df), AREA_DATE_KEY, FLAG_ARRIVAL_ORDER
    )
    return marked_df.select(
        "flag_id", "area_id", "date", "recession", status.alias("status")
    )
