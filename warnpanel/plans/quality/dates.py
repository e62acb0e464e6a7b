"""Date alignment and calendar gap checks for indicators and recession flags."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.months import month_index
from warnpanel.operators.joins import LookupTable
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    read_current_flags,
    read_dated_flags,
    read_row_dates,
)
from warnpanel.plans.preparation.labels import build_labelled_pairs
from warnpanel.schema import HORIZON, TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import materialize


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched dates and fan-out rows per area for the join of indicators and flags.

    The join size is derived from per-date row counts, without running the join.
    """
    date_counts_df = (
        _read_dates_by_source(spark, data_dir)
        .groupBy(*AREA_DATE_KEY)
        .agg(
            F.count_if(F.col("source") == "indicators").alias("rows"),
            F.count_if(F.col("source") == "flags").alias("flags"),
        )
    )
    row_count = F.col("rows")
    flag_count = F.col("flags")
    matched_count = F.count_if((row_count > 0) & (flag_count > 0))
    return date_counts_df.groupBy("area_id").agg(
        matched_count.alias("matched_dates"),
        F.count_if(flag_count == 0).alias("indicator_only_dates"),
        F.count_if(row_count == 0).alias("flag_only_dates"),
        F.sum(row_count * flag_count).alias("joined_rows"),
        (F.sum(row_count * flag_count) - matched_count).alias("surplus_rows"),
    )


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing calendar months within each area's indicator and flag series."""
    months_df = (
        _read_dates_by_source(spark, data_dir)
        .select("source", "area_id", F.trunc("date", "month").alias("month"))
        .distinct()
    )
    series_window = Window.partitionBy("area_id", "source").orderBy("month")
    return (
        months_df.withColumn("next_month", F.lead("month").over(series_window))
        .select(
            "source",
            "area_id",
            F.add_months("month", 1).alias("gap_start"),
            F.add_months("next_month", -1).alias("gap_end"),
            (month_index("next_month") - month_index("month") - 1).alias("months"),
        )
        .filter(F.col("months") > 0)
    )


def horizon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training rows whose label, taken from three rows ahead, is not three months ahead.

    Missing months lengthen the horizon and duplicate dates shorten it. ``row_target`` is the
    assigned label; ``calendar_target`` is the current flag three calendar months later, if any.
    """

    def find_misaligned_pairs() -> DataFrame:
        pairs_df = build_labelled_pairs(spark, data_dir).withColumn(
            "due", F.add_months("date", HORIZON)
        )
        return materialize(pairs_df.filter(F.col("target_date") != F.col("due")))

    flags_df = read_current_flags(spark, data_dir).toDF(
        "area_id", "due", "calendar_target"
    )
    misaligned_df, flag_lookup = run_concurrently(
        spark, find_misaligned_pairs, lambda: LookupTable(flags_df, ["area_id", "due"])
    )
    return flag_lookup.join_to(misaligned_df, ["row_id", "flag_id"], "left").select(
        "row_id",
        "flag_id",
        "area_id",
        "date",
        "target_date",
        (month_index("target_date") - month_index("date")).alias("months_ahead"),
        F.col(TARGET).alias("row_target"),
        "calendar_target",
    )


def _read_dates_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    indicators_df = read_row_dates(spark, data_dir).select(
        F.lit("indicators").alias("source"), *AREA_DATE_KEY
    )
    flags_df = read_dated_flags(spark, data_dir).select(
        F.lit("flags").alias("source"), *AREA_DATE_KEY
    )
    return indicators_df.unionByName(flags_df)
