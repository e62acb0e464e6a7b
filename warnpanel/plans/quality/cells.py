"""Cell-level data quality checks on raw indicator rows, including values cleaning would nullify."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import column_array, array_literal
from warnpanel.functions.numbers import finite, sample_stddev
from warnpanel.functions.text import (
    are_rejected,
    is_rejected,
    is_transform_row,
    parse_number,
)
from warnpanel.operators.panel import melt_columns, indicator_name_at
from warnpanel.plans.inputs import (
    AREA_DATE_KEY,
    filter_dated_rows,
    read_panel,
    with_row_date,
)
from warnpanel.session import shuffle_partitions
from warnpanel.sources.storage import join_path, output_folder, store_parquet
from warnpanel.sources.tables import read_wide_table

_BITS_PER_WORD = 63


def quarantine_indicator_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that cleaning would drop or partially nullify.

    ``reason`` is the first match among ``no_date``, ``transform``, ``bad_date`` and
    ``rejected_cells``. All rows are written with their raw text in a single pass, partitioned into
    ``rows/verdict=quarantined`` and ``rows/verdict=accepted``. Returns the quarantined rows.
    """
    raw_df, indicator_names = read_wide_table(
        spark, data_dir, "indicator_rows", spread=True
    )
    rejected_names = F.zip_with(
        are_rejected(column_array(indicator_names, "string")),
        array_literal(indicator_names, "array<string>"),
        lambda rejected, name: F.when(rejected, name),
    )
    reason = (
        F.when(F.col("sasdate").isNull(), "no_date")
        .when(is_transform_row(F.col("sasdate")), "transform")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.size("rejected_columns") > 0, "rejected_cells")
    )
    validated_df = (
        with_row_date(raw_df)
        .select("*", F.array_compact(rejected_names).alias("rejected_columns"))
        .select("*", reason.alias("reason"))
        .select(
            "*",
            F.nvl2("reason", F.lit("quarantined"), F.lit("accepted")).alias("verdict"),
        )
    )
    folder = output_folder(spark, output_dir, "quarantine_indicator_rows")
    return (
        store_parquet(validated_df, join_path(folder, "rows"), "verdict")
        .filter(F.col("verdict") == "quarantined")
        .select("row_id", "area_id", "sasdate", "reason", "rejected_columns")
    )


def indicator_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each indicator per economy, using rows with a valid date.

    Returns counts of missing, rejected, non-finite and finite cells, plus the min, max, mean and
    sample standard deviation of the finite values.
    """
    raw_df, indicator_names = read_wide_table(spark, data_dir, "indicator_rows")
    long_df = melt_columns(filter_dated_rows(raw_df), indicator_names, "economy_id")
    parsed_df = long_df.withColumn("number", parse_number(F.col("value")))
    rejected_count = F.count_if(is_rejected(F.col("value"), F.col("number")))
    finite_value = finite(F.col("number"))
    aggregations = {
        "missing_cells": F.count("*") - F.count("number") - rejected_count,
        "rejected_cells": rejected_count,
        "non_finite_cells": F.count("number") - F.count(finite_value),
        "finite_cells": F.count(finite_value),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
        "mean_value": F.avg(finite_value),
        "std_dev": sample_stddev(finite_value),
    }
    return (
        parsed_df.groupBy("economy_id", "position")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select("economy_id", indicator_name_at(indicator_names), *aggregations)
    )


def indicator_coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise date coverage per area and indicator, before missing values are imputed.

    ``status`` is the first match among ``empty`` (never reported), ``stale`` (missing on the area's
    last date), ``late_start`` (missing on its first date), ``gaps`` and ``complete``.

    Each row is shuffled as a bitmask with one bit per indicator. The bitmasks are exploded only
    after the distinct dates are partitioned by area, so counting needs no further shuffle.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    bitmasks = _reported_bitmasks(indicator_names)
    dates_df = (
        panel_df.withColumns(bitmasks)
        .groupBy(*AREA_DATE_KEY)
        .agg(_merge_bitmasks(bitmasks))
    )
    reported_date = F.when(F.col("reported"), F.col("date"))
    status = (
        F.when(F.count(reported_date) == 0, "empty")
        .when(F.max(reported_date) < F.max("date"), "stale")
        .when(F.min(reported_date) > F.min("date"), "late_start")
        .when(F.count(reported_date) < F.count("*"), "gaps")
        .otherwise("complete")
    )
    return (
        _explode_bitmasks(
            dates_df.repartition(shuffle_partitions(spark), "area_id"), indicator_names
        )
        .groupBy("area_id", "position")
        .agg(
            F.count(reported_date).alias("reported_dates"),
            F.min(reported_date).alias("first_date"),
            F.max(reported_date).alias("last_date"),
            status.alias("status"),
        )
        .select(
            "area_id",
            indicator_name_at(indicator_names),
            "reported_dates",
            "first_date",
            "last_date",
            "status",
        )
    )


def approx_reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting areas and finite values per indicator and year.

    This shows when an indicator has enough coverage to train on. An approximate count would
    suffice, but shuffling one bit per indicator for each area and year is exact, and smaller than
    a sketch per indicator and year in every task.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    bitmasks = _reported_bitmasks(indicator_names)
    # Compute yearly coverage per area and row counts per missing-value pattern in a single pass.
    grouped_df = (
        panel_df.withColumns(bitmasks | {"year": F.year("date")})
        .groupingSets(
            [["year", "area_id"], ["year", *bitmasks]], "year", "area_id", *bitmasks
        )
        .agg(_merge_bitmasks(bitmasks), F.count("*").alias("rows"))
    )
    return (
        _explode_bitmasks(grouped_df, indicator_names)
        .filter("reported")
        .groupBy("position", "year")
        .agg(
            F.sum(F.when(F.col("area_id").isNull(), F.col("rows"))).alias(
                "finite_cells"
            ),
            F.count("area_id").alias("areas"),
        )
        .select(indicator_name_at(indicator_names), "year", "finite_cells", "areas")
    )


def _reported_bitmasks(indicator_names: Sequence[str]) -> dict[str, Column]:
    """Build bitmasks where a finite value sets bit ``position % 63`` of word ``position // 63``."""

    def append_bit(acc: Column, value: Column) -> Column:
        return acc * 2 + finite(value).isNotNull().cast("bigint")

    return {
        f"word_{start}": F.aggregate(
            F.reverse(F.slice("indicators", start + 1, _BITS_PER_WORD)),
            F.lit(0).cast("bigint"),
            append_bit,
        )
        for start in range(0, len(indicator_names), _BITS_PER_WORD)
    }


def _merge_bitmasks(bitmask_cols: Iterable[str]) -> Column:
    """Aggregate each bitmask column with bitwise OR into the array column ``words``."""
    return F.array(*map(F.bit_or, bitmask_cols)).alias("words")


def _explode_bitmasks(df: DataFrame, indicator_names: Sequence[str]) -> DataFrame:
    """Explode ``words`` into one row per ``position``, with a boolean ``reported`` column."""
    word = f"words[int(position div {_BITS_PER_WORD})]"
    bit = f"position % {_BITS_PER_WORD}"
    exploded_df = df.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.lit(len(indicator_names) - 1)))
    )
    return exploded_df.withColumn("reported", F.expr(f"getbit({word}, {bit}) = 1"))
