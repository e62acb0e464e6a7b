"""Dashboard tables built from the archive of stored forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warnpanel.functions.classification import confusion_cells, dashboard_metrics
from warnpanel.operators.blocks import BlockLayout
from warnpanel.operators.joins import shuffled
from warnpanel.operators.series import with_row_numbers
from warnpanel.plans.inputs import (
    get_current_forecasts,
    read_graded_forecasts,
    read_usable_forecasts,
)
from warnpanel.plans.reporting.tables import (
    build_comparison_series,
    build_confusion_matrix,
    forecast_table,
)
from warnpanel.schema import FOREST

TOP_AREAS = 10


def forecast_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the four headline KPIs of the usable forecasts by model, economy and area."""
    model_col, economy_col, area_col = keys = ["model_name", "economy_id", "area_id"]
    level = (
        F.when(F.grouping(economy_col) == 1, "model")
        .when(F.grouping(area_col) == 1, "economy")
        .otherwise("area")
    )
    kpis_df = (
        read_usable_forecasts(spark, data_dir)
        .groupingSets([keys, [model_col, economy_col], [model_col]], *keys)
        .agg(*dashboard_metrics(), level.alias("level"))
    )
    return kpis_df.select("level", *kpis_df.columns[:-1])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled confusion matrix of the graded forecasts per economy and model."""
    keys = ["economy_id", "model_name"]
    counts_df = (
        read_graded_forecasts(spark, data_dir).groupBy(*keys).agg(*confusion_cells())
    )
    return build_confusion_matrix(counts_df, keys)


def probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the areas' current recession probabilities by economy, model and date.

    The exact median is computed from row numbers, because Spark's ``median`` would hold all areas
    of an economy in a single task's memory.
    """
    keys = ["economy_id", "model_name", "date"]
    usable_df = read_usable_forecasts(spark, data_dir)
    current_df = get_current_forecasts(
        usable_df, "economy_id", "prediction", "prob_recession"
    )
    ranked_df = with_row_numbers(
        current_df, BlockLayout.of(usable_df, keys, ["prob_recession", "area_id"])
    )
    is_median_row = F.abs(2 * F.col("row_no") - F.col("series_rows") - 1) <= 1
    return ranked_df.groupBy(*keys).agg(
        F.count("*").alias("areas"),
        F.count_if(F.col("prediction") == 1).alias("alarms"),
        F.avg("prob_recession").alias("mean_probability"),
        F.avg(F.when(is_median_row, F.col("prob_recession"))).alias(
            "median_probability"
        ),
        F.max("prob_recession").alias("max_probability"),
    )


def actual_vs_predicted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot graded forecasts with a non-null date into actual and predicted chart series."""
    forecasts_df = read_graded_forecasts(spark, data_dir).filter(
        F.col("date").isNotNull()
    )
    series_df = build_comparison_series(
        forecasts_df, ["forecast_id", "model_name", "area_id", "date"]
    )
    return series_df.select(
        "forecast_id", "variable", "model_name", "area_id", "date", "value"
    )


def forecast_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the usable forecasts with the probability formatted as a percentage, e.g. ``7.13%``."""
    usable_df = read_usable_forecasts(spark, data_dir)
    return forecast_table(usable_df, ["forecast_id", "model_name", "area_id"])


def top_risk_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-risk areas per economy and date by current random forest forecast.

    ``previous_probability`` is the area's probability one calendar month earlier, whether or not it
    was in the top ten then. Each task emits only its local top ten per group, so a large economy is
    not sorted in a single partition.
    """
    forest_df = read_usable_forecasts(spark, data_dir).filter(
        F.col("model_name") == FOREST
    )
    current_df = get_current_forecasts(forest_df, "economy_id", "prob_recession")
    risk_window = Window.partitionBy("economy_id", "date").orderBy(
        F.desc("prob_recession"), "area_id"
    )
    top_areas_df = (
        current_df.withColumn("place", F.row_number().over(risk_window))
        .filter(F.col("place") <= TOP_AREAS)
        .withColumn("month_before", F.add_months("date", -1))
    )
    previous_df = current_df.selectExpr(
        "area_id", "date AS month_before", "prob_recession AS previous_probability"
    )
    return top_areas_df.join(
        shuffled(previous_df), ["area_id", "month_before"], "left"
    ).select(
        "economy_id",
        "date",
        "place",
        "area_id",
        "prob_recession",
        "previous_probability",
    )
