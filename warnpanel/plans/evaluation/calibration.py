"""Evaluate and correct the probability calibration of the graded forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import squared_error
from warnpanel.models.isotonic import apply_calibration, fit_calibration
from warnpanel.plans.inputs import read_graded_forecasts
from warnpanel.schema import TARGET
from warnpanel.sources.storage import join_path, output_folder, store_parquet

CALIBRATION_BINS = 10


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed recession rate in ten bins per model."""
    bin_index = F.least(
        F.floor(F.col("prob_recession") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    )
    return (
        read_graded_forecasts(spark, data_dir)
        .groupBy("model_name", bin_index.cast("int").alias("bin"))
        .agg(
            F.count("*").alias("records"),
            F.avg("prob_recession").alias("mean_probability"),
            F.avg(TARGET).alias("observed_share"),
            F.avg(squared_error()).alias("brier"),
        )
    )


def calibrate_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration for each model and apply it to the model's probabilities.

    The fitted steps are saved to ``corrections/`` for `apply_calibration` to use on new forecasts.
    """
    forecasts_df = read_graded_forecasts(spark, data_dir)
    steps_df = fit_calibration(forecasts_df, ["model_name"], "prob_recession", TARGET)
    output_path = output_folder(spark, output_dir, "calibrate_probabilities")
    saved_steps_df = store_parquet(steps_df, join_path(output_path, "corrections"))
    scores_df = forecasts_df.select("forecast_id", "model_name", "prob_recession")
    return apply_calibration(
        scores_df, saved_steps_df, ["model_name"], "prob_recession", "forecast_id"
    )
