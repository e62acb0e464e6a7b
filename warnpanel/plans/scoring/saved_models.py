"""Score dated raw indicator rows with models stored as tables, without shuffling rows by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import predict_label, forecast_columns
from warnpanel.functions.numbers import sigmoid
from warnpanel.models.stored import StoredLogistic, stored_forest_probability
from warnpanel.plans.inputs import read_panel
from warnpanel.sources.storage import join_path, output_folder, store_parquet

REASONS_PER_ALARM = 3

_ID_COLUMNS = ["row_id", "area_id", "date"]


def score_saved_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every dated indicator row with the stored logistic model and overwrite ``scored/``.

    Missing values are imputed with each term's fill value, so even an all-null row is scored.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    model = StoredLogistic.read(spark, data_dir, indicator_names)
    log_odds = F.col("log_odds")
    scored_df = panel_df.withColumn("log_odds", model.log_odds()).select(
        *_ID_COLUMNS,
        predict_label(sigmoid(log_odds)),
        # Avoid 1 - p, which loses precision when the probability of no recession is tiny.
        sigmoid(-log_odds).alias("prob_no_recession"),
        sigmoid(log_odds).alias("prob_recession"),
    )
    folder = output_folder(spark, output_dir, "score_saved_logistic")
    return store_parquet(scored_df, join_path(folder, "scored"))


def score_saved_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every dated indicator row with the stored random forest and overwrite ``scored/``.

    Values are neither imputed nor scaled; missing values follow the right branch of a split.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    scored_df = panel_df.withColumn(
        "share", stored_forest_probability(spark, data_dir, indicator_names)
    )
    folder = output_folder(spark, output_dir, "score_saved_forest")
    return store_parquet(
        scored_df.select(*_ID_COLUMNS, *forecast_columns(F.col("share"))),
        join_path(folder, "scored"),
    )


def explain_logistic_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing indicators for each alarm of the stored logistic model.

    ``contribution`` is the increase in log-odds relative to the indicator's fill value.
    Only positive contributions are listed, so an alarm can have fewer than three.
    """
    panel_df, indicator_names = read_panel(spark, data_dir)
    model = StoredLogistic.read(spark, data_dir, indicator_names)
    # Avoid filtering on the log-odds: predicate pushdown would repeat the parsing for every term.
    reasons = F.when(model.log_odds() > 0, model.strongest_terms(REASONS_PER_ALARM))
    return panel_df.select(
        *_ID_COLUMNS, F.posexplode(reasons).alias("index", "reason")
    ).select(
        "row_id", (F.col("index") + 1).alias("place"), "area_id", "date", "reason.*"
    )
