"""Training job: fit models on the earliest 80% of rows, then save, evaluate and export.

Each model imputes non-finite indicator values with the mean of the finite training values and
scales indicators by their training standard deviation. Both statistics are saved with the model
under ``models/`` in the output folder. Exports are sorted by date, and a decimal-comma copy,
``forecasts_bi.csv/``, is written alongside them.
"""

from functools import reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.columns import quoted
from warnpanel.models.pipelines import (
    Forecaster,
    fit_forecasters,
    forest,
    make_logistic_regression,
)
from warnpanel.plans.training.dataset import (
    TrainingSet,
    describe_metrics,
    evaluate,
    load_models,
    save_models,
    score_all,
)
from warnpanel.schema import FOREST, LOGISTIC, TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.exports import write_export
from warnpanel.sources.storage import (
    join_path,
    output_folder,
    store_parquet,
    write_report,
)

FORECASTS = "forecasts"


def train_from_folder(
    spark: SparkSession,
    training_set_dir: str,
    output_dir: str,
    *,
    export_dir: str = "",
    locale_copy: str = "",
    single_csv_file: bool = False,
) -> DataFrame:
    """Fit, compare and save both models on a stored training set, and export test forecasts.

    The input is any Parquet dataset with ``date``, ``recession`` and ``target_recession_3m``. All
    other columns are features, except the preparation job's ID columns, which are optional.

    The random forest's forecasts are exported in date order, regardless of which model scores
    better: as CSV to ``export_dir`` (default: ``forecasts/``), and with semicolons and decimal
    commas to ``locale_copy`` (default: the sibling folder ``forecasts_bi.csv/``). Returns each
    model's confusion matrix counts and metrics on the test set.
    """
    dataset = TrainingSet.read_prepared(spark, training_set_dir)
    models = dataset.fit_both()

    def export_forecasts() -> None:
        forecasts = dataset.forecasts(models[FOREST])
        default_dir = join_path(output_dir, FORECASTS)
        paths = export_dir or default_dir, locale_copy
        write_export(forecasts, dataset.ids, *paths, single_file=single_csv_file)

    metrics, _ = run_concurrently(
        spark, lambda: save_and_compare(dataset, models, output_dir), export_forecasts
    )
    return metrics


def train_and_export_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the random forest, and export its test forecasts as CSV to ``forecasts/``."""
    folder = output_folder(spark, output_dir, "train_and_export_forecasts")
    return _fit_and_export(TrainingSet.read(spark, data_dir), FOREST, forest(), folder)


def logistic_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic regression, and export its test forecasts to ``forecasts/``."""
    folder = output_folder(spark, output_dir, "logistic_forecasts")
    return _fit_and_export(
        TrainingSet.read(spark, data_dir), LOGISTIC, make_logistic_regression(), folder
    )


def balanced_logistic_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set using a logistic regression with balanced class weights.

    Recessions are rare, so an unweighted model seldom predicts one. Each training row is weighted
    by the inverse of its class count, with no undersampling or oversampling.
    """
    dataset = TrainingSet.read(spark, data_dir)
    is_positive = F.col(TARGET) == 1
    positive_count = dataset.train.rows.filter(is_positive).count()
    class_count = F.when(is_positive, positive_count).otherwise(
        dataset.split.train_rows - positive_count
    )
    weighted_df = dataset.train.rows.withColumn("_weight", 1 / class_count)
    (model,) = fit_forecasters(
        weighted_df,
        dataset.names,
        [make_logistic_regression().setWeightCol("_weight")],
        dataset.ids,
        dataset.split.train_rows,
    )
    return dataset.forecasts(model).select(
        "sample_id", "date", TARGET, "prediction", "prob_recession"
    )


def train_and_compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save both models, and return their test confusion matrix counts and five metrics.

    Precision, recall and F1 are weighted by class support. The results are also written to
    ``metrics/`` and, rounded to four decimal places, to the report.
    """
    folder = output_folder(spark, output_dir, "train_and_compare_models")
    dataset = TrainingSet.read(spark, data_dir)
    return save_and_compare(dataset, dataset.fit_both(), folder)


def reload_models_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with both models before and after a save/load round trip.

    Matching probabilities confirm that the saved artifacts contain everything needed for scoring.
    """
    folder = output_folder(spark, output_dir, "reload_models_and_score")
    dataset = TrainingSet.read(spark, data_dir)
    fitted_models = dataset.fit_both()
    save_models(spark, folder, fitted_models)
    loaded_models = load_models(spark, folder)

    def score_fitted_and_loaded(model_name: str) -> DataFrame:
        scored_df = fitted_models[model_name].score(
            dataset.test, "sample_id", TARGET, *map(quoted, dataset.names)
        )
        baseline_df = scored_df.drop("prediction").withColumnRenamed(
            "prob_recession", "fitted_probability"
        )
        passthrough_cols = [
            F.lit(model_name).alias("model_name"),
            "sample_id",
            TARGET,
            "fitted_probability",
        ]
        rescored_df = (
            loaded_models[model_name]
            .score(baseline_df, *passthrough_cols)
            .drop("prediction", "prob_no_recession")
        )
        return rescored_df.withColumnRenamed("prob_recession", "loaded_probability")

    return reduce(DataFrame.unionByName, map(score_fitted_and_loaded, fitted_models))


def save_and_compare(
    dataset: TrainingSet, models: dict[str, Forecaster], folder: str
) -> DataFrame:
    """Save the fitted models, write their test metrics and a report, and return the metrics."""
    spark = dataset.rows.sparkSession

    def evaluate_and_store_metrics() -> DataFrame:
        scored_df = score_all(models, dataset.test)
        row_count = len(models) * dataset.split.test_rows
        column_renames = {"records": "test_rows", "positives": "test_positives"}
        test_metrics = evaluate(scored_df, row_count).withColumnsRenamed(column_renames)
        train_rows = F.lit(dataset.split.train_rows).cast("bigint").alias("train_rows")
        metrics = test_metrics.select(
            "model_name", train_rows, *test_metrics.columns[1:]
        )
        return store_parquet(metrics, join_path(folder, "metrics"))

    metrics, _ = run_concurrently(
        spark, evaluate_and_store_metrics, lambda: save_models(spark, folder, models)
    )
    write_report(spark, folder, [*dataset.describe(), *describe_metrics(metrics)])
    return metrics


def _fit_and_export(
    dataset: TrainingSet, model_name: str, classifier: Estimator, folder: str
) -> DataFrame:
    spark = dataset.rows.sparkSession
    (model,) = dataset.fit(classifier)
    exported_df, _ = run_concurrently(
        spark,
        lambda: write_export(
            dataset.forecasts(model), dataset.ids, join_path(folder, FORECASTS)
        ),
        lambda: save_models(spark, folder, {model_name: model}),
    )
    write_report(spark, folder, dataset.describe())
    return exported_df
