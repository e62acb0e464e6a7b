"""Random forest depth tuning and feature importance."""

from pyspark.sql import DataFrame, SparkSession

from warnpanel.models.pipelines import Forecaster, forest
from warnpanel.models.shallower import score_at_depths
from warnpanel.operators.ranking import roc_areas
from warnpanel.plans.training.dataset import TrainingSet, save_models, score_all
from warnpanel.schema import FOREST, TARGET
from warnpanel.session import run_concurrently, create_local_dataframe
from warnpanel.sources.storage import materialize, output_folder

DEPTHS = (4, 6, 8)


def tune_forest_depth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the forest's depth on the last 20% of the training rows, then test the best depth.

    Selects the depth with the highest validation ROC AUC, preferring the shallowest on a tie. Only
    that depth is refitted on all training rows, saved and evaluated on the test set, so
    ``test_auc`` is free of selection bias.

    The candidates share a single fit: the shallower forests are truncations of the deepest.
    """
    folder = output_folder(spark, output_dir, "tune_forest_depth")
    dataset = TrainingSet.read(spark, data_dir)
    tuning_set = dataset.train
    validation_auc = _validation_auc_by_depth(tuning_set)
    best_depth = max(DEPTHS, key=lambda depth: validation_auc[depth] or 0.0)
    (model,) = dataset.fit(forest(best_depth))
    test_auc, _ = run_concurrently(
        spark,
        lambda: _test_auc_by_depth(dataset, {best_depth: model}),
        lambda: save_models(spark, folder, {FOREST: model}),
    )
    split_sizes = (tuning_set.split.train_rows, tuning_set.split.test_rows)
    return create_local_dataframe(
        spark,
        [
            (
                depth,
                *split_sizes,
                validation_auc[depth],
                depth == best_depth,
                test_auc.get(depth),
            )
            for depth in DEPTHS
        ],
        "max_depth INT, fit_rows BIGINT, validation_rows BIGINT, validation_auc DOUBLE,"
        " chosen BOOLEAN, test_auc DOUBLE",
    )


def forest_indicator_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indicators by random forest feature importance (share of Gini impurity decrease).

    Ties preserve column order. Indicators that no tree splits on have an importance of 0.
    """
    dataset = TrainingSet.read(spark, data_dir)
    (model,) = dataset.fit(forest())
    importances = model.classifier.featureImportances.toArray().tolist()
    ranking = sorted(zip(dataset.names, importances), key=lambda entry: -entry[1])
    return create_local_dataframe(
        spark,
        [(*entry, rank) for rank, entry in enumerate(ranking, start=1)],
        "indicator_name STRING, importance DOUBLE, place INT",
    )


def _validation_auc_by_depth(tuning_set: TrainingSet) -> dict[int, float | None]:
    """Fit on the tuning set's training split and return ROC AUC per depth on its test split."""
    (deepest_model,) = tuning_set.fit(forest(max(DEPTHS)))
    scored_df = materialize(
        score_at_depths(deepest_model, tuning_set.test, DEPTHS, TARGET)
    )
    row_count = len(DEPTHS) * tuning_set.split.test_rows
    auc_df = roc_areas(scored_df, ["max_depth"], "prob_recession", TARGET, row_count)
    return dict(auc_df.select("max_depth", "auc").collect())


def _test_auc_by_depth(
    dataset: TrainingSet, models: dict[int, Forecaster]
) -> dict[int, float | None]:
    """Return the test ROC AUC for each depth."""
    scored_df = score_all(models, dataset.test)
    row_count = len(models) * dataset.split.test_rows
    auc_df = roc_areas(scored_df, ["model_name"], "prob_recession", TARGET, row_count)
    return dict(auc_df.select("model_name", "auc").collect())
