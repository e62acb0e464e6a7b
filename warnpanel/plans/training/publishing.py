"""Publish newly fitted models as tables for downstream scoring jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.models.as_tables import forest_nodes, logistic_terms
from warnpanel.models.pipelines import (
    FeatureScaling,
    Forecaster,
    forest,
    make_logistic_regression,
)
from warnpanel.plans.training.dataset import TrainingSet
from warnpanel.schema import FOREST, LOGISTIC, TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import output_folder
from warnpanel.sources.tables import read_table, replace_tables


def publish_model_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both models and publish them as the ``logistic_terms`` and ``forest_nodes`` tables.

    The tables are written to ``output_dir``; previous versions are archived in ``table_versions/``.
    If ``output_dir`` is a data folder, its scoring and alert jobs use the new models from then on.
    Returns each indicator's logistic ``weight`` per standard deviation and the number of forest
    splits that use it.
    """
    dataset = TrainingSet.read(spark, data_dir)
    if dataset.train.rows.select(TARGET).distinct().count() < 2:
        raise ValueError(
            "Models are only published if their training rows hold both classes."
        )
    models = fit_for_publishing(dataset)
    folder = output_folder(spark, output_dir, "publish_model_tables")
    tables = {
        "logistic_terms": logistic_terms(spark, models[LOGISTIC]),
        "forest_nodes": forest_nodes(spark, models[FOREST]),
    }
    replace_tables(spark, folder, tables)

    terms, nodes = (read_table(spark, folder, name) for name in tables)
    split_counts = nodes.groupBy("indicator_name").agg(
        F.count("*").alias("forest_splits")
    )
    weights = terms.filter("term <> 'intercept'").selectExpr(
        "term AS indicator_name", "weight"
    )
    return weights.join(F.broadcast(split_counts), "indicator_name", "left").fillna(
        0, "forest_splits"
    )


def fit_for_publishing(dataset: TrainingSet) -> dict[str, Forecaster]:
    """Fit both models with the same missing-value handling used when scoring from their tables.

    Logistic terms store an imputation value. Forest nodes do not, and route missing values to the
    right child, so the forest is trained the same way.
    """
    (forest_model,), (logistic_model,) = run_concurrently(
        dataset.rows.sparkSession,
        lambda: dataset.fit(
            forest(), scaling=FeatureScaling.with_gaps_last(dataset.names)
        ),
        lambda: dataset.fit(make_logistic_regression()),
    )
    return {FOREST: forest_model, LOGISTIC: logistic_model}
