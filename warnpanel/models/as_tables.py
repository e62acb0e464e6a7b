"""Export fitted pipelines as the term and node tables `warnpanel.models.stored` uses for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.models.pipelines import Forecaster
from warnpanel.schema import TABLE_COLUMNS
from warnpanel.session import create_local_dataframe
from warnpanel.sources.storage import join_path, scratch_folder


def logistic_terms(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Return one row per indicator, plus one for the intercept, whose feature value is always 1."""
    scaling = model.scaling
    classifier = model.classifier
    terms = zip(
        scaling.names,
        scaling.fill_values,
        scaling.std_devs,
        classifier.coefficients.toArray(),
    )
    intercept = ("intercept", 1.0, 1.0, classifier.intercept)
    return create_local_dataframe(
        spark, [*terms, intercept], TABLE_COLUMNS["logistic_terms"]
    )


def read_saved_nodes(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Return one row per forest node, with its ``treeID`` and MLlib's ``nodeData`` fields.

    PySpark only exposes a forest's nodes through the saved model. The node count is bounded by the
    number and depth of the trees, regardless of the training data.
    """
    model_path = join_path(scratch_folder(spark, "forest"), "model")
    model.classifier.save(model_path)
    return spark.read.parquet(join_path(model_path, "data")).select(
        "treeID", "nodeData.*"
    )


def forest_nodes(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Return one row per node, with split thresholds in the indicator's original units."""
    nodes_df = read_saved_nodes(spark, model)
    negatives, positives = (
        F.zeroifnull(F.get("impurityStats", label)) for label in (0, 1)
    )
    node_stats_df = nodes_df.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        F.get("split.leftCategoriesOrThreshold", 0),
        positives / (negatives + positives),
    )

    # MLlib numbers a parent before its children, and sets a leaf's child ids to -1.
    heap_indices, rows = {}, []
    for tree, node, left, right, feature_index, threshold, probability in sorted(
        node_stats_df.collect()
    ):
        heap_index = heap_indices.get((tree, node), 1)
        split = (None, None)
        if left >= 0:
            heap_indices |= {
                (tree, left): 2 * heap_index,
                (tree, right): 2 * heap_index + 1,
            }
            split = (
                model.scaling.names[feature_index],
                model.scaling.unscaled(feature_index, threshold),
            )
        rows.append((tree, heap_index, *split, probability))
    return create_local_dataframe(spark, rows, TABLE_COLUMNS["forest_nodes"])
