"""The two MLlib models of the training job: a random forest and a logistic regression.

A fitted model is a plain ``PipelineModel`` that fills gaps, scales, assembles and classifies. So
any Spark application can load it and score rows that have had no preparation.
"""

import json
import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import forecast_columns
from warnpanel.functions.columns import double_sql, quoted
from warnpanel.functions.numbers import finite, sample_stddev
from warnpanel.operators.panel import melt_columns
from warnpanel.schema import FOREST, LOGISTIC, TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import join_path, materialize, read_text, write_text

MODEL_FOLDERS = {FOREST: "random_forest", LOGISTIC: "logistic_regression"}

_FEATURES_FILE = "features.json"
# With fewer rows, a task's startup overhead exceeds its work in one pass.
_MIN_FOREST_TASK_ROWS = 1_000
_MIN_LOGISTIC_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 500_000
# Target ratio of rows per task to task count, so that both grow with the data.
_TASK_ROWS_PER_TASK = 400
# Missing-value sentinel above all real values. It stays finite if MLlib doubles it.
_UPPER_SENTINEL = 1e307


def forest(max_depth: int = 6) -> RandomForestClassifier:
    """Create a forest of 100 bootstrapped Gini trees with sqrt feature sampling at each split."""
    return RandomForestClassifier(
        labelCol=TARGET,
        numTrees=100,
        maxDepth=max_depth,
        maxBins=32,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=42,
        cacheNodeIds=True,
    )


def make_logistic_regression() -> LogisticRegression:
    """Create an unpenalised logistic regression with an intercept."""
    return LogisticRegression(labelCol=TARGET, maxIter=50, family="binomial")


@dataclass(frozen=True)
class FeatureScaling:
    """A model's preprocessing parameters: feature order, fill values and standard deviations."""

    names: list[str]
    fill_values: list[float]
    std_devs: list[float]

    @classmethod
    def learn(cls, df: DataFrame, feature_names: Sequence[str]) -> "FeatureScaling":
        """Compute means of finite values (0 if none) and post-imputation standard deviations.

        One pass is enough, as a mean-imputed value adds to the count but not to the sum of squares.
        """
        value = finite(F.col("value"))
        variance_ratio = F.try_divide(F.count(value) - 1, F.count("*") - 1)
        stats_df = (
            melt_columns(df, feature_names)
            .groupBy("position")
            .agg(
                F.zeroifnull(finite(F.avg(value))),
                F.zeroifnull(finite(sample_stddev(value) * F.sqrt(variance_ratio))),
            )
        )
        stats_by_index = {index: stats for index, *stats in stats_df.collect()}
        means, std_devs = zip(
            *(stats_by_index.get(i, (0.0, 0.0)) for i in range(len(feature_names)))
        )
        return cls(list(feature_names), list(means), list(std_devs))

    @classmethod
    def with_gaps_last(cls, feature_names: Sequence[str]) -> "FeatureScaling":
        """Skip scaling and impute a high sentinel, so that every split sends missing values right."""
        return cls(
            list(feature_names),
            [_UPPER_SENTINEL] * len(feature_names),
            [1.0] * len(feature_names),
        )

    def stages(self) -> list[Transformer]:
        """Build stages that impute, scale to unit variance without centring, and assemble.

        Constant features become 0.
        """
        features = {
            f"_feature_{index}": _scaled_sql(quoted(name), fill_value, std_dev)
            for index, (name, fill_value, std_dev) in enumerate(zip(*astuple(self)))
        }
        columns = ", ".join(f"{sql} AS {alias}" for alias, sql in features.items())
        return [
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            VectorAssembler(inputCols=list(features), outputCol="features"),
        ]

    def unscaled(self, feature_index: int, threshold: float) -> float:
        """Return the largest raw indicator value whose scaled value is at most ``threshold``."""
        factor = 1 / self.std_devs[feature_index]
        value = threshold / factor
        # Rounding can put the quotient off by one ULP, and data often lies exactly on a threshold.
        candidates = (
            math.nextafter(value, -math.inf),
            value,
            math.nextafter(value, math.inf),
        )
        return max(
            candidate for candidate in candidates if candidate * factor <= threshold
        )


@dataclass(frozen=True)
class Forecaster:
    """A fitted pipeline with human-readable metadata about its input features."""

    pipeline: PipelineModel
    scaling: FeatureScaling

    @property
    def classifier(self) -> Transformer:
        """The fitted forest or logistic regression."""
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame, *keep_cols: str | Column) -> DataFrame:
        """Return ``keep_cols`` with ``prediction``, ``prob_no_recession`` and ``prob_recession``."""
        # A forest trained without any recession rows outputs a single class.
        probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
        return self.pipeline.transform(df).select(
            *keep_cols, *forecast_columns(probability)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model in MLlib's format, overwriting any existing one."""
        self.pipeline.write().overwrite().save(path)
        write_text(
            spark,
            join_path(path, _FEATURES_FILE),
            json.dumps(asdict(self.scaling), indent=1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a saved model. Feature metadata is written last, so a partial save fails to load."""
        scaling = FeatureScaling(
            **json.loads(read_text(spark, join_path(path, _FEATURES_FILE)))
        )
        return cls(PipelineModel.load(path), scaling)


def fit_forecasters(
    train_df: DataFrame,
    feature_names: Sequence[str],
    classifiers: Collection[Estimator],
    id_cols: Sequence[str],
    num_rows: int,
    scaling: FeatureScaling | None = None,
) -> list[Forecaster]:
    """Fit several classifiers concurrently on one materialized copy of the scaled training data.

    A forest's bootstrap samples depend on partitioning and row order. Partitioning and sorting by
    ``id_cols``, with a partition count derived from ``num_rows``, makes the model deterministic
    across file layouts, cluster configurations and task retries.
    """
    if not num_rows:
        raise ValueError("There are no training rows to fit a model on.")
    spark = train_df.sparkSession
    scaling = scaling or FeatureScaling.learn(train_df, feature_names)
    stages = scaling.stages()
    weight_cols = {clf.getWeightCol() for clf in classifiers if clf.isSet("weightCol")}
    num_partitions = _task_count(num_rows, _MIN_FOREST_TASK_ROWS)
    sorted_df = train_df.repartition(num_partitions, *id_cols).sortWithinPartitions(
        *id_cols
    )
    assembled_df = PipelineModel(stages).transform(sorted_df)
    features_df = materialize(assembled_df.select("features", TARGET, *weight_cols))

    def fit(classifier: Estimator) -> Forecaster:
        df = features_df
        if isinstance(classifier, LogisticRegression):
            df = features_df.coalesce(_task_count(num_rows, _MIN_LOGISTIC_TASK_ROWS))
        return Forecaster(PipelineModel([*stages, classifier.fit(df)]), scaling)

    return run_concurrently(
        spark, *(partial(fit, classifier) for classifier in classifiers)
    )


def _scaled_sql(column: str, fill_value: float, std_dev: float) -> str:
    if not std_dev:
        return double_sql(0.0)
    imputed = f"if(abs({column}) < {double_sql(math.inf)}, {column}, {double_sql(fill_value)})"
    return f"{imputed} * {double_sql(1 / std_dev)}"


def _task_count(num_rows: int, min_task_rows: int) -> int:
    """Return the task count: 7 for 20,000 rows, 500 for 100 million, more if tasks get too large."""
    balanced = min(
        round(math.sqrt(num_rows / _TASK_ROWS_PER_TASK)),
        math.ceil(num_rows / min_task_rows),
    )
    return max(balanced, math.ceil(num_rows / _MAX_TASK_ROWS))
