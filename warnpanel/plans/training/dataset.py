"""The training dataset and the fitting, scoring and evaluation helpers shared by model jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import (
    CONFUSION_CELLS,
    confusion_cells,
    weighted_metrics,
)
from warnpanel.models.pipelines import (
    MODEL_FOLDERS,
    FeatureScaling,
    Forecaster,
    fit_forecasters,
    forest,
    make_logistic_regression,
)
from warnpanel.operators.joins import shuffled
from warnpanel.operators.panel import pack
from warnpanel.operators.ranking import roc_areas
from warnpanel.operators.split import TimeSplit, split_by_time
from warnpanel.schema import FOREST, LABELS, LOGISTIC, PREPARED_IDS, TARGET
from warnpanel.session import run_concurrently
from warnpanel.sources.storage import join_path, materialize
from warnpanel.sources.tables import read_wide_table

METRICS = ("auc", "accuracy", "precision", "recall", "f1")


@dataclass(frozen=True)
class TrainingSet:
    """A dataset with ``date``, both labels, indicator columns ``names`` and unique key ``ids``."""

    rows: DataFrame
    names: Sequence[str]
    ids: Sequence[str]

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, spread: bool = False
    ) -> "TrainingSet":
        """Read the ``training_rows`` table."""
        df, indicator_names = read_wide_table(
            spark, data_dir, "training_rows", spread=spread
        )
        return cls(
            df.withColumnRenamed("obs_date", "date"), indicator_names, ["sample_id"]
        )

    @classmethod
    def read_prepared(cls, spark: SparkSession, path: str) -> "TrainingSet":
        """Read a Parquet dataset with ``date``, both labels, features and optional ID columns.

        Rows without a date or target are dropped. If ``row_id`` or ``flag_id`` is absent, the file
        path hash and row index serve as a surrogate key.
        """
        df = spark.read.parquet(str(path))
        indicator_names = [
            column for column in df.columns if column not in PREPARED_IDS + LABELS
        ]
        id_cols = ["row_id", "flag_id"]
        if not set(id_cols) <= set(df.columns):
            surrogate_key = F.xxhash64("_metadata.file_path"), F.col(
                "_metadata.row_index"
            )
            id_cols = ["_file", "_row"]
            df = df.withColumns(dict(zip(id_cols, surrogate_key)))
        dtypes = {"date": "date"} | dict.fromkeys(LABELS, "int")
        typed_df = df.withColumns(
            {name: F.col(name).cast(dtypes[name]) for name in dtypes}
        )
        return cls(typed_df.dropna(subset=["date", TARGET]), indicator_names, id_cols)

    @cached_property
    def split(self) -> TimeSplit:
        """The 80/20 train/test split, ordered by date and ID."""
        return split_by_time(self.rows, ["date", *self.ids])

    @property
    def train(self) -> "TrainingSet":
        """The training rows, as a `TrainingSet` that can be split again."""
        return replace(self, rows=self.rows.filter(self.split.is_train))

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter(~self.split.is_train)

    @property
    def packed(self) -> DataFrame:
        """The rows with their indicators packed into a single array column."""
        return pack(self.rows, self.names)

    def fit(
        self, *classifiers: Estimator, scaling: FeatureScaling | None = None
    ) -> list[Forecaster]:
        """Fit the classifiers on the training rows only, without ``recession`` as a feature."""
        return fit_forecasters(
            self.train.rows,
            self.names,
            classifiers,
            self.ids,
            self.split.train_rows,
            scaling,
        )

    def fit_both(self) -> dict[str, Forecaster]:
        """Fit the forest and logistic regression on the same split and scaling, keyed by name."""
        return dict(
            zip((FOREST, LOGISTIC), self.fit(forest(), make_logistic_regression()))
        )

    def forecasts(self, model: Forecaster) -> DataFrame:
        """Score the test rows with ``model`` and return the forecasts in the export schema."""
        area_cols = {"area_id"}.intersection(self.rows.columns)
        return model.score(self.test, *self.ids, *area_cols, "date", *LABELS)

    def describe(self) -> list[str]:
        """Return report lines with the feature and row counts."""
        return [
            f"features: {len(self.names)}",
            f"training rows: {self.split.train_rows}",
            f"test rows: {self.split.test_rows}",
        ]


def model_path(folder: str, model_name: str) -> str:
    """Return the path of a model within a job's output folder."""
    return join_path(folder, "models", MODEL_FOLDERS[model_name])


def save_models(
    spark: SparkSession, folder: str, models: Mapping[str, Forecaster]
) -> None:
    """Save each model, overwriting any existing version."""
    save_tasks = (
        partial(model.save, spark, model_path(folder, name))
        for name, model in models.items()
    )
    run_concurrently(spark, *save_tasks)


def load_models(spark: SparkSession, folder: str) -> dict[str, Forecaster]:
    """Load both saved models, keyed by name."""
    load_tasks = (
        partial(Forecaster.load, spark, model_path(folder, name))
        for name in MODEL_FOLDERS
    )
    return dict(zip(MODEL_FOLDERS, run_concurrently(spark, *load_tasks)))


def score_all(models: Mapping[str, Forecaster], df: DataFrame) -> DataFrame:
    """Score ``df`` with each model; materialize ``model_name``, target and forecast for reuse."""
    scored_dfs = (
        model.score(df, F.lit(name).alias("model_name"), TARGET)
        for name, model in models.items()
    )
    return materialize(reduce(DataFrame.unionByName, scored_dfs))


def evaluate(forecasts_df: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Compute confusion counts and `METRICS` per ``model_name`` from graded forecasts.

    ``estimated_rows`` is the approximate number of forecasts.
    """
    counts_df = forecasts_df.groupBy("model_name").agg(
        F.count("*").alias("records"), *confusion_cells()
    )
    auc_df = roc_areas(
        forecasts_df, ["model_name"], "prob_recession", TARGET, estimated_rows
    )
    return counts_df.join(shuffled(auc_df), "model_name").select(
        "model_name",
        "records",
        "positives",
        *CONFUSION_CELLS,
        "auc",
        *weighted_metrics(),
    )


def describe_metrics(metrics_df: DataFrame) -> list[str]:
    """Format each model's metrics (to four decimals) and confusion counts as report lines.

    Collecting to the driver is safe because there are only a few models.
    """
    lines = []
    for row in sorted(metrics_df.collect()):
        lines.append(f"{row.model_name}:")
        for name in METRICS:
            formatted_value = "undefined" if row[name] is None else f"{row[name]:.4f}"
            lines.append(f"  {name}: {formatted_value}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items():
            lines.append(f"  actual {actual}, predicted {predicted}: {row[cell]}")
    return lines
