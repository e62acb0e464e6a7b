"""Resumable end-to-end pipeline that runs all stages in one command."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from warnpanel.models.pipelines import Forecaster
from warnpanel.plans.preparation.training_set import TRAINING_SET, prepare_training_set
from warnpanel.plans.reporting.exports import dashboard_from_folder
from warnpanel.plans.training.dataset import TrainingSet, model_path
from warnpanel.plans.training.fitting import save_and_compare
from warnpanel.schema import FOREST, TARGET
from warnpanel.sources.csv_files import read_csv
from warnpanel.sources.exports import write_export
from warnpanel.sources.storage import (
    join_path,
    exists,
    get_path_stats,
    log,
    output_folder,
    read_text,
    write_text,
)
from warnpanel.sources.tables import table_path

_EXPORT_SCHEMA = f"""
    row_id BIGINT, flag_id BIGINT, area_id BIGINT, date DATE, recession INT, {TARGET} INT,
    prediction DOUBLE, prob_no_recession DOUBLE, prob_recession DOUBLE"""
_PROGRESS_FILE = "_progress.txt"


def raw_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run preparation, training, export and dashboard on the raw tables; return the export.

    Each stage writes to a directory named after it and reads the previous stage's saved output.
    Both models are fitted, compared and saved, but the random forest's test forecasts are exported
    regardless of which scores better. When rerun with the same ``output_dir``, the job resumes at
    the first incomplete stage, or starts over if the input files have changed.
    """
    base_dir = output_folder(spark, output_dir, "raw_to_dashboard")
    run = _PipelineRun(spark, data_dir, base_dir)
    stages = {
        "preparation": run.prepare,
        "training": run.train,
        "export": run.export,
        "dashboard": run.build_dashboard,
    }
    _run_pending_stages(
        spark,
        join_path(base_dir, _PROGRESS_FILE),
        _fingerprint(spark, data_dir),
        stages,
    )
    return read_csv(
        spark, join_path(base_dir, "export"), StructType.fromDDL(_EXPORT_SCHEMA)
    )


@dataclass
class _PipelineRun:
    """Stages of one pipeline run. In-memory state is only a cache to avoid rereading outputs."""

    spark: SparkSession
    data_dir: str
    folder: str
    forest: Forecaster | None = None

    def path(self, *names: str) -> str:
        return join_path(self.folder, *names)

    @cached_property
    def training_set(self) -> TrainingSet:
        return TrainingSet.read_prepared(
            self.spark, self.path("preparation", TRAINING_SET)
        )

    def prepare(self) -> None:
        prepare_training_set(
            self.spark, self.data_dir, self.path("preparation"), finite_means=True
        )

    def train(self) -> None:
        models = self.training_set.fit_both()
        save_and_compare(self.training_set, models, self.path("training"))
        self.forest = models[FOREST]

    def export(self) -> None:
        forest_path = model_path(self.path("training"), FOREST)
        forest = self.forest or Forecaster.load(self.spark, forest_path)
        dataset = self.training_set
        write_export(dataset.forecasts(forest), dataset.ids, self.path("export"))

    def build_dashboard(self) -> None:
        dashboard_from_folder(self.spark, self.path("export"), self.path("dashboard"))


def _run_pending_stages(
    spark: SparkSession,
    progress_file: str,
    fingerprint: str,
    stages: dict[str, Callable[[], None]],
) -> None:
    """Run the stages in order, skipping those already completed for this input fingerprint.

    The progress file lists the fingerprint followed by the completed stages. It is truncated to
    the preceding stages before a stage starts and extended only after the stage succeeds, so
    partial output from an interrupted stage is never treated as complete.
    """
    saved_progress = (
        read_text(spark, progress_file).split() if exists(spark, progress_file) else []
    )
    progress = [fingerprint]
    for name, run_stage in stages.items():
        if saved_progress[: len(progress) + 1] == [*progress, name]:
            log.info("Stage %s is already finished.", name)
        else:
            write_text(spark, progress_file, "\n".join(progress))
            run_stage()
            write_text(spark, progress_file, "\n".join([*progress, name]))
        progress.append(name)


def _fingerprint(spark: SparkSession, data_dir: str) -> str:
    paths = [
        table_path(data_dir, name) for name in ("indicator_rows", "recession_flags")
    ]
    serialized_stats = repr([(path, *get_path_stats(spark, path)) for path in paths])
    return hashlib.sha256(serialized_stats.encode()).hexdigest()
