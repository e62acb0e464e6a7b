"""Retrain as labelled months arrive, and promote a new model only if it outperforms the incumbent."""

import datetime
import statistics

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.classification import squared_error
from warnpanel.functions.months import month_index
from warnpanel.models.pipelines import (
    Forecaster,
    fit_forecasters,
    forest,
    make_logistic_regression,
)
from warnpanel.operators.joins import shuffled
from warnpanel.operators.ranking import roc_areas
from warnpanel.plans.training.dataset import model_path, save_models, score_all
from warnpanel.schema import FOREST, HORIZON, LOGISTIC, TARGET
from warnpanel.session import create_local_dataframe
from warnpanel.sources.keyed_table import KeyedTable
from warnpanel.sources.storage import join_path, output_folder
from warnpanel.streaming.runner import process_available, stream_wide_table

TEST_MONTHS = 12
# A month counts as full once it has at least this fraction of the median monthly row count.
FULL_MONTH_SHARE = 0.25

_INCUMBENT = "incumbent"
_TRIAL_SCHEMA = """
    trial_no BIGINT, role STRING, model_name STRING, trained_in_trial BIGINT, train_rows BIGINT,
    test_from DATE, test_to DATE, test_rows BIGINT, test_positives BIGINT, auc DOUBLE,
    brier DOUBLE, promoted BOOLEAN, refused STRING"""


def stream_retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain both models when a new month is labelled, and promote one if it beats the incumbent.

    All available training rows are appended to ``history/`` first, so a backlog triggers only one
    trial. The test period is the latest twelve-month window that ends in a full month and in which
    at least half the months are full, so a few rows with outlying dates cannot shift it. The two
    candidates are trained on rows whose labels were known before that period. The incumbent, which
    was trained on older rows, is evaluated on the same test set. Selection uses the lowest Brier
    score, as it is defined even without a recession in the test set; a tie keeps the incumbent.

    Returns ``trials/``: one row per trial and model, or for a skipped trial a single row with the
    reason in ``refused``. Use `load_promoted_model` to load the currently promoted model.
    """
    folder = output_folder(spark, output_dir, "stream_retrain_and_promote")
    stream_df, feature_cols = stream_wide_table(
        spark, data_dir, "training_rows", "DOUBLE"
    )
    history_table = KeyedTable(
        spark, join_path(folder, "history"), stream_df.schema.toDDL(), keys=[]
    )
    process_available(stream_df, folder, history_table.upsert)

    trials_table = _trials_table(spark, folder)
    last_trial = _get_latest_trial(trials_table.read())
    plan = _plan_trial(history_table.read())
    if plan and _is_trial_due(
        plan,
        last_trial,
        _get_latest_trial(trials_table.read().filter("refused IS NULL")),
    ):
        plan["trial_no"] = last_trial.trial_no + 1 if last_trial else 0
        # The selected model is saved in its trial folder first. Committing the trial promotes it
        # atomically, so a failure at any point leaves either the old or the new model active.
        results = (
            [plan]
            if plan["refused"]
            else _run_trial(history_table.read(), feature_cols, folder, plan)
        )
        trials_table.upsert(
            create_local_dataframe(spark, results, _TRIAL_SCHEMA), plan["trial_no"]
        )
    return trials_table.read()


def load_promoted_model(spark: SparkSession, output_dir: str) -> Forecaster | None:
    """Load the model last promoted by `stream_retrain_and_promote` in ``output_dir``, if any."""
    promotion = _get_latest_promotion(spark, output_dir)
    return promotion and _load(spark, output_dir, promotion)


def _plan_trial(history_df: DataFrame) -> dict | None:
    """Determine the test period, the training row count and any reason to skip the trial."""
    monthly_counts = (
        history_df.groupBy(month_index("obs_date"))
        .agg(F.count("*"), F.sum(TARGET))
        .collect()
    )
    if not monthly_counts:
        return None
    min_rows = FULL_MONTH_SHARE * statistics.median(
        num_rows for _, num_rows, _ in monthly_counts
    )
    full_months = {
        month for month, num_rows, _ in monthly_counts if num_rows >= min_rows
    }
    periods = (
        range(month + 1 - TEST_MONTHS, month + 1)
        for month in sorted(full_months, reverse=True)
    )
    test_period = next(
        (
            period
            for period in periods
            if 2 * len(full_months & set(period)) >= TEST_MONTHS
        ),
        None,
    )
    if test_period is None:
        return {
            "test_to": None,
            "promoted": False,
            "refused": "too few full months to test on",
        }

    train_counts = [
        counts for month, *counts in monthly_counts if month < test_period[0] - HORIZON
    ]
    num_rows, num_positives = map(sum, zip((0, 0), *train_counts))
    return {
        "test_from": _first_day_of_month(test_period[0]),
        "test_to": _first_day_of_month(test_period[-1]),
        "train_rows": num_rows,
        "promoted": False,
        "refused": (
            None if 0 < num_positives < num_rows else "the training rows lack a class"
        ),
    }


def _is_trial_due(
    plan: dict, last_trial: Row | None, last_completed: Row | None
) -> bool:
    """Check that the plan tests a later month than any completed trial and is not a repeated skip."""
    if last_completed and (
        plan["test_to"] is None or plan["test_to"] <= last_completed.test_to
    ):
        return False
    return not (last_trial and plan.items() <= last_trial.asDict().items())


def _run_trial(
    history_df: DataFrame, feature_cols: list[str], folder: str, plan: dict
) -> list[dict]:
    """Fit the candidates, evaluate all models, save any promoted one and return a row per model."""
    spark = history_df.sparkSession
    obs_date = F.col("obs_date")
    test_from = F.lit(plan["test_from"])
    train_df = history_df.filter(obs_date < F.add_months(test_from, -HORIZON))
    test_df = history_df.filter(
        obs_date.between(test_from, F.last_day(F.lit(plan["test_to"])))
    )
    classifiers = {FOREST: forest(), LOGISTIC: make_logistic_regression()}
    fitted_models = fit_forecasters(
        train_df, feature_cols, classifiers.values(), ["sample_id"], plan["train_rows"]
    )

    models, records = {}, {}
    if promotion := _get_latest_promotion(spark, folder):
        incumbent_metadata = {
            key: promotion[key]
            for key in ("model_name", "trained_in_trial", "train_rows")
        }
        models[_INCUMBENT] = _load(spark, folder, promotion)
        records[_INCUMBENT] = incumbent_metadata | {"role": _INCUMBENT}
    candidate_metadata = {"role": "candidate", "trained_in_trial": plan["trial_no"]}
    for name, model in zip(classifiers, fitted_models):
        models[name], records[name] = model, candidate_metadata | {"model_name": name}

    metrics = _evaluate_models(models, test_df)
    best_key = min(models, key=lambda model_key: metrics[model_key]["brier"])
    if best_key != _INCUMBENT:
        save_models(
            spark, _trial_folder(folder, plan["trial_no"]), {best_key: models[best_key]}
        )
        records[best_key]["promoted"] = True
    return [plan | record | metrics[model_key] for model_key, record in records.items()]


def _evaluate_models(
    models: dict[str, Forecaster], test_df: DataFrame
) -> dict[str, dict]:
    scored_df = score_all(models, test_df)
    brier_df = scored_df.groupBy("model_name").agg(
        F.count("*").alias("test_rows"), F.avg(squared_error()).alias("brier")
    )
    auc_df = roc_areas(scored_df, ["model_name"], "prob_recession", TARGET)
    metrics = F.struct(
        "test_rows", F.col("positives").alias("test_positives"), "auc", "brier"
    )
    metrics_df = brier_df.join(shuffled(auc_df), "model_name").select(
        "model_name", metrics
    )
    return {model_key: result.asDict() for model_key, result in metrics_df.collect()}


def _first_day_of_month(month: int) -> datetime.date:
    return datetime.date(month // 12, month % 12 + 1, 1)


def _trials_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, join_path(folder, "trials"), _TRIAL_SCHEMA, keys=[])


def _get_latest_trial(trials_df: DataFrame) -> Row | None:
    return trials_df.orderBy(F.desc("trial_no")).first()


def _get_latest_promotion(spark: SparkSession, folder: str) -> Row | None:
    return _get_latest_trial(_trials_table(spark, folder).read().filter("promoted"))


def _load(spark: SparkSession, folder: str, promotion: Row) -> Forecaster:
    path = model_path(
        _trial_folder(folder, promotion.trained_in_trial), promotion.model_name
    )
    return Forecaster.load(spark, path)


def _trial_folder(folder: str, trial_no: int) -> str:
    return join_path(folder, "promoted", f"trial-{trial_no}")
