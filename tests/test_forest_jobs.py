"""Test the random forest jobs against a reference implementation and check their invariants."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from tests.awkward_data import INDICATORS, generate_edge_case_rows
from tests.brute_force import (
    Forest,
    impute_features,
    read_training_rows,
    roc_auc,
    split,
)
from tests.stops import stopped_at
from tests.tables import month
from warnpanel import jobs
from warnpanel.models.pipelines import forest
from warnpanel.models.shallower import score_at_depths
from warnpanel.operators.panel import unpack_indicators
from warnpanel.plans.inputs import read_panel
from warnpanel.plans.training.dataset import TrainingSet, model_path
from warnpanel.plans.training.publishing import fit_for_publishing
from warnpanel.schema import FOREST, LOGISTIC, TARGET
from warnpanel.sources import tables as table_files


def test_holdout_scores_and_importances_match_reference_forest(
    spark, data_root, output
):
    data_dir = str(data_root / "sf0.1")
    train, test = split(read_training_rows(data_dir))
    train_features, test_features = impute_features(train, test)
    reference_model = Forest(train_features, train[TARGET])
    expected = reference_model.probabilities(test_features)

    forecasts = jobs.train_and_export_forecasts(spark, data_dir, output).toPandas()
    assert len(forecasts) == len(test)
    assert (
        forecasts.prob_no_recession + forecasts.prob_recession
    ).values == pytest.approx(1)
    assert (forecasts.prediction == (forecasts.prob_recession > 0.5)).all()
    actual = forecasts.set_index("sample_id").prob_recession[test.sample_id].values
    assert np.abs(actual - expected).mean() < 0.04
    assert abs(roc_auc(test[TARGET], actual) - roc_auc(test[TARGET], expected)) < 0.02
    importances = (
        PipelineModel.load(model_path(output, FOREST)).stages[-1].featureImportances
    )
    assert np.abs(importances.toArray() - reference_model.importances).sum() < 0.5


def test_forecasts_ignore_row_order_recession_flag_and_other_test_rows(
    spark, awkward_dir, tables
):
    rows = sorted(
        generate_edge_case_rows()["training_rows"],
        key=lambda r: (r["obs_date"], r["sample_id"]),
    )
    outlier_row = rows[-1] | {"output": 1e6, TARGET: 1 - rows[-1][TARGET]}
    modified_rows = [
        row | {"recession": row[TARGET]} for row in [*rows[:-1], outlier_row]
    ]
    tables.add("training_rows", modified_rows[::-1], INDICATORS)
    baseline_scores, modified_scores = (
        dict(
            jobs.train_and_export_forecasts(spark, path)[
                "sample_id", "prob_recession"
            ].collect()
        )
        for path in (awkward_dir, tables.dir)
    )
    del (
        baseline_scores[outlier_row["sample_id"]],
        modified_scores[outlier_row["sample_id"]],
    )
    assert baseline_scores == pytest.approx(modified_scores)


def test_comparison_metrics_match_mllib_evaluators_on_saved_models(
    spark, awkward_dir, output
):
    result = jobs.train_and_compare_models(spark, awkward_dir, output).collect()
    train, test = split(read_training_rows(awkward_dir))
    df = spark.read.parquet(f"{awkward_dir}/training_rows.parquet")
    report = Path(output, "report.txt").read_text()
    metrics = {
        "accuracy": "accuracy",
        "precision": "weightedPrecision",
        "recall": "weightedRecall",
    }

    assert {row.model_name for row in result} == {FOREST, LOGISTIC}
    for row in result:
        model = PipelineModel.load(model_path(output, row.model_name))
        scored_df = model.transform(
            df.where(df.sample_id.isin(list(test.sample_id)))
        ).cache()
        auc = BinaryClassificationEvaluator(labelCol=TARGET, numBins=0).evaluate(
            scored_df
        )
        assert row.auc == pytest.approx(auc)
        for column, metric in (metrics | {"f1": "f1"}).items():
            evaluator = MulticlassClassificationEvaluator(
                labelCol=TARGET, metricName=metric
            )
            assert row[column] == pytest.approx(evaluator.evaluate(scored_df))
            assert f"{column}: {row[column]:.4f}" in report
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.test_positives == row.fn + row.tp == test[TARGET].sum()
        assert row.fp + row.tp == scored_df.where("prediction = 1").count()
        scored_df.unpersist()


def test_reloaded_model_scores_match_fitted_models(spark, awkward_dir):
    _, test = split(read_training_rows(awkward_dir))
    scores = jobs.reload_models_and_score(spark, awkward_dir).toPandas()
    assert scores.loaded_probability.values == pytest.approx(
        scores.fitted_probability, abs=1e-12
    )
    assert set(scores.model_name) == {FOREST, LOGISTIC}
    for _, model_scores in scores.groupby("model_name"):
        assert sorted(model_scores.sample_id) == sorted(test.sample_id)
        assert roc_auc(model_scores[TARGET], model_scores.loaded_probability) > 0.65


def test_forecasts_are_independent_of_parallelism(spark, tables, monkeypatch):
    values = np.random.default_rng(0).normal(size=(15_000, 3))
    rows = [
        {"obs_date": month(0), "x": x, "y": y, TARGET: int(x + z > 1)}
        for x, y, z in values
    ]
    tables.add("training_rows", rows)

    def forecast_with_parallelism(parallelism: int) -> list:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        spark.conf.set("spark.sql.shuffle.partitions", parallelism)
        return sorted(jobs.train_and_export_forecasts(spark, tables.dir).collect())

    assert forecast_with_parallelism(2) == forecast_with_parallelism(8)


def assert_saved_scores_match_fitted(spark, training_dir: str, data_dir: str) -> None:
    models = fit_for_publishing(TrainingSet.read(spark, training_dir))
    features_df = unpack_indicators(*read_panel(spark, data_dir))
    for name, job in (
        (FOREST, jobs.score_saved_forest),
        (LOGISTIC, jobs.score_saved_logistic),
    ):
        actual, expected = (
            dict(scored_df.select("row_id", "prob_recession").collect())
            for scored_df in (
                job(spark, data_dir),
                models[name].score(features_df, "row_id"),
            )
        )
        assert actual == pytest.approx(expected, abs=1e-9 if name == FOREST else 1e-8)


def test_published_tables_match_fitted_models_at_split_thresholds(
    spark, awkward_dir, tables
):
    usage = jobs.publish_model_tables(spark, awkward_dir, tables.dir).collect()
    assert sorted(row.indicator_name for row in usage) == sorted(INDICATORS)
    assert ("empty", 0, 0) in usage

    # Increments of 0.25 fall exactly on the forest's split thresholds for this indicator.
    pdf = pd.DataFrame(
        np.random.default_rng(3).normal(size=(200, 6)), columns=INDICATORS
    )
    pdf["S&P 500"] = 1e5 + pdf.index % 24 / 4
    tables.add(
        "indicator_rows", pdf.map(repr).assign(sasdate="1/1/2020").to_dict("records")
    )
    assert_saved_scores_match_fitted(spark, awkward_dir, tables.dir)


def test_published_tables_match_fitted_models_with_missing_values(
    spark, data_root, tmp_path
):
    shutil.copy(data_root / "sf0.01" / "indicator_rows.parquet", tmp_path)
    jobs.publish_model_tables(spark, str(data_root / "sf0.01"), str(tmp_path))
    assert_saved_scores_match_fitted(spark, str(data_root / "sf0.01"), str(tmp_path))


@pytest.mark.parametrize("stop", [1, 2, 3, 4])
def test_failed_replace_preserves_all_existing_tables(spark, tables, stop):
    def get_row_counts() -> list[int]:
        return [
            spark.read.parquet(f"{tables.dir}/{name}.parquet").count() for name in "ab"
        ]

    table_files.replace_tables(spark, tables.dir, dict.fromkeys("ab", spark.range(1)))
    with stopped_at(table_files, "move", stop):
        table_files.replace_tables(
            spark, tables.dir, dict.fromkeys("ab", spark.range(2))
        )
    assert get_row_counts() == [1, 1]
    table_files.replace_tables(spark, tables.dir, dict.fromkeys("ab", spark.range(2)))
    assert get_row_counts() == [2, 2]


@pytest.mark.parametrize("only_class", [0, 1])
def test_single_training_class_is_predicted_with_probability_one(
    spark, tables, only_class
):
    targets = [only_class] * 8 + [0, 1]
    rows = [
        {"obs_date": month(n), TARGET: t, "x": float(n)} for n, t in enumerate(targets)
    ]
    tables.add("training_rows", rows)
    scores = jobs.reload_models_and_score(spark, tables.dir).collect()
    assert [row[-2:] for row in scores] == [(only_class, only_class)] * 4


def test_importance_ranks_predictive_indicator_first_and_unused_last(
    spark, awkward_dir
):
    ranking = (
        jobs.forest_indicator_importance(spark, awkward_dir)
        .toPandas()
        .sort_values("place")
    )
    assert sorted(ranking.indicator_name) == sorted(INDICATORS)
    assert list(ranking.place) == [1, 2, 3, 4, 5, 6]
    assert list(ranking.indicator_name.iloc[[0, -2, -1]]) == [
        "output",
        "constant",
        "empty",
    ]
    assert list(ranking.importance[-2:]) == [0, 0]
    assert ranking.importance.sum() == pytest.approx(1)


def test_tuning_selects_depth_sufficient_to_learn_parity(spark, tables, output):
    # Learning the parity of five bits requires a tree depth greater than 4.
    bits = np.random.default_rng(0).integers(2, size=(1_500, 5)).tolist()
    rows = [
        {"obs_date": month(n // 10), TARGET: sum(row) % 2}
        | dict(zip("abcde", map(float, row)))
        for n, row in enumerate(bits)
    ]
    tables.add("training_rows", rows)
    depth_4, depth_6, depth_8 = sorted(
        jobs.tune_forest_depth(spark, tables.dir, output).collect()
    )
    assert depth_4.validation_auc < 0.9
    assert depth_4[:3] + depth_4[4:] == (4, 960, 240, False, None)
    assert depth_6 == (6, 960, 240, 1.0, True, 1.0)
    assert depth_8 == (8, 960, 240, 1.0, False, None)
    assert PipelineModel.load(model_path(output, FOREST)).stages[-1].getMaxDepth() == 6


def test_tuning_fits_one_forest_for_all_candidate_depths(spark, tables, monkeypatch):
    original_fit = RandomForestClassifier.fit
    fit_calls = []

    def spy_fit(classifier, df):
        fit_calls.append((classifier.getMaxDepth(), df.count()))
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    rows = [
        {"obs_date": month(n), TARGET: int(n > 16), "x": float(n)} for n in range(25)
    ]
    tables.add("training_rows", rows)
    result = sorted(jobs.tune_forest_depth(spark, tables.dir).collect())
    assert result == [(depth, 16, 4, 0.5, depth == 4, None) for depth in (4, 6, 8)]
    assert fit_calls == [(8, 16), (4, 20)]


def test_truncated_forest_matches_forest_fitted_to_same_depth(spark, awkward_dir):
    dataset = TrainingSet.read(spark, awkward_dir)
    depths = (1, 4, 6, 8)
    models = dataset.fit(*map(forest, depths))
    expected = [
        (row.sample_id, depth, row.prob_recession)
        for depth, model in zip(depths, models)
        for row in model.score(dataset.rows, "sample_id").collect()
    ]
    truncated_scores = score_at_depths(models[-1], dataset.rows, depths, "sample_id")
    assert sorted(truncated_scores.collect()) == sorted(expected)
    with pytest.raises(ValueError, match="only fitted to depth 1"):
        score_at_depths(models[0], dataset.rows, depths)


def test_warning_uses_last_received_row_of_latest_month(spark, tables, output):
    history = [{"obs_date": month(n), TARGET: int(n % 4 == 0)} for n in range(80)]
    samples = [row | {"x": -9.0 if row[TARGET] else 1.0, "y": 0.0} for row in history]
    tables.add("training_rows", samples)
    later_ts = pd.Timestamp("2025-01-01")
    raw_rows = [
        {
            "row_id": 1,
            "area_id": 1,
            "sasdate": "2/1/2024",
            "x": "-9",
            "received_at": later_ts,
        },
        {"row_id": 2, "area_id": 1, "sasdate": "2024-02-01", "x": "1"},
        {
            "row_id": 3,
            "area_id": 1,
            "sasdate": "12/1/2023",
            "x": "1",
            "received_at": later_ts,
        },
        {"row_id": 4, "area_id": 2, "sasdate": "1/1/2024", "x": "-9"},
        {"row_id": 5, "area_id": 2, "sasdate": "1/1/2024", "x": "-inf"},
        {"row_id": 6, "area_id": 3, "sasdate": "Transform:", "x": "5"},
    ]
    tables.add("indicator_rows", raw_rows, ["y", "x"])
    warnings = sorted(jobs.forecast_latest_month(spark, tables.dir, output).collect())
    assert warnings == [(1, 1, 1, month(49), 1.0, 1.0), (2, 1, 5, month(48), 0.0, 0.0)]
    assert len(pd.read_parquet(f"{output}/warnings")) == 2
