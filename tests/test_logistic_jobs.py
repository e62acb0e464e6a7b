"""Test the logistic regression jobs against an exact single-machine reference fit."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    Logistic,
    impute_features,
    read_training_rows,
    roc_auc,
    split,
)
from tests.stops import executors_lost_between_steps
from tests.tables import month
from warnpanel import jobs
from warnpanel.models import per_group, per_label
from warnpanel.operators import joins
from warnpanel.schema import TARGET


@pytest.fixture(scope="module")
def rows(awkward_dir) -> pd.DataFrame:
    return read_training_rows(awkward_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def compute_reference_probabilities(
    train, test, label_col=TARGET, penalty=0.0
) -> np.ndarray:
    train_features, test_features = impute_features(train, test)
    return Logistic(train_features, train[label_col], penalty).probabilities(
        test_features
    )


def align_to_test_rows(test: pd.DataFrame, result_df) -> pd.DataFrame:
    forecasts = result_df.toPandas().set_index("sample_id")
    assert sorted(forecasts.index) == sorted(test.sample_id)
    assert (forecasts.prediction == (forecasts.prob_recession > 0.5)).all()
    return forecasts.loc[test.sample_id]


@pytest.mark.parametrize("data", ["awkward", "sf0.1"])
def test_forecasts_match_maximum_likelihood_fit(spark, awkward_dir, data_root, data):
    data_dir = awkward_dir if data == "awkward" else str(data_root / data)
    train, test = split(read_training_rows(data_dir))
    forecasts = align_to_test_rows(test, jobs.logistic_forecasts(spark, data_dir))
    expected = compute_reference_probabilities(train, test)
    assert forecasts.prob_recession.values == pytest.approx(expected, abs=1e-3)
    assert list(forecasts.date) == list(test.obs_date)


def test_class_weights_match_minority_class_oversampling(spark, tables):
    rng = np.random.default_rng(4)
    samples = [
        {"obs_date": month(n), TARGET: int(n % 4 == 0), "x": rng.normal(n % 4 == 0)}
        for n in range(200)
    ]
    samples[-1]["x"] = 50.0
    for sample, value in zip(samples, [2.0, 2.0, np.nan, np.inf]):
        sample["mostly_empty"] = value
    tables.add("training_rows", samples)
    train, test = split(read_training_rows(tables.dir))
    oversampled = pd.concat([train, *[train[train[TARGET] == 1]] * 2])
    forecasts = align_to_test_rows(
        test, jobs.balanced_logistic_forecasts(spark, tables.dir)
    )
    expected = compute_reference_probabilities(oversampled, test)
    assert forecasts.prob_recession.values == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("tasks_per_merge", [64, 2])
def test_coefficients_match_reference(
    spark, awkward_dir, rows, output, tasks_per_merge, monkeypatch
):
    monkeypatch.setattr(per_label, "_TASKS_PER_MERGE", tasks_per_merge)
    train, _ = split(rows)
    (features,) = impute_features(train)
    reference_model = Logistic(features, train[TARGET])
    terms = (
        jobs.logistic_coefficients(spark, awkward_dir, output)
        .toPandas()
        .set_index("term")
    )
    indicators = terms.loc[brute_force.get_indicator_names(rows)]
    assert indicators.std_dev.values == pytest.approx(reference_model.std_devs)
    assert indicators.coefficient.values == pytest.approx(
        reference_model.weights[:-1], abs=1e-6
    )
    unscaled_coefficients = (indicators.coefficient / indicators.std_dev).fillna(0)
    log_odds = features @ unscaled_coefficients + terms.coefficient["intercept"]
    assert np.mean(1 / (1 + np.exp(-log_odds))) == pytest.approx(
        train[TARGET].mean(), abs=1e-6
    )
    assert "converged: True" in Path(output, "report.txt").read_text()


def test_fit_recovers_from_cache_loss_after_each_iteration(spark, awkward_dir):
    expected = jobs.logistic_coefficients(spark, awkward_dir).toPandas()
    with executors_lost_between_steps(spark):
        terms = jobs.logistic_coefficients(spark, awkward_dir).toPandas()
    pd.testing.assert_frame_equal(terms, expected, rtol=1e-9)


def test_large_partition_is_processed_in_bounded_arrow_batches(spark, monkeypatch):
    summarise = per_label._summarise_task

    def check_size(batch):
        assert batch.nbytes < 5 << 20
        return batch

    monkeypatch.setattr(
        per_label,
        "_summarise_task",
        lambda fits, batches: summarise(fits, map(check_size, batches)),
    )
    wide_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id", "transform(sequence(1, 126), n -> double(hash(id, n))) AS indicators"
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    model = per_label.fit_per_label(wide_df, [F.col("id") % 2]).first()
    assert (model.train_rows, model.train_positives, model.converged) == (
        20_000,
        10_000,
        True,
    )
    assert spark.conf.get(conf_key) == original_value


def test_separable_classes_give_finite_coefficients(spark, tables, output):
    samples = [
        {"obs_date": month(n), TARGET: n % 2, "x": n % 2 * 1.0} for n in range(20)
    ]
    tables.add("training_rows", samples)
    terms = jobs.logistic_coefficients(spark, tables.dir, output).toPandas()
    assert np.isfinite(terms.coefficient).all()
    assert "converged: False" in Path(output, "report.txt").read_text()
    forecasts = jobs.logistic_forecasts(spark, tables.dir).collect()
    assert [row.prediction for row in forecasts] == [row[TARGET] for row in forecasts]


def test_backtest_trains_only_on_labels_known_before_test_year(
    spark, tables, rows, either_join
):
    samples = rows.assign(obs_date=[month(n // 8) for n in range(len(rows))])
    tables.add("training_rows", samples.drop(columns="recession").to_dict("records"))
    expected = []
    for year, test in samples.groupby(samples.obs_date.map(lambda date: date.year)):
        train = samples[samples.obs_date < month((year - 2020) * 12 - 3)]
        if train[TARGET].nunique() == 2:
            probabilities = compute_reference_probabilities(train, test)
            target = test[TARGET]
            metrics = roc_auc(target, probabilities), np.mean(
                (probabilities - target) ** 2
            )
            expected.append((year, len(train), len(test), target.sum(), *metrics))
    result = sorted(jobs.walk_forward_backtest(spark, tables.dir).collect())
    assert len(expected) == 4
    assert result == [pytest.approx(row, abs=1e-5) for row in expected]


def test_forecast_horizons_use_calendar_months(spark, awkward_dir, rows, either_join):
    flagged = rows[rows.recession.isin([0, 1])].sort_values("sample_id")
    flags = dict(zip(zip(flagged.area_id, flagged.obs_date), flagged.recession))
    expected = []
    for months in (0, 3, 6, 12):
        target_dates = (
            pd.to_datetime(rows.obs_date) + pd.DateOffset(months=months)
        ).dt.date
        labelled = rows.assign(
            **{TARGET: list(map(flags.get, zip(rows.area_id, target_dates)))}
        )
        train, test = split(labelled.dropna(subset=TARGET))
        auc = roc_auc(test[TARGET], compute_reference_probabilities(train, test))
        expected.append((months, len(train), len(test), test[TARGET].sum(), auc))
    result = sorted(jobs.compare_forecast_horizons(spark, awkward_dir).collect())
    assert result == [pytest.approx(row, abs=1e-5) for row in expected]


@pytest.mark.parametrize(
    ("task_rows", "pieces_per_merge"), [(20_000, 9), (100, 9), (30, 2)]
)
def test_regularised_models_per_economy_match_reference_regardless_of_chunk_size(
    spark,
    awkward_dir,
    rows,
    output,
    task_rows,
    pieces_per_merge,
    either_join,
    monkeypatch,
):
    monkeypatch.setattr(per_group, "MAX_TASK_ROWS", task_rows)
    monkeypatch.setattr(per_group, "_PIECES_PER_MERGE", pieces_per_merge)
    monkeypatch.setattr(per_group, "_BLOCK_ROWS", 16)
    splits = [split(economy) for _, economy in rows.groupby("economy_id")]
    result = jobs.models_by_economy(spark, awkward_dir, output)
    forecasts = align_to_test_rows(pd.concat(test for _, test in splits), result)
    expected = np.concatenate(
        [compute_reference_probabilities(*pair, penalty=0.01) for pair in splits]
    )
    assert forecasts.prob_recession.values == pytest.approx(expected, abs=1e-5)
    assert len(pd.read_parquet(f"{output}/economy_models")) == len(splits)


def test_economies_with_one_class_or_one_row(spark, tables):
    targets_by_economy = {1: [0, 0, 0, 0, 1], 2: [1, 1, 1, 1, 0], 3: [1], 4: [1, 0]}
    samples = [
        {"economy_id": economy_id, "obs_date": month(n), TARGET: target, "x": float(n)}
        for economy_id, targets in targets_by_economy.items()
        for n, target in enumerate(targets)
    ]
    tables.add("training_rows", samples)
    forecasts = jobs.models_by_economy(spark, tables.dir)
    assert sorted(
        forecasts.select("economy_id", "prediction", "prob_recession").collect()
    ) == [
        (1, 0.0, 0.0),
        (2, 1.0, 1.0),
        (3, None, None),
        (4, 1.0, 1.0),
    ]
