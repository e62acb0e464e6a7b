"""Test that sketches stay within their error bounds and isotonic calibration is exact."""

import random

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.tables import month
from warnpanel import jobs
from warnpanel.models import isotonic
from warnpanel.schema import TARGET


def read_valid_forecasts(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/past_forecasts.parquet")
    has_valid_classes = pdf[["prediction", TARGET]].isin([0, 1]).all(axis=1)
    return pdf[has_valid_classes & pdf.prob_recession.between(0, 1)]


def test_approx_auc_per_year_is_within_tolerance(spark, awkward_dir):
    forecasts = read_valid_forecasts(awkward_dir).dropna(subset="obs_date")
    groups = forecasts.groupby(
        ["model_name", forecasts.obs_date.map(lambda date: date.year)]
    )
    result = jobs.approx_roc_area(spark, awkward_dir).collect()
    assert len(result) == len(groups)
    for model, year, positives, negatives, auc in result:
        group = groups.get_group((model, year))
        assert (positives, negatives) == (
            (group[TARGET] == 1).sum(),
            (group[TARGET] == 0).sum(),
        )
        exact_auc = brute_force.roc_auc(group[TARGET], group.prob_recession)
        assert auc == pytest.approx(exact_auc, abs=0.0025)


@pytest.mark.parametrize("data", ["awkward", "sf0.1"])
def test_bin_edges_are_observed_values_within_rank_tolerance(
    spark, awkward_dir, data_root, data
):
    data_dir = awkward_dir if data == "awkward" else str(data_root / data)
    samples = brute_force.read_training_rows(data_dir)
    all_edges = (
        jobs.approx_indicator_bins(spark, data_dir).toPandas().sort_values("cut_no")
    )
    for name in brute_force.get_indicator_names(samples):
        values = np.sort(samples[name][np.isfinite(samples[name])])
        edges = all_edges[all_edges.indicator_name == name]
        assert list(edges.cut_no) == (list(range(1, 32)) if len(values) else [])
        assert (edges.finite_values == len(values)).all()
        assert (
            edges.cut_value.isin(values).all()
            and edges.cut_value.is_monotonic_increasing
        )
        min_rank, max_rank = (
            np.searchsorted(values, edges.cut_value, side) for side in ("left", "right")
        )
        assert (min_rank <= (edges.cut_no / 32 + 0.005) * len(values)).all()
        assert (max_rank >= (edges.cut_no / 32 - 0.005) * len(values)).all()


def test_distinct_area_count_is_close_at_high_cardinality_and_exact_at_low(
    spark, tables
):
    rows = [
        {
            "area_id": area,
            "sasdate": str(month(0)),
            "all": "1",
            "few": "2" if area < 7 else "inf",
        }
        for area in range(30_000)
    ]
    next_year_row = {"sasdate": str(month(12)), "all": "NA", "few": "3"}
    tables.add("indicator_rows", [*rows, *rows[:100], next_year_row, {"all": "1"}])
    result = sorted(jobs.approx_reporting_areas(spark, tables.dir).collect())
    assert result == [
        ("all", 2020, 30_100, pytest.approx(30_000, rel=0.05)),
        ("few", 2020, 14, 7),
        ("few", 2021, 1, 1),
    ]


@pytest.mark.parametrize("blocks_per_merge", [128, 2])
def test_calibration_matches_exact_isotonic_fit(
    spark, tables, blocks_per_merge, monkeypatch
):
    monkeypatch.setattr(isotonic, "_BLOCKS_PER_MERGE", blocks_per_merge)
    rng = random.Random(1)
    rows = []
    for model, size in {"good": 1500, "inverse": 300, "single": 1}.items():
        for probability in (round(rng.random(), 2) for _ in range(size)):
            true_probability = 1 - probability if model == "inverse" else probability
            outcome = {TARGET: int(rng.random() < true_probability), "prediction": 0.0}
            rows.append({"model_name": model, "prob_recession": probability} | outcome)
    invalid_rows = [rows[0] | {TARGET: None}, rows[0] | {"prob_recession": np.nan}]
    tables.add("past_forecasts", rows + invalid_rows)

    result = (
        jobs.calibrate_probabilities(spark, tables.dir)
        .toPandas()
        .set_index("forecast_id")
    )
    assert len(result) == len(rows)
    for _, group in read_valid_forecasts(tables.dir).groupby("model_name"):
        expected = brute_force.fit_isotonic(
            list(group.prob_recession), list(group[TARGET])
        )
        calibrated = result.calibrated_probability[group.forecast_id]
        assert list(calibrated) == pytest.approx(
            list(group.prob_recession.map(expected))
        )


def test_saved_calibration_applies_to_unseen_probabilities(spark, tables, output):
    obs = [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]
    rows = [
        {"model_name": "m", "prediction": 0.0, "prob_recession": p, TARGET: t}
        for p, t in obs
    ]
    tables.add("past_forecasts", rows)
    jobs.calibrate_probabilities(spark, tables.dir, output)
    unseen_df = spark.createDataFrame(
        [("m", 0.0), ("m", 0.5), ("m", 1.0)], ["model_name", "p"]
    )
    calibration_df = spark.read.parquet(f"{output}/corrections")
    calibrated_df = isotonic.apply_calibration(
        unseen_df, calibration_df, ["model_name"], "p", "p"
    )
    assert sorted(calibrated_df.collect()) == [
        ("m", 0.0, 0.0),
        ("m", 0.5, 0.5),
        ("m", 1.0, 1.0),
    ]
