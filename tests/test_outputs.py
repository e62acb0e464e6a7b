"""Tests for the outputs that jobs write in addition to the rows they return."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from tests.awkward_data import INDICATORS
from warnpanel import jobs
from warnpanel.schema import LABELS, PREPARED_IDS
from warnpanel.sources.storage import shared_folder


def read_output(directory: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(directory, name))


def test_preparation_rerun_overwrites_sorted_parquet_and_csv(
    spark, awkward_dir, data_root, output
):
    jobs.prepare_training_set(spark, str(data_root / "sf0.001"), output)
    count = jobs.prepare_training_set(spark, awkward_dir, output).count()
    csv_pdf = pd.concat(
        map(pd.read_csv, sorted(Path(output).glob("training_set_csv/*.csv")))
    )
    for pdf in (read_output(output, "training_set"), csv_pdf):
        assert list(pdf.columns) == PREPARED_IDS + INDICATORS + LABELS
        assert len(pdf) == count
        assert pdf.date.is_monotonic_increasing


def test_quarantine_output_preserves_all_input_rows(spark, awkward_dir, output):
    quarantined = jobs.quarantine_indicator_rows(spark, awkward_dir, output).toPandas()
    raw = read_output(awkward_dir, "indicator_rows.parquet").sort_values(
        "row_id", ignore_index=True
    )
    validated = read_output(output, "rows").sort_values("row_id", ignore_index=True)
    pd.testing.assert_frame_equal(validated[raw.columns], raw)
    assert set(validated.row_id[validated.verdict == "quarantined"]) == set(
        quarantined.row_id
    )


def test_validation_output_preserves_all_input_forecasts(spark, awkward_dir, output):
    invalid = jobs.validate_forecasts(spark, awkward_dir, output).toPandas()
    validated = read_output(output, "forecasts")
    source = read_output(awkward_dir, "past_forecasts.parquet")
    assert sorted(validated.forecast_id) == sorted(source.forecast_id)
    assert set(validated.forecast_id[validated.verdict == "broken"]) == set(
        invalid.forecast_id
    )


def test_dashboard_tables_and_loaded_exports_match_summary(spark, awkward_dir, output):
    summary = jobs.build_dashboard(spark, awkward_dir, output).toPandas()
    records = summary.records.sum()
    missing = set(summary.export_id[summary.source == "missing"])
    assert len(read_output(output, "headline")) == len(summary)
    assert (
        read_output(output, "confusion_matrix").filter(like="predicted").values.sum()
        == records
    )
    assert len(read_output(output, "actual_vs_predicted")) == 2 * records
    percentages = read_output(output, "forecast_table").prob_recession
    assert percentages.str.fullmatch(r"\d+\.\d\d%").sum() == records
    series = read_output(output, "probability_series").set_index(["export_id", "date"])
    assert len(series) == records and series.index.is_monotonic_increasing
    assert missing and set(read_output(output, "missing_exports").export_id) == missing

    loaded_dir = f"{output}/loaded"
    assert jobs.load_forecast_exports(spark, awkward_dir, loaded_dir).count() == records
    assert (
        read_output(loaded_dir, "invalid_lines").line.notna().sum()
        == summary.bad_lines.sum()
    )
    assert set(read_output(loaded_dir, "missing_exports").export_id) == missing


def test_locale_export_uses_semicolons_and_decimal_commas(spark, tables, output):
    forecast = {
        "model_name": "Random Forest",
        "prediction": 0.0,
        "prob_recession": 0.125,
    }
    tables.add("past_forecasts", [forecast])
    jobs.export_forecasts_for_bi(spark, tables.dir, output)
    for dialect, line in (
        ("standard", "1,1,,,,0.0,,0.125"),
        ("locale", "1;1;;;;0,0;;0,125"),
    ):
        (file,) = Path(output, dialect).glob("*.csv")
        assert file.read_text().splitlines()[1:] == [line]


def test_feature_order_and_standard_deviations_are_recorded(spark, awkward_dir, output):
    features = jobs.assemble_feature_vectors(spark, awkward_dir).schema["features"]
    assert features.metadata["feature_names"] == INDICATORS
    jobs.scale_features(spark, awkward_dir, output)
    std_devs = read_output(output, "deviations").set_index("indicator_name").std_dev
    assert sorted(std_devs.index) == sorted(INDICATORS)
    assert std_devs["constant"] == 0


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
