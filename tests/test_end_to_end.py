"""End-to-end tests from CSV to dashboard: CLI commands, job outputs and failure recovery."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import INDICATORS, generate_edge_case_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import stopped_at
from tests.tables import month
from warnpanel import cli, jobs
from warnpanel.functions.columns import quoted
from warnpanel.plans import end_to_end
from warnpanel.schema import TARGET
from warnpanel.sources.csv_files import write_csv
from warnpanel.sources.raw_csv import import_csv_files
from warnpanel.sources.tables import read_wide_table

HEADER = f"date,recession,{TARGET},prediction,prob_no_recession,prob_recession"


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    return lambda *args: cli.main(list(map(str, args)))


def write_area_files(indicator_csv: Path, label_csv: Path, months: int) -> None:
    """Write synthetic CSV files in which the S&P 500 drops three months before a recession."""
    flags = [int(n % 10 >= 7) for n in range(months + 3)]
    lines = ["sasdate,S&P 500,rate p.a.", "Transform:,5,2"]
    for n in range(months):
        date = f"{month(n).month}/1/{month(n).year}" if n % 2 else month(n)
        lines.append(f"{date},{100 - 20 * flags[n + 3]},{'#N/A' if n == 5 else 2.5}")
    flag_lines = [
        "observation_date,FLAG",
        *(f"{month(n)},{flags[n]}" for n in range(months + 3)),
    ]
    for path, file_lines in ((indicator_csv, lines), (label_csv, flag_lines)):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(file_lines))


def read_export(export_dir: Path, **csv_options) -> pd.DataFrame:
    """Read and concatenate an export's part files in filename order."""
    parts = (
        pd.read_csv(part, **csv_options)
        for part in sorted(export_dir.glob("part-*.csv"))
    )
    return pd.concat(parts, ignore_index=True)


def test_cli_commands_build_dashboard_from_csv_files(run, tmp_path):
    indicator_csv = tmp_path / "indicators.csv"
    label_csv = tmp_path / "labels.csv"
    prep_dir, train_dir, dash_dir = (
        tmp_path / name for name in ("prepared", "trained", "shown")
    )
    write_area_files(indicator_csv, label_csv, months=103)

    prep_args = ["--indicator-csv", indicator_csv, "--label-csv", label_csv]
    run(
        "prepare_from_csv_files",
        *prep_args,
        "--output-dir",
        prep_dir,
        "--single-csv-file",
    )
    (training_pdf,) = map(pd.read_csv, prep_dir.glob("training_set_csv/*.csv"))
    assert list(training_pdf.date) == [str(month(n)) for n in range(100)]
    assert list(training_pdf[TARGET][:-3]) == list(training_pdf.recession[3:])
    assert set(training_pdf["rate p.a."]) == {2.5}
    report = (prep_dir / "report.txt").read_text().splitlines()
    assert report[:2] == ["rows: 100", "columns: 9"] and len(report) == 13

    train_args = ["--training-set-dir", prep_dir / "training_set"]
    run(
        "train_from_folder", *train_args, "--output-dir", train_dir, "--single-csv-file"
    )
    assert list(pd.read_parquet(train_dir / "metrics").auc) == [1.0, 1.0]
    (standard_csv,), (locale_csv,) = train_dir.glob("forecasts/*.csv"), train_dir.glob(
        "forecasts_bi.csv/*.csv"
    )
    assert pd.read_csv(standard_csv).date.is_monotonic_increasing
    assert pd.read_csv(locale_csv, sep=";", decimal=",").equals(
        pd.read_csv(standard_csv)
    )

    run(
        "dashboard_from_folder",
        "--export-dir",
        train_dir / "forecasts",
        "--output-dir",
        dash_dir,
    )
    (headline,) = pd.read_parquet(dash_dir / "headline").itertuples()
    assert headline.records == 20
    assert headline.actual_recessions == headline.predicted_recessions == 6
    assert headline.mean_probability_text == "30.00%"
    assert pd.read_parquet(dash_dir / "confusion_matrix").values.tolist() == [
        [0, 14, 0],
        [1, 0, 6],
    ]
    series = pd.read_parquet(dash_dir / "probability_series")
    assert list(series.date) == [month(n) for n in range(80, 100)]


def test_trains_without_ids_and_builds_dashboard_from_locale_csv(spark, tmp_path):
    targets = [int(n % 10 >= 7) for n in range(100)]
    pdf = pd.DataFrame({"date": [month(n // 3) for n in range(100)], "recession": 0})
    pdf = pdf.assign(
        **{"S&P 500": [100 - 20 * target for target in targets], TARGET: targets}
    )
    pdf[::-1].to_parquet(tmp_path / "plain.parquet", index=False)
    train_dir = tmp_path / "trained"
    metrics = jobs.train_from_folder(
        spark, str(tmp_path / "plain.parquet"), str(train_dir)
    )
    assert (
        metrics.select("train_rows", "test_rows", "auc").collect()
        == [(80, 20, 1.0)] * 2
    )

    standard_pdf = read_export(train_dir / "forecasts")
    assert ",".join(standard_pdf.columns) == HEADER
    assert list(standard_pdf.date) == [str(month(n // 3)) for n in range(80, 100)]
    assert read_export(train_dir / "forecasts_bi.csv", sep=";", decimal=",").equals(
        standard_pdf
    )

    csv_path = train_dir / "forecasts_bi.csv"
    for locale_file in (
        csv_path.name,
        f"../{csv_path.name}",
        str(csv_path),
        csv_path.as_uri(),
    ):
        dirs = str(train_dir / "absent"), str(tmp_path / "shown")
        headline = jobs.dashboard_from_folder(spark, *dirs, locale_file=locale_file)
        assert headline.select("records", "bad_lines").first() == (20, 0)


def test_quarantines_malformed_lines_from_multiline_notes(
    spark, awkward_dir, tmp_path, output
):
    csv_paths = {
        name: str(tmp_path / name) for name in ("indicator_rows", "recession_flags")
    }
    for name, path in csv_paths.items():
        df, value_cols = read_wide_table(spark, awkward_dir, name)
        # Keep newlines only in notes: a newline in a value column would truncate the record.
        sanitised_cols = {
            c: F.translate(F.col(quoted(c)), "\n", "?") for c in value_cols
        }
        write_csv(df.withColumns(sanitised_cols), path)
    prepared_df = jobs.prepare_from_csv_files(spark, *csv_paths.values(), output)
    assert_matches_sql(prepared_df, jobs.prepare_training_set, awkward_dir)
    notes = [
        row
        for row in generate_edge_case_rows()["indicator_rows"]
        if "\n" in (row["sasdate"] or "")
    ]
    quarantined_pdf = pd.read_parquet(
        f"{output}/tables/unreadable_lines/indicator_rows"
    )
    assert len(quarantined_pdf) == len(notes) > 0


def test_raw_to_dashboard_predicts_holdout_recessions(spark, tmp_path, tables):
    indicator_csv = tmp_path / "indicators.csv"
    label_csv = tmp_path / "labels.csv"
    write_area_files(indicator_csv, label_csv, months=103)
    import_csv_files(spark, str(indicator_csv), str(label_csv), tables.dir)
    forecasts = jobs.raw_to_dashboard(spark, tables.dir).toPandas().sort_values("date")
    assert list(forecasts.date) == [month(n) for n in range(80, 100)]
    assert list(forecasts.prediction) == list(forecasts[TARGET])


def test_area_partitions_are_read_as_separate_series(spark, tmp_path, output):
    for area, months in ((7, 10), (8, 4), (9, 3)):
        files = (
            tmp_path / kind / f"area_id={area}" / "file.csv"
            for kind in ("rows", "flags")
        )
        write_area_files(*files, months)
    df = jobs.prepare_from_csv_files(
        spark, f"{tmp_path}/rows", f"{tmp_path}/flags", output
    )
    assert dict(df.groupBy("area_id").count().collect()) == {7: 7, 8: 1}


def test_dashboard_reads_all_part_files_or_falls_back_to_locale_csv(
    spark, tmp_path, output
):
    def get_headline_metrics() -> tuple:
        headline = jobs.dashboard_from_folder(spark, str(tmp_path), output)
        return headline.select("records", "bad_lines", "mean_probability").first()

    locale_text = f"{HEADER.replace(',', ';')}\n2020-01-01;0;1;1,0;0,25;0,75\n"
    (tmp_path / "forecasts_bi.csv").write_text(locale_text)
    assert get_headline_metrics() == (1, 0, 0.75)
    (tmp_path / "part-0.csv").write_text(f"{HEADER}\n2020-01-01,0,0,0.0,1.0,0.0\n")
    # The last line is intentionally truncated.
    (tmp_path / "part-1.csv").write_text(
        f"{HEADER}\n2020-02-01,0,0,0.0,0.5,0.5\n2020-03-01,0"
    )
    assert get_headline_metrics() == (2, 1, 0.25)


def test_cli_exits_with_error_message_on_missing_input(run, tmp_path, output):
    with pytest.raises(SystemExit, match="past_forecasts.parquet"):
        run("model_scorecard", "--data-dir", tmp_path)
    with pytest.raises(SystemExit, match="Found neither"):
        run("dashboard_from_folder", "--export-dir", tmp_path, "--output-dir", output)


def test_cli_writes_job_result_to_result_dir(run, awkward_dir, output, capsys):
    run("split_summary", "--data-dir", awkward_dir, "--result-dir", output)
    assert sorted(pd.read_parquet(output).records) == [80, 320, 400]
    assert "positive_share" in capsys.readouterr().out


def test_failed_run_resumes_from_incomplete_stage(spark, tables, output):
    def list_part_files(stage: str) -> set[Path]:
        return set(Path(output, stage).rglob("part-*"))

    rows_by_table = generate_edge_case_rows()
    for name in ("indicator_rows", "recession_flags"):
        tables.add(name, rows_by_table[name], INDICATORS)
    with stopped_at(end_to_end, "write_export"):
        jobs.raw_to_dashboard(spark, tables.dir, output)
    completed_files = list_part_files("preparation") | list_part_files("training")
    Path(output, "export").mkdir(exist_ok=True)
    Path(output, "export", "part-0.csv").write_text("left half-written by the test")

    exported_df = jobs.raw_to_dashboard(spark, tables.dir, output)
    assert (
        list_part_files("preparation") | list_part_files("training") == completed_files
    )
    columns = ["date", "row_id", "flag_id", "area_id", "recession", TARGET]
    samples = sorted(
        jobs.prepare_training_set(spark, tables.dir).select(columns).collect()
    )
    test_rows = samples[len(samples) * 4 // 5 :]
    assert_same_rows(exported_df.select(columns).collect(), test_rows)
    assert pd.read_parquet(f"{output}/dashboard/headline").records[0] == len(test_rows)
    assert list(read_export(Path(output, "export")).row_id) == [
        row.row_id for row in test_rows
    ]

    tables.add(
        "recession_flags", [{"observation_date": str(month(3)), "rec_flag": "1"}]
    )
    with stopped_at(end_to_end, "prepare_training_set"):
        jobs.raw_to_dashboard(spark, tables.dir, output)
