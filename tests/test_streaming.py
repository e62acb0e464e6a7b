"""Tests that streaming jobs match full-input results across batches, failures and restarts."""

from pathlib import Path

import numpy as np
import pytest

from tests.awkward_data import INDICATORS, generate_edge_case_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tests.stops import fail_before_commit
from tests.tables import month
from warnpanel import jobs
from warnpanel.schema import TARGET
from warnpanel.sources.keyed_table import KeyedTable
from warnpanel.streaming import runner
from warnpanel.streaming.retraining import load_promoted_model

FEEDS = ("indicator_rows", "recession_flags", "indicator_revisions", "past_forecasts")
# Job name -> number of upserts per micro-batch.
STREAMS = {
    "stream_ingest_indicators": 2,
    "stream_latest_revisions": 2,
    "stream_label_maturity": 2,
    "stream_recession_alerts": 2,
    "stream_forecast_kpis": 1,
    "stream_feed_health": 1,
}


@pytest.mark.parametrize(("name", "upserts"), STREAMS.items())
def test_stream_recovers_from_failure_before_last_upsert(
    spark, tables, output, name, upserts
):
    job = jobs.JOBS[name]
    rows = generate_edge_case_rows()

    def add_batch(batch_index: int) -> None:
        for feed in FEEDS:
            tables.add(feed, rows[feed][batch_index::3], INDICATORS)

    for table in rows.keys() - FEEDS:
        tables.add(table, rows[table], INDICATORS)
    add_batch(0)
    job(spark, tables.dir, output)
    add_batch(1)
    with fail_before_commit(upserts):
        job(spark, tables.dir, output)
    add_batch(2)
    job(spark, tables.dir, output)
    assert_matches_sql(job(spark, tables.dir, output), job, tables.dir)


def test_correction_retracts_alert(spark, tables, output):
    def run_alerts() -> list:
        result = jobs.stream_recession_alerts(spark, tables.dir, output)
        return sorted(result.select("date", "alert").collect())

    tables.add(
        "logistic_terms",
        [{"term": "x", "fill_value": 0.0, "std_dev": 1.0, "weight": 1.0}],
    )
    values = enumerate(["-1", "2", "-1"])
    tables.add(
        "indicator_rows", [{"sasdate": str(month(n)), "x": x} for n, x in values]
    )
    assert run_alerts() == [(month(1), "raised"), (month(2), "cleared")]
    tables.add("indicator_rows", [{"sasdate": str(month(1)), "x": "-2"}])
    assert run_alerts() == []


def add_training_months(
    tables, months, per_month: int = 5, slope: int = 1, level: float = 0
) -> None:
    """Add a file of training rows whose target is 1 when ``slope * x + noise > level``."""
    rng = np.random.default_rng(months[0])
    rows = [
        {
            "obs_date": month(n),
            "x": x,
            TARGET: int(slope * x + rng.normal(0, 0.3) > level),
        }
        for n in months
        for x in rng.normal(size=per_month)
    ]
    tables.add("training_rows", [*rows[:-1], rows[-1] | {"x": None}])


def test_candidate_is_promoted_only_if_it_outperforms_current_model(
    spark, tables, output
):
    def run_trials() -> dict[int, bool]:
        trials = jobs.stream_retrain_and_promote(spark, tables.dir, output)
        return dict(sorted(trials.select("trial_no", "promoted").collect()))

    def predict_at_high_x() -> float:
        df = spark.createDataFrame([(2.0,)], "x double")
        return load_promoted_model(spark, output).score(df).first().prediction

    add_training_months(tables, range(10))
    assert run_trials() == {0: False}
    assert load_promoted_model(spark, output) is None

    add_training_months(tables, range(10, 40))
    with fail_before_commit(2):
        run_trials()
    assert load_promoted_model(spark, output) is None
    assert run_trials() == {0: False, 1: True}

    # A single far-future row neither triggers a trial nor blocks later trials.
    add_training_months(tables, [400], per_month=1)
    assert run_trials() == {0: False, 1: True}

    # Late-arriving rows that contradict the latest months degrade the candidate models.
    add_training_months(tables, range(20), per_month=15, slope=-1)
    add_training_months(tables, [40])
    assert run_trials() == {0: False, 1: True, 2: False}
    assert predict_at_high_x() == 1

    add_training_months(tables, range(41, 60), slope=-1)
    assert run_trials() == {0: False, 1: True, 2: False, 3: True}
    assert predict_at_high_x() == 0


def test_single_class_history_is_rejected_only_once(spark, tables, output):
    add_training_months(tables, range(40), level=99)
    for _ in range(2):
        trials = jobs.stream_retrain_and_promote(spark, tables.dir, output)
        assert trials.select("refused").collect() == [
            ("the training rows lack a class",)
        ]
    assert load_promoted_model(spark, output) is None


def test_backlog_triggers_one_trial_regardless_of_batch_size(
    spark, tables, monkeypatch
):
    for start_month in range(0, 40, 10):
        add_training_months(tables, range(start_month, start_month + 10))
    expected = jobs.stream_retrain_and_promote(spark, tables.dir).collect()
    monkeypatch.setattr(runner, "_BATCH_BYTES_PER_CORE", 1)
    assert_same_rows(
        jobs.stream_retrain_and_promote(spark, tables.dir).collect(), expected
    )
    assert [row.trial_no for row in expected] == [0, 0]


@pytest.mark.parametrize("name", list(STREAMS)[:4])
def test_single_area_batch_accesses_only_its_bucket(
    spark, tables, output, name, monkeypatch
):
    job = jobs.JOBS[name]
    rows = generate_edge_case_rows()
    for table in rows:
        tables.add(
            table, rows[table][::2] if table in FEEDS else rows[table], INDICATORS
        )
    job(spark, tables.dir, output)
    initial_dirs = set(Path(output).rglob("area_bucket=*"))
    for feed in FEEDS:
        tables.add(
            feed, [row for row in rows[feed][1::2] if row["area_id"] == 1], INDICATORS
        )

    read_dfs, original_read = [], KeyedTable.read

    def spy_read(*args, **kwargs):
        read_dfs.append(original_read(*args, **kwargs))
        return read_dfs[-1]

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    job(spark, tables.dir, output)
    written_dirs = set(Path(output).rglob("area_bucket=*")) - initial_dirs
    read_dirs = {Path(file).parent for df in read_dfs[:-1] for file in df.inputFiles()}
    accessed = {
        path.name
        for path in written_dirs | read_dirs
        if "undated_rows" not in path.parts
    }
    assert len(accessed) == 1 < len({path.name for path in initial_dirs})
