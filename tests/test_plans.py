"""Tests for predicate pushdown, column pruning, shuffle counts and plan antipattern detection."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.plans import find_antipatterns, get_physical_plan
from tests.tables import month
from warnpanel import jobs
from warnpanel.plans.training.dataset import TrainingSet
from warnpanel.sources.tables import read_table


def get_scan_detail(df, detail: str) -> str:
    return " ".join(re.findall(f"{detail}: .*", get_physical_plan(df)))


def test_detects_each_antipattern(spark):
    df = spark.range(9)
    antipattern_dfs = [
        df.join(F.broadcast(spark.range(3))),
        df.select(F.udf(lambda value: value)("id")),
        df.join(spark.range(3), "id"),
        df.select(F.row_number().over(Window.orderBy("id"))),
    ]
    assert [len(find_antipatterns([case_df])) for case_df in antipattern_dfs] == [
        1,
        1,
        1,
        1,
    ]
    assert len(find_antipatterns(antipattern_dfs)) == 4


def test_train_split_filter_is_pushed_down(spark, awkward_dir):
    train_df = TrainingSet.read(spark, awkward_dir).train.rows
    assert "LessThan(obs_date" in get_scan_detail(train_df, "PushedFilters")
    assert "Exchange" not in get_physical_plan(train_df)


def test_forecast_scan_pushes_down_filters_and_prunes_columns(spark, awkward_dir):
    top_areas = jobs.top_risk_areas(spark, awkward_dir)
    assert "EqualTo(model_name,Random Forest)" in get_scan_detail(
        top_areas, "PushedFilters"
    )
    assert "prob_no_recession" not in get_scan_detail(top_areas, "ReadSchema")
    assert re.search(
        r"WindowGroupLimit\n.*\n.*10, Partial", get_physical_plan(top_areas)
    )


def test_table_is_repartitioned_only_when_scan_parallelism_is_low(
    spark, tables, monkeypatch
):
    def is_repartitioned() -> bool:
        return "Exchange" in get_physical_plan(
            read_table(spark, tables.dir, "events", spread=True)
        )

    monkeypatch.setattr("warnpanel.sources.tables._TINY_BYTES", 0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    tables.add("events", [{"event_type": "click"}])
    assert is_repartitioned()
    tables.add("events", [{"event_type": "click"}])
    assert not is_repartitioned()


@pytest.fixture
def large_table_plans(spark, monkeypatch) -> list[str]:
    """Capture plans of written or checkpointed DataFrames, with small-table repartitioning off."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        return lambda df: plans.append(get_physical_plan(df)) or method(df)

    monkeypatch.setattr("warnpanel.sources.tables._SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return plans


def test_delivery_preparation_scans_once_without_shuffle(
    spark, awkward_dir, large_table_plans
):
    jobs.prepare_csv_deliveries(spark, awkward_dir)
    (plan,) = large_table_plans
    assert plan.count(") Scan") == 1 and "Exchange" not in plan


def test_preparation_reads_and_shuffles_indicators_once(
    spark, awkward_dir, large_table_plans
):
    jobs.prepare_training_set(spark, awkward_dir)
    plans = "".join(large_table_plans)
    assert len(re.findall(r"\) Exchange\nInput.*indicators", plans)) == 1
    assert len(re.findall(r"ReadSchema.*output", plans)) == 1


def test_horizons_avoid_indicator_shuffle_when_unpacked_flags_exceed_broadcast_limit(
    spark, tables, large_table_plans, monkeypatch
):
    monkeypatch.setattr("warnpanel.operators.joins.MAX_BROADCAST_BYTES", 4_000)
    rows = [
        {"obs_date": month(n), "recession": n % 2, "x": float(n % 7)}
        for n in range(240)
    ]
    tables.add("training_rows", rows)
    result = sorted(jobs.compare_forecast_horizons(spark, tables.dir).collect())
    assert [row.train_rows + row.test_rows for row in result] == [240, 237, 234, 228]
    assert not re.search(r"\) Exchange\nInput.*indicators", "".join(large_table_plans))


def test_single_series_requires_only_one_full_shuffle(spark, awkward_dir):
    plan = get_physical_plan(jobs.label_ahead_single_series(spark, awkward_dir))
    nodes = plan.split("\n\n")
    inputs = [
        child for child, node in pairwise(nodes) if re.match(r"\(\d+\) Exchange", node)
    ]
    assert (
        len([node for node in inputs if not re.search("Aggregate|GroupLimit", node)])
        == 1
    )


def test_date_audits_prune_indicator_columns(spark, awkward_dir):
    for job in (jobs.calendar_gaps, jobs.join_coverage_audit):
        read_schema = get_scan_detail(job(spark, awkward_dir), "ReadSchema")
        assert "sasdate" in read_schema and "output" not in read_schema
