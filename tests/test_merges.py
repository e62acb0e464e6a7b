"""Test that upserts are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.stops import fail_before_commit
from warnpanel import jobs
from warnpanel.plans.inputs import read_flags, read_panel
from warnpanel.plans.preparation.refresh import LabelledPanel
from warnpanel.plans.preparation.revisions import RevisedPanel, parse_revisions
from warnpanel.sources.keyed_table import KeyedTable
from warnpanel.sources.tables import read_table

SCHEMA = "key INT, value BIGINT"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value"))


@pytest.mark.parametrize(
    ("combine", "expected"), [(None, {0: 5, 1: 4, 2: 5}), (add_up, {0: 15, 1: 6, 2: 9})]
)
def test_upsert_combines_versions_across_compactions_and_replays(
    spark, output, combine, expected
):
    table = KeyedTable(spark, output, SCHEMA, ["key"], combine, max_layers=3)
    for version in (1, 2, 2, 3, 4, 4, 5):
        rows = [(0, version), (1 + version % 2, version)]
        table.upsert(spark.createDataFrame(rows, SCHEMA), version)
    assert dict(table.read().collect()) == expected
    assert len(table.unused_folders()) == 3


def test_small_upserts_do_not_rewrite_large_layer_until_rebucketing(spark, output):
    def open_table(num_buckets: int) -> KeyedTable:
        schema = "key BIGINT, area_id BIGINT, value INT"
        return KeyedTable(
            spark, output, schema, ["key"], buckets=num_buckets, max_layers=2
        )

    def make_batch(count: int, value: int):
        return spark.range(count).selectExpr(
            "id AS key", "id % 50 AS area_id", f"{value} AS value"
        )

    open_table(2).upsert(make_batch(1_000, 0))
    base_files = set(open_table(2).read().inputFiles())
    for value in (1, 2, 3):
        open_table(2).upsert(make_batch(1, value))
    current_files = set(open_table(2).read().inputFiles())
    assert base_files < current_files and len(current_files - base_files) == 1

    open_table(8).upsert(make_batch(0, 0))
    assert (
        len({Path(file).parent.name for file in open_table(8).read().inputFiles()}) == 8
    )
    assert open_table(8).read().agg(F.count("*"), F.sum("value")).first() == (1_000, 3)


@pytest.mark.parametrize(
    "job", [jobs.merge_indicator_revisions, jobs.refresh_labelled_months]
)
def test_rerun_is_idempotent_on_failure_and_success(spark, awkward_dir, output, job):
    def read_commits() -> dict:
        return {
            path: path.read_text() for path in Path(output).glob("*/_commits/*/[0-9]*")
        }

    initial_rows = job(spark, awkward_dir, output).collect()
    initial_commits = read_commits()
    with fail_before_commit():
        job(spark, awkward_dir, output)
    assert read_commits() == initial_commits
    assert_same_rows(job(spark, awkward_dir, output).collect(), initial_rows)
    (new_commit,) = read_commits().keys() - initial_commits.keys()
    assert new_commit.read_text() == initial_commits[max(initial_commits)]


def test_uncommitted_upsert_is_not_visible_to_readers(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["key"], live=F.col("value").isNotNull())
    table.upsert(spark.createDataFrame([(1, 10), (2, 20)], SCHEMA))
    updates_df = spark.createDataFrame([(1, None), (3, 30)], SCHEMA)
    with fail_before_commit():
        table.upsert(updates_df)
    assert dict(table.read().collect()) == {1: 10, 2: 20}
    table.upsert(updates_df)
    assert dict(table.read().collect()) == {2: 20, 3: 30}
    assert dict(table.read(before=1).collect()) == {1: 10, 2: 20}


def test_labelled_panel_preserves_values_across_failures_and_replays(
    spark, awkward_dir, output
):
    panel_df, indicator_names = read_panel(spark, awkward_dir)
    flags_df = read_flags(spark, awkward_dir)
    panel = LabelledPanel(spark, output, indicator_names)
    panel.merge(panel_df.filter("row_id < 0"), flags_df.filter("flag_id < 0"))
    initial_rows = panel.labelled().collect()
    with fail_before_commit():
        panel.merge(panel_df, flags_df)
    assert_same_rows(panel.labelled().collect(), initial_rows)

    panel.merge(panel_df, flags_df)
    merged_rows = panel.labelled().collect()
    panel.merge(panel_df, flags_df)
    assert_same_rows(panel.labelled().collect(), merged_rows)
    values = dict(
        jobs.clean_indicator_panel(spark, awkward_dir)["row_id", "indicators"].collect()
    )
    assert len(merged_rows) > len(initial_rows)
    assert_same_rows(
        [(row.row_id, [row[name] for name in indicator_names]) for row in merged_rows],
        [(row.row_id, values[row.row_id]) for row in merged_rows],
    )


def test_revision_merge_is_order_independent_and_idempotent(spark, awkward_dir, output):
    panel_df, names = read_panel(spark, awkward_dir)
    parsed_df = parse_revisions(
        read_table(spark, awkward_dir, "indicator_revisions"), names
    )
    revisions_df = parsed_df.filter("reason IS NULL")
    is_recent = F.year("published_at") == 2025
    panel = RevisedPanel(spark, output, names)
    panel.merge(panel_df.filter("row_id < 0"), revisions_df.filter(is_recent))
    with fail_before_commit():
        panel.merge(panel_df, revisions_df)
    panel.merge(panel_df.filter("row_id >= 0"), revisions_df.filter(~is_recent))
    panel.merge(panel_df.filter("row_id < 0"), revisions_df.filter(~is_recent))
    result = panel.read().select(
        "area_id", "date", "row_id", F.size("revised"), "indicators"
    )
    assert_same_rows(
        result.collect(), jobs.merge_indicator_revisions(spark, awkward_dir).collect()
    )
