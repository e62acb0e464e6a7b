"""Tests that distributed operators match their single-task equivalents and handle key skew."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_same_rows
from tests.plans import get_physical_plan
from tests.tables import month
from warnpanel.operators import blocks, joins
from warnpanel.operators.blocks import BLOCK, BlockLayout
from warnpanel.operators.correlation import pairwise_correlations
from warnpanel.operators.imputation import column_means
from warnpanel.operators.joins import LookupTable, join_many_to_many, join_aggregate
from warnpanel.operators.monthly import FlagLookup, get_future_flags
from warnpanel.operators.panel import melt, melt_columns, pack, unpack_indicators
from warnpanel.operators.ranking import estimated_roc_areas, roc_areas
from warnpanel.operators.series import (
    join_sorted,
    with_lead,
    with_row_numbers,
    with_running_totals,
)
from warnpanel.operators.split import split_by_time

NUM_ROWS = 6_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed rows: a third have a null key, a third have key 1, and a third share one ``time``."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id % 200 END AS key",
        "if(id % 9 < 3, 50, pmod(hash(id), 100)) AS time",
        "if(id % 11 = 0, NULL, pmod(hash(id, 1), 7)) AS value",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE so that small partitions are not coalesced and skew can be measured."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def max_partition_fraction(df) -> float:
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(skewed, keys):
    df = skewed.fillna(0, "value")
    window = Window.partitionBy(*keys)
    ordered_window = window.orderBy("time", "id")
    layout = BlockLayout.of(df, keys, ["time", "id"])
    result = with_running_totals(with_row_numbers(df, layout), layout, "value")
    expected = df.select(
        "id",
        F.row_number().over(ordered_window),
        F.count("*").over(window),
        F.sum("value").over(ordered_window),
        F.sum("value").over(window),
    )
    actual = result.select(
        "id", "row_no", "series_rows", "running_value", "total_value"
    )
    assert len(layout.starts) > 8
    assert_same_rows(actual.collect(), expected.collect())


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("steps", [1, 3, 12])
def test_lead_spans_blocks_smaller_than_offset(skewed, keys, steps, monkeypatch):
    monkeypatch.setattr(blocks, "_MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(blocks, "_SAMPLES_PER_BLOCK", 1)
    df = skewed.where("id < 300")
    layout = BlockLayout.of(df, keys, ["time", "id"])
    result = with_lead(df, layout, F.col("value"), steps, "ahead").select("id", "ahead")
    expected_lead = F.lead("value", steps).over(
        Window.partitionBy(*keys).orderBy("time", "id")
    )
    assert_same_rows(result.collect(), df.select("id", expected_lead).collect())


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_skewed_series_are_balanced_across_partitions(skewed, keys, fixed_partitions):
    layout = BlockLayout.of(skewed, keys, ["time", "id"])
    assert max_partition_fraction(with_row_numbers(skewed, layout)) < 0.25


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("count", [2_000, 20_000])
def test_block_size_stays_bounded_as_input_grows(spark, keys, count, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    monkeypatch.setattr(blocks, "_MAX_RANGES", 16)
    df = spark.range(count).selectExpr("id", "id % 3 AS key", "hash(id) % 100 AS time")
    layout = BlockLayout.of(df, keys, ["time", "id"])
    assert len(layout.starts) < 25
    assert layout.assign(df).groupBy(BLOCK).count().agg(F.max("count")).first()[0] < 200

    result = with_lead(with_row_numbers(df, layout), layout, F.col("id"), 3, "ahead")
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = df.select(
        "id", F.row_number().over(window), F.lead("id", 3).over(window)
    )
    assert sorted(result.select("id", "row_no", "ahead").collect()) == sorted(
        expected.collect()
    )


def test_many_to_many_join_splits_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_GRID_SIDE_ROWS", 16)
    left = spark.range(300).selectExpr("if(id < 200, 0, id) AS key", "id AS a")
    right = spark.range(250).selectExpr("if(id < 150, 0, id) AS key", "id AS b")
    pairs = join_many_to_many(left, right, ["key"], "a", "b")
    assert sorted(pairs.collect()) == sorted(left.join(right, "key").collect())
    assert max_partition_fraction(pairs) < 0.25


def test_aqe_splits_hot_key_in_join_aggregate(spark):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert max_partition_fraction(joined) < 0.25


def test_join_sorted_orders_output_with_one_shuffle_per_side(spark, skewed):
    wide_df = spark.range(100).selectExpr("int(id) AS time", "repeat('x', 50) AS cells")
    joined = join_sorted(skewed, wide_df, ["time"], "id")
    assert (
        joined.collect() == skewed.join(wide_df, "time").orderBy("time", "id").collect()
    )
    assert get_physical_plan(joined).count(") Exchange") == 2


def test_block_assignment_is_independent_of_input_partitioning(skewed):
    layout = BlockLayout.of(skewed, ["key"], ["time", "id"])
    first, second = (
        layout.assign(skewed.repartition(n)).select("id", BLOCK) for n in (2, 7)
    )
    assert_same_rows(first.collect(), second.collect())


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_large_lookup_salts_hot_keys(
    spark, skewed, key_type, monkeypatch, fixed_partitions
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    lookup_df = spark.range(150).selectExpr(
        f"{key_type}(id % 100) AS key", "id AS found"
    )
    joined = LookupTable(lookup_df, ["key"]).join_to(skewed, ["id"], "left")
    assert_same_rows(joined.collect(), skewed.join(lookup_df, "key", "left").collect())
    assert max_partition_fraction(joined) < 0.25


@pytest.mark.parametrize(
    ("rows", "train_rows"), [(0, 0), (1, 0), (5, 4), (161, 128), (805, 644)]
)
def test_time_split_rounds_down_and_splits_within_date_with_sparse_ids(
    spark, rows, train_rows
):
    rng = random.Random(rows)
    outer_ids = [rng.getrandbits(64) - 2**63 for _ in range(5)] + [0, 1, 2]
    keys = [
        (month(rng.randrange(3)), rng.choice(outer_ids), n * n) for n in range(rows)
    ]
    df = spark.createDataFrame(keys, "date date, outer long, inner long")
    split = split_by_time(df, df.columns)
    assert (split.train_rows, split.test_rows) == (train_rows, rows - train_rows)
    assert sorted(df.where(split.is_train).collect()) == sorted(keys)[:train_rows]


def test_roc_auc_handles_ties_clustered_scores_and_single_class(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(2, size=9_000)
    signal = rng.normal(label, 1.5)
    near_zero = 1e-9 * np.exp(signal)
    scores = {"tied": signal.round(), "near 0": near_zero, "near 1": 1 - near_zero}
    groups = [
        pd.DataFrame({"key": key, "score": scores[key], "label": label})
        for key in scores
    ]
    groups.append(pd.DataFrame({"key": "calm", "score": [0.1, 0.2], "label": 0}))
    df = spark.createDataFrame(pd.concat(groups))
    expected = {
        group.key[0]: brute_force.roc_auc(group.label, group.score) for group in groups
    }
    for operator, tolerance in ((roc_areas, 1e-12), (estimated_roc_areas, 0.0025)):
        auc_df = operator(df, ["key"], "score", "label").select("key", "auc")
        assert dict(auc_df.collect()) == pytest.approx(expected, abs=tolerance)


def test_correlations_handle_missing_values_and_large_offset(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(500, 1)) + rng.normal(size=(500, 3))
    values[:, 1] += 1e9
    values[:250, 0], values[:250, 2] = 1e7, np.nan
    df = spark.createDataFrame([(row,) for row in values.tolist()], "row array<double>")
    pairs = pairwise_correlations(df, "row").collect()
    assert len(pairs) == 3
    for a, b, count, correlation in pairs:
        valid = values[np.isfinite(values[:, [a, b]]).all(axis=1)]
        assert count == len(valid)
        assert correlation == pytest.approx(
            np.corrcoef(valid[:, a], valid[:, b])[0, 1], abs=1e-7
        )


def test_mean_of_constant_column_is_exact(spark):
    df = spark.range(1_000).selectExpr("array(0.1D, double(NULL), id) AS indicators")
    assert column_means(df, 3) == [0.1, None, 499.5]


def test_pack_and_melt_preserve_special_character_names_and_column_order(spark):
    names = [f"S&P {i}.`{i}`" for i in range(40)]
    df = spark.createDataFrame([(7, *map(float, range(40)))], ["id", *names])
    packed = pack(df, names)
    assert unpack_indicators(packed, names).toPandas().equals(df.toPandas())
    expected = [(7, position, float(position)) for position in range(40)]
    assert sorted(melt(packed, "id").collect()) == expected
    assert sorted(melt_columns(df, names, "id").collect()) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_flag_lookup_matches_regular_join_for_any_date(
    spark, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(NUM_ROWS).selectExpr(
        "id",
        "nullif(id % 3, 2) AS area_id",
        "if(id % 97 = 0, NULL, date_add(DATE '1967-01-01', int(id div 3))) AS date",
    )
    flags = df.where("pmod(hash(id), 3) = 0").withColumn(
        "recession", F.expr("int(id % 5 = 0)")
    )
    horizons = (0, 1, 12)
    expected = df.join(get_future_flags(flags, horizons), ["area_id", "date"])
    joined = FlagLookup(flags, horizons).join_to(df, ["id"])
    assert sorted(joined.columns) == sorted(expected.columns)
    assert sorted(joined.select(expected.columns).collect()) == sorted(
        expected.collect()
    )
