"""Tests that shuffle file cleanup applies only within ``shuffles_released``."""

import time
from pathlib import Path

import pytest

from warnpanel.session import shuffles_released
from warnpanel.sources.storage import materialize_columns


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_materialized_result_is_readable_after_shuffle_cleanup(spark):
    initial_files = list_shuffle_files(spark)
    with shuffles_released(spark):
        materialized_df = materialize_columns(spark.range(1_000).repartition("id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - initial_files

    repartitioned_df = materialized_df.repartition("id")
    assert sorted(row.id for row in repartitioned_df.collect()) == list(range(1_000))
    assert list_shuffle_files(spark) - initial_files


def test_cleanup_config_is_restored_on_error(spark):
    with pytest.raises(KeyError), shuffles_released(spark):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
