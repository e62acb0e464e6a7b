"""Fault injection helpers that simulate application failure or executor loss at a chosen point."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from warnpanel.sources import keyed_table


@contextmanager
def stopped_at(module, function: str, call: int = 1) -> Iterator[None]:
    """Make the nth call to `function` raise instead of running, and expect the block to fail."""
    original = getattr(module, function)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, function, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def fail_before_commit(call: int = 1):
    """Fail the nth upsert after its rows are written but before the commit makes them visible."""
    return stopped_at(keyed_table, "write_text", call)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks held by a local session's executors."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def executors_lost_between_steps(spark: SparkSession) -> Iterator[None]:
    """Call `simulate_executor_loss` after each action that writes or collects a result."""

    def inject_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "count", "toArrow"):
            patch.setattr(
                dataframe_cls, name, inject_executor_loss(getattr(dataframe_cls, name))
            )
        patch.setattr(
            DataFrameWriter, "parquet", inject_executor_loss(DataFrameWriter.parquet)
        )
        yield
