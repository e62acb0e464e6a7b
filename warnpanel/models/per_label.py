"""Fit one logistic regression for each of a few labels, sharing passes over the same rows.

The rows stay distributed, cached as matrices. Each pass sends the current coefficients to every
task and tree-aggregates the resulting derivatives. Their size depends only on the number of
indicators, and the driver collects a bounded number of them regardless of the task count.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.models import newton
from warnpanel.models.logistic_table import build_model_table
from warnpanel.session import cached, temporary_setting

_TASKS_PER_MERGE = 32
# Spark counts a block as one row, so only a byte limit bounds a batch's memory use in a worker.
_BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_SCHEMA = "rows INT, features BINARY, labels BINARY"
_SUMMARY_SCHEMA = "model_id BIGINT, lane BIGINT, summary BINARY"

_Fits = dict[int, dict]


def fit_per_label(rows: DataFrame, labels: Sequence[Column]) -> DataFrame:
    """Fit an unpenalised model of each label on ``indicators``.

    Each model is trained on the rows where its label is 0 or 1, not null. Returns a model table
    (see `build_model_table`) whose ``model_id`` is the label's index. An all-null label has no model.
    """
    packed_df = (
        rows.select("indicators", F.array(*labels).cast("array<int>").alias("labels"))
        .mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        .withColumn("lane", F.spark_partition_id())
    )
    active_fits = {model_id: {"model_id": model_id} for model_id in range(len(labels))}
    finished_fits = []
    batch_size_limit = temporary_setting(
        rows.sparkSession, _BATCH_SETTING, _BATCH_BYTES
    )
    with batch_size_limit, cached(packed_df) as blocks_df:
        num_buckets = 1 + blocks_df.agg(F.zeroifnull(F.max("lane"))).first()[0]
        while active_fits:
            summaries = _aggregate_summaries(active_fits, blocks_df, num_buckets)
            fits = [
                newton.update_fit(active_fits[model_id], summaries[model_id])
                for model_id in summaries
            ]
            finished_fits += [fit for fit in fits if fit["done"]]
            active_fits = {fit["model_id"]: fit for fit in fits if not fit["done"]}
    fits_table = pa.Table.from_pylist(finished_fits, newton.FIT_SCHEMA)
    return build_model_table(rows.sparkSession.createDataFrame(fits_table))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = ([as_matrix(column).tobytes()] for column in batch.columns)
        num_rows = pa.array([batch.num_rows], pa.int32())
        yield pa.record_batch(
            {"rows": num_rows, "features": features, "labels": labels}
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's ``lane``, features and labels. Matrices are zero-copy views of the batch."""
    for batch in batches:
        for block_index, num_rows in enumerate(batch["rows"].to_pylist()):
            features, labels = (
                np.frombuffer(batch[name][block_index].as_buffer()).reshape(
                    num_rows, -1
                )
                for name in ("features", "labels")
            )
            yield batch["lane"][block_index].as_py(), features, labels


def _aggregate_summaries(
    fits: _Fits, blocks_df: DataFrame, num_buckets: int
) -> dict[int, np.ndarray]:
    """Run one pass: summarise each task's blocks, then tree-aggregate adjacent ``lane`` buckets."""

    def merge_bucket(key: tuple, lane: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _serialise_summaries(
                _merge_by_model(fits, _deserialise_summaries(lane)), key[1].as_py()
            )
        )

    summaries_df = blocks_df.mapInArrow(partial(_summarise_task, fits), _SUMMARY_SCHEMA)
    while num_buckets > _TASKS_PER_MERGE:
        num_buckets = math.ceil(num_buckets / _TASKS_PER_MERGE)
        coarsened_df = summaries_df.withColumn(
            "lane", F.expr(f"lane div {_TASKS_PER_MERGE}")
        )
        summaries_df = coarsened_df.groupBy("model_id", "lane").applyInArrow(
            merge_bucket, _SUMMARY_SCHEMA
        )
    return _merge_by_model(fits, _deserialise_summaries(summaries_df.toArrow()))


def _summarise_task(
    fits: _Fits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals, lane = {}, 0
    for lane, features, labels in _unpack_blocks(batches):
        block_summaries = [
            (model_id, newton.summarise_block(fit, features, labels[:, model_id]))
            for model_id, fit in fits.items()
            if not np.isnan(labels[:, model_id]).all()
        ]
        totals = _merge_by_model(fits, [*totals.items(), *block_summaries])
    yield from _serialise_summaries(totals, lane)


def _merge_by_model(
    fits: _Fits, summaries: Iterable[tuple[int, np.ndarray]]
) -> dict[int, np.ndarray]:
    totals = {}
    for model_id, summary in summaries:
        previous = [totals[model_id]] if model_id in totals else []
        totals[model_id] = newton.merge(fits[model_id], [*previous, summary])
    return totals


def _serialise_summaries(
    totals: dict[int, np.ndarray], lane: int
) -> list[pa.RecordBatch]:
    return [
        pa.record_batch(
            {"model_id": [model_id], "lane": [lane], "summary": [total.tobytes()]}
        )
        for model_id, total in totals.items()
    ]


def _deserialise_summaries(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    summaries = (np.frombuffer(value.as_buffer()) for value in rows["summary"])
    return zip(rows["model_id"].to_pylist(), summaries)
