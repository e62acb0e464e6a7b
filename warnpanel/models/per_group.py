"""Fit one logistic regression per group, for any number and size of groups.

A small group is fitted within a single task. Larger groups are split into task-sized pieces and
trained together: each pass sums the derivatives per piece, and only those partial sums are
shuffled. Fit state is kept in a DataFrame, so the number of models is not limited by one machine.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from warnpanel.functions.arrow import as_matrix
from warnpanel.models import newton
from warnpanel.models.logistic_table import build_model_lookup, build_model_table
from warnpanel.session import shuffle_partitions
from warnpanel.sources.storage import materialize, materialize_columns

# About 20 MB with 126 indicators.
MAX_TASK_ROWS = 20_000

# Spark sends rows to Python in batches, so each row (one packed block) must stay small.
_BLOCK_ROWS = 1_024
_PIECES_PER_MERGE = 1_024
_FIT_SCHEMA = from_arrow_schema(newton.FIT_SCHEMA)
_BLOCK_SCHEMA = "model_id BIGINT, piece BIGINT, features BINARY, labels BINARY"
_SUMMARY_SCHEMA = "model_id BIGINT, lane BIGINT, summary BINARY"


def fit_per_group(rows: DataFrame, num_features: int, penalty: float) -> DataFrame:
    """Fit ``label`` on the ``num_features`` ``indicators`` for each ``model_id``.

    ``rows`` must also have a unique ``row_id`` and ``group_rows``, the row count of its group. Each
    model imputes missing values with its group's finite means and scales by its standard
    deviations. Returns a model table (see `build_model_table`).
    """

    def fit_small_group(key: tuple, table: pa.Table) -> pa.Table:
        features, labels = _to_matrices(table)
        fit = {"model_id": key[0].as_py(), "done": False}
        while not fit["done"]:
            fit = newton.update_fit(
                fit, newton.summarise_block(fit, features, labels), penalty
            )
        return pa.Table.from_pylist([fit], newton.FIT_SCHEMA)

    num_pieces = F.ceil(F.col("group_rows") / MAX_TASK_ROWS)
    piece = F.pmod(F.xxhash64("row_id"), num_pieces).alias("piece")
    small_df = rows.where(num_pieces == 1).select("model_id", "indicators", "label")
    large_df = rows.where(num_pieces > 1).select(
        "model_id", piece, "indicators", "label"
    )
    # An explicit partition count stops Spark from coalescing partitions because the input is small.
    num_partitions = shuffle_partitions(rows.sparkSession)
    by_model = small_df.repartition(num_partitions, "model_id").groupBy("model_id")
    fits_df = by_model.applyInArrow(fit_small_group, _FIT_SCHEMA)
    if not large_df.isEmpty():
        by_piece = large_df.repartition(num_partitions, "model_id", "piece").groupBy(
            "model_id", "piece"
        )
        blocks_df = materialize(by_piece.applyInArrow(_pack_blocks, _BLOCK_SCHEMA))
        fits_df = fits_df.unionByName(
            _fit_distributed(blocks_df, num_features, penalty)
        )
    return build_model_table(fits_df)


def _fit_distributed(
    blocks_df: DataFrame, num_features: int, penalty: float
) -> DataFrame:
    def update_group_fit(fit: pa.Table, summaries: pa.Table) -> pa.Table:
        (state,) = fit.to_pylist()
        if summaries.num_rows:
            state = newton.update_fit(
                state, _merge_summaries(state, summaries), penalty
            )
        return pa.Table.from_pylist([state], newton.FIT_SCHEMA)

    fits_df = materialize(
        blocks_df.groupBy("model_id").agg(F.max("piece").alias("last_piece"))
    )
    needs_preaggregation = not fits_df.where(
        F.col("last_piece") >= _PIECES_PER_MERGE
    ).isEmpty()
    active_fits = build_model_lookup(fits_df, "model_id", num_features)
    while active_fits.size:
        summaries_df = active_fits.join_to(blocks_df, ["piece"]).mapInArrow(
            _summarise_batches, _SUMMARY_SCHEMA
        )
        if needs_preaggregation:
            # All fits are on the same pass, so any one of them determines the merge function.
            summaries_df = _preaggregate_summaries(
                summaries_df, active_fits.table.first().asDict()
            )
        cogrouped = fits_df.groupBy("model_id").cogroup(
            summaries_df.groupBy("model_id")
        )
        # A checkpoint would retain Spark's size estimate, which is squared on every pass.
        fits_df = materialize_columns(
            cogrouped.applyInArrow(update_group_fit, _FIT_SCHEMA)
        )
        active_fits = build_model_lookup(
            fits_df.where(~F.col("done")), "model_id", num_features
        )
    return fits_df


def _to_matrices(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return as_matrix(rows["indicators"]), rows["label"].to_numpy().astype(float)


def _pack_blocks(piece: pa.Table) -> pa.Table:
    """Pack rows into binary matrices, so that a pass copies memory instead of converting values."""
    starts = range(0, piece.num_rows, _BLOCK_ROWS)
    features, labels = zip(
        *(_to_matrices(piece.slice(start, _BLOCK_ROWS)) for start in starts)
    )
    return (
        piece.select(["model_id", "piece"])
        .take(list(starts))
        .append_column("features", [[block.tobytes() for block in features]])
        .append_column("labels", [[block.tobytes() for block in labels]])
    )


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary per consecutive run of a piece's blocks, each joined to its group's fit."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for (model_id, piece), piece_blocks in groupby(
        blocks, itemgetter("model_id", "piece")
    ):
        run = list(piece_blocks)
        features, labels = (
            np.frombuffer(b"".join(block[name] for block in run))
            for name in ("features", "labels")
        )
        summary = newton.summarise_block(
            run[0], features.reshape(len(labels), -1), labels
        ).tobytes()
        lane = piece // _PIECES_PER_MERGE
        yield pa.record_batch(
            {"model_id": [model_id], "lane": [lane], "summary": [summary]}
        )


def _preaggregate_summaries(summaries_df: DataFrame, fit: dict) -> DataFrame:
    """Merge summaries per bucket (``lane``), for groups with too many pieces for one task."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        merged = [[_merge_summaries(fit, bucket).tobytes()]]
        return bucket.select(["model_id", "lane"])[:1].append_column("summary", merged)

    return summaries_df.groupBy("model_id", "lane").applyInArrow(
        merge_bucket, _SUMMARY_SCHEMA
    )


def _merge_summaries(fit: dict, summaries: pa.Table) -> np.ndarray:
    return newton.merge(
        fit, (np.frombuffer(value.as_buffer()) for value in summaries["summary"])
    )
