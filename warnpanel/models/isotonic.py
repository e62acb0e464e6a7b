"""Isotonic calibration: fit a monotonic step function from predicted probabilities to outcomes.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so each
probability range is pooled in its own task and only the resulting steps are pooled further. Step
values are distinct ratios of row counts, so n rows yield fewer than about n^(2/3) steps. MLlib's
``IsotonicRegression`` fits one function per call and runs its final pass on a single machine.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnpanel.operators.blocks import BLOCK, BlockLayout
from warnpanel.operators.joins import LookupTable

_BLOCKS_PER_MERGE = 128
_CELLS_PER_LOG_ODDS = 64
_MIN_ODDS = 1e-16


def fit_calibration(
    rows: DataFrame, keys: Sequence[str], probability_col: str, label: str
) -> DataFrame:
    """Fit an isotonic calibration per key and return its steps.

    Probabilities from ``lower`` (inclusive) to ``upper`` (exclusive) map to
    ``calibrated_probability``. The steps cover the real line, so they also apply to new forecasts.
    """
    scored_df = rows.select(*keys, F.col(probability_col).alias("start"), label)
    layout = BlockLayout.of(scored_df, keys, ["start"])
    steps = layout.assign(
        scored_df.groupBy(*keys, "start").agg(
            F.sum(label).alias("hits"), F.count("*").alias("rows")
        )
    )
    steps = steps.groupBy(*keys, BLOCK).applyInArrow(
        _pool_adjacent_violators, steps.schema
    )
    if len(layout.starts) > 2 * _BLOCKS_PER_MERGE:
        coarsened_df = steps.withColumn(
            BLOCK, F.col(BLOCK) - F.col(BLOCK) % _BLOCKS_PER_MERGE
        )
        steps = coarsened_df.groupBy(*keys, BLOCK).applyInArrow(
            _pool_adjacent_violators, steps.schema
        )
    steps = steps.groupBy(*keys).applyInArrow(_pool_adjacent_violators, steps.schema)

    window = Window.partitionBy(*keys).orderBy("start")
    is_first = F.row_number().over(window) == 1
    return steps.select(
        *keys,
        F.when(is_first, -np.inf).otherwise(F.col("start")).alias("lower"),
        F.lead("start", default=np.inf).over(window).alias("upper"),
        (F.col("hits") / F.col("rows")).alias("calibrated_probability"),
    )


def apply_calibration(
    rows: DataFrame,
    steps: DataFrame,
    keys: Sequence[str],
    probability_col: str,
    row_id: str,
) -> DataFrame:
    """Add ``calibrated_probability`` to the rows whose key has calibration steps.

    Each step is exploded into the cells it overlaps on a fixed grid. This turns the range join into
    an equi-join in which a row matches only the few steps in its own cell.
    """
    cells = F.sequence(_grid_cell(F.col("lower")), _grid_cell(F.col("upper")))
    step_lookup = LookupTable(
        steps.withColumn("_cell", F.explode(cells)), [*keys, "_cell"], row_bytes=128
    )
    probability = F.col(probability_col)
    return (
        step_lookup.join_to(rows.withColumn("_cell", _grid_cell(probability)), [row_id])
        .filter((F.col("lower") <= probability) & (probability < F.col("upper")))
        .select(*rows.columns, "calibrated_probability")
    )


def _grid_cell(probability: Column) -> Column:
    """Bin a probability on a uniform log-odds grid, finest near 0 and 1 where values cluster."""
    clipped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), probability))
    log_odds = F.log((clipped + _MIN_ODDS) / (1 - clipped + _MIN_ODDS))
    return F.floor(log_odds * _CELLS_PER_LOG_ODDS)


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until ``hits / rows`` is strictly increasing in ``start``."""
    steps = steps.sort_by("start")
    hits = steps["hits"].to_numpy()
    rows = steps["rows"].to_numpy()
    run_starts = np.flatnonzero(np.diff(hits / rows, prepend=-1.0) > 0)
    runs = np.stack(
        [
            run_starts,
            np.add.reduceat(hits, run_starts),
            np.add.reduceat(rows, run_starts),
        ]
    )

    pooled: list[tuple[int, int, int]] = []
    for run_start, run_hits, run_rows in zip(*runs.tolist()):
        while pooled and pooled[-1][1] * run_rows >= run_hits * pooled[-1][2]:
            run_start, prev_hits, prev_rows = pooled.pop()
            run_hits = run_hits + prev_hits
            run_rows = run_rows + prev_rows
        pooled.append((run_start, run_hits, run_rows))

    pooled_starts, pooled_hits, pooled_rows = map(pa.array, zip(*pooled))
    pooled_steps = steps.take(pooled_starts)
    columns = dict(zip(pooled_steps.column_names, pooled_steps.columns))
    return pa.table(columns | {"hits": pooled_hits, "rows": pooled_rows})
