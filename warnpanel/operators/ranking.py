"""Exact ranking metrics for binary classification: ROC AUC, curves and distances."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warnpanel.functions.columns import double_array
from warnpanel.functions.numbers import ratio
from warnpanel.operators.blocks import BLOCK, BlockLayout
from warnpanel.operators.series import with_running_totals

# The quantile rank error per class is at most 1 / (2 * 500) + 1 / 10,000, so the total AUC error
# from both classes is below 0.0025.
_QUANTILES = 500
_SKETCH_ACCURACY = 10_000


def threshold_counts(
    rows: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    count: int | None = None,
) -> DataFrame:
    """Compute class counts per key, using each distinct score as a ``threshold``.

    ``positives`` and ``negatives`` count labels 1 and 0 at the threshold, ``tp`` and ``fp`` count
    those at or above it, and ``total_positives`` and ``total_negatives`` are the per-key totals.
    ``count`` is the approximate row count, if known.
    """
    counts_df, layout = _count_per_score(rows, keys, score, label, count)
    cumulative_df = with_running_totals(counts_df, layout, "positives", "negatives")
    return cumulative_df.selectExpr(
        *keys,
        "threshold",
        "positives",
        "negatives",
        "total_positives - running_positives + positives AS tp",
        "total_negatives - running_negatives + negatives AS fp",
        "total_positives",
        "total_negatives",
    )


def area_under_curve() -> Column:
    """Return the ROC ``auc`` aggregate over `threshold_counts`; null if there is only one class."""
    return _auc_from_pairs(
        F.sum(_concordant_pairs(F.col("total_negatives") - F.col("fp")))
    )


def roc_areas(
    rows: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    count: int | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc`` per key.

    AUC is the fraction of (positive, negative) pairs where the positive scores higher, with ties
    counted as half. It is null if there is only one class. Concordant pairs are first counted
    within each block. A block's positives also outrank every negative in lower blocks, so
    cross-block pairs require only the block totals.
    """
    counts_df, layout = _count_per_score(rows, keys, score, label, count)
    block_totals_df = (
        layout.assign(counts_df)
        .withColumn("won", _concordant_pairs(_negatives_before(layout.within_block)))
        .groupBy(*keys, BLOCK)
        .agg(*class_counts(), F.sum("won").alias("won"))
    )
    negatives_below = _negatives_before(Window.partitionBy(*keys).orderBy(BLOCK))
    return (
        block_totals_df.withColumn(
            "won", F.col("won") + F.col("positives").cast("double") * negatives_below
        )
        .groupBy(*keys)
        .agg(*class_counts(), _auc_from_pairs(F.sum("won")))
    )


def estimated_roc_areas(
    rows: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Approximate `roc_areas` to within 0.0025 in one pass that shuffles only quantile sketches.

    Each class is represented by evenly spaced quantiles of its scores. Unlike fixed bins, quantiles
    adapt to the distribution, so the error bound also holds for tightly clustered scores.
    """
    quantile_levels = double_array(
        (index + 0.5) / _QUANTILES for index in range(_QUANTILES)
    )
    quantiles_df = rows.groupBy(*keys, label).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(score, quantile_levels, _SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    is_positive = F.col(label) == 1
    counts_df = (
        quantiles_df.repartition(*keys)
        .withColumn("threshold", F.explode("quantiles"))
        .groupBy(*keys, "threshold")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.max(F.when(is_positive, F.col("rows"))).alias("positive_rows"),
            F.max(F.when(~is_positive, F.col("rows"))).alias("negative_rows"),
        )
    )
    negatives_below = _negatives_before(Window.partitionBy(*keys).orderBy("threshold"))
    return (
        counts_df.withColumn("won", _concordant_pairs(negatives_below))
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.max("positive_rows")).alias("positives"),
            F.zeroifnull(F.max("negative_rows")).alias("negatives"),
            _auc_from_pairs(F.sum("won")),
        )
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that sum ``positives`` and ``negatives``."""
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def _count_per_score(
    rows: DataFrame, keys: Sequence[str], score: str, label: str, count: int | None
) -> tuple[DataFrame, BlockLayout]:
    """Return class counts per key and score, along with their block layout.

    Partial aggregation combines tied scores before the shuffle, so frequent scores cause no skew.
    """
    scores_df = rows.select(*keys, F.col(score).alias("threshold"), label)
    counts_df = scores_df.groupBy(*keys, "threshold").agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    return counts_df, BlockLayout.of(scores_df, keys, ["threshold"], count)


def _negatives_before(window) -> Column:
    return F.zeroifnull(
        F.sum("negatives").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _concordant_pairs(negatives_below: Column) -> Column:
    """Count concordant pairs as a double, since pair counts overflow 64 bits long before row counts."""
    return F.col("positives") * (negatives_below + F.col("negatives") / 2)


def _auc_from_pairs(concordant_pairs: Column) -> Column:
    return ratio(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("auc")
