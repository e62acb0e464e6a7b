"""Score a random forest at several depths by truncating a single deep forest.

Trees grow level by level, from samples and random draws that do not depend on the depth limit. A
forest truncated at a given depth is therefore identical to one trained with that maximum depth.
"""

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.models.as_tables import read_saved_nodes
from warnpanel.models.pipelines import Forecaster


def score_at_depths(
    model: Forecaster, df: DataFrame, depths: Sequence[int], *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``max_depth`` and ``prob_recession`` for each row and depth.

    Depths must not exceed the forest's maximum depth. Each tree is traversed once per row, since
    the leaf determines which node the row would reach at any shallower depth.
    """
    forest, spark = model.classifier, df.sparkSession
    if max(depths) > forest.getMaxDepth():
        raise ValueError(f"The forest was only fitted to depth {forest.getMaxDepth()}.")
    nodes = sorted(
        read_saved_nodes(spark, model).collect(), key=attrgetter("treeID", "id")
    )
    trees = (list(tree) for _, tree in groupby(nodes, attrgetter("treeID")))
    votes = spark.sparkContext.broadcast(
        [_compute_leaf_votes(tree, depths) for tree in trees]
    )

    @F.arrow_udf("array<double>")
    def predict_proba(leaves: pa.Array) -> pa.Array:
        leaf_indices = as_matrix(leaves).astype(int).T
        totals = sum(
            tree_votes[leaf] for tree_votes, leaf in zip(votes.value, leaf_indices)
        )
        probabilities = totals[..., 1] / totals.sum(axis=-1)
        offsets = np.arange(len(probabilities) + 1, dtype=np.int32) * len(depths)
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    leaves_df = model.pipeline.transform(df, {forest.leafCol: "_leaves"})
    prob_by_depth = F.map_from_arrays(
        F.lit(list(depths)), predict_proba(vector_to_array("_leaves"))
    )
    return leaves_df.select(
        *keep_cols, F.explode_outer(prob_by_depth).alias("max_depth", "prob_recession")
    )


def _compute_leaf_votes(tree: Sequence[Row], depths: Sequence[int]) -> np.ndarray:
    """Return the truncated tree's class probabilities, indexed by original leaf, depth and class."""
    counts = np.array([[*node.impurityStats, 0.0][:2] for node in tree])
    totals = counts.sum(axis=1, keepdims=True)
    probabilities = np.divide(
        counts, totals, out=np.zeros_like(counts), where=totals > 0
    )
    return np.stack(
        [probabilities[_map_leaves_to_ancestors(tree, 0, depth)] for depth in depths],
        axis=1,
    )


def _map_leaves_to_ancestors(tree: Sequence[Row], root: int, depth: int) -> list[int]:
    """Map each leaf under ``root``, left to right, to its node in the subtree pruned to ``depth``."""
    if tree[root].leftChild < 0:
        return [root]
    children = tree[root].leftChild, tree[root].rightChild
    mapped_nodes = [
        node
        for child in children
        for node in _map_leaves_to_ancestors(tree, child, depth - 1)
    ]
    # MLlib merges the leaves of a branch if they all predict the same class.
    if depth <= 0 or len({tree[node].prediction for node in mapped_nodes}) == 1:
        return [root] * len(mapped_nodes)
    return mapped_nodes
