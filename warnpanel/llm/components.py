"""Distributed connected components over row keys. No component has to fit in one task's memory."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warnpanel.operators.joins import join_aggregate, shuffled
from warnpanel.sources.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``input_edges`` has two columns of any sortable type. Large-star and small-star steps (Kiveris
    et al., 2014) alternate until the graph is a star forest. The iteration count is roughly
    logarithmic in the longest path. Each iteration is checkpointed to the shared directory.
    """
    pairs = input_edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def add_component_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. Isolated nodes are their own root."""
    joined = df.join(shuffled(components), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def find_local_roots(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, using union-find within a task.

    One edge from each row to its root preserves the connectivity of the input edges.
    """
    roots = np.arange(num_rows)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("smallest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).count() == 0
