"""Inference with pretrained models stored as tables of coefficients or tree nodes."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.functions.columns import array_literal
from warnpanel.functions.numbers import finite
from warnpanel.sources.tables import collect_fixed_table

_TERMS_TYPE = """ARRAY<STRUCT<
    term: STRING, position: INT, fill_value: DOUBLE, std_dev: DOUBLE, weight: DOUBLE>>"""
# Rows per forest traversal, sized to fit in the CPU cache.
_CHUNK_ROWS = 256


@dataclass(frozen=True)
class StoredLogistic:
    """A logistic regression model evaluated as Spark expressions over the ``indicators`` array."""

    terms: Column

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, names: Sequence[str]
    ) -> "StoredLogistic":
        """Load ``logistic_terms`` and match the terms to indicators by name.

        Terms with no matching indicator, such as the intercept, always use their fill value. Terms
        with zero standard deviation were constant in training and are dropped.
        """
        positions = {name: position for position, name in enumerate(names)}
        terms = [
            row.asDict() | {"position": positions.get(row.term)}
            for row in sorted(collect_fixed_table(spark, data_dir, "logistic_terms"))
            if row.std_dev != 0
        ]
        return cls(array_literal(terms, _TERMS_TYPE))

    def log_odds(self) -> Column:
        """Return the log-odds: the sum of ``weight * value / std_dev`` over all terms."""
        return F.aggregate(
            self.terms,
            F.lit(0.0),
            lambda acc, term: acc
            + term["weight"] * _imputed_value(term) / term["std_dev"],
        )

    def strongest_terms(self, top_n: int) -> Column:
        """Return the terms that most increase the log-odds relative to an all-missing row.

        The result is an array of up to ``top_n`` ``(indicator_name, value, contribution)`` structs,
        sorted by descending contribution with ties broken by name.
        """

        def to_sort_key(term: Column) -> Column:
            neg_contribution = (
                term["weight"]
                * (term["fill_value"] - _imputed_value(term))
                / term["std_dev"]
            )
            return F.struct(
                neg_contribution.alias("fall"),
                term["term"].alias("name"),
                term["position"].alias("position"),
            )

        def to_output_struct(term: Column) -> Column:
            return F.struct(
                term["name"].alias("indicator_name"),
                F.get("indicators", term["position"]).alias("value"),
                (-term["fall"]).alias("contribution"),
            )

        positive_terms = F.filter(
            F.transform(self.terms, to_sort_key), lambda term: term["fall"] < 0
        )
        return F.transform(
            F.slice(F.sort_array(positive_terms), 1, top_n), to_output_struct
        )


def stored_forest_probability(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> Column:
    """Score ``indicators`` with each tree in ``forest_nodes`` and return the mean probability.

    Finite values at or below the threshold go left; all others, including missing values, go right.
    Traversal stops at a node that has no split or lacks the required child. Ten thousand nested
    ``CASE`` branches would not compile, so each batch traverses all trees at once in NumPy.
    """
    nodes = collect_fixed_table(spark, data_dir, "forest_nodes")
    forest = spark.sparkContext.broadcast(_build_node_arrays(nodes, names))

    @F.arrow_udf("double")
    def forest_probability(indicators: pa.Array) -> pa.Array:
        features = as_matrix(indicators)
        # The extra last column is a NaN placeholder for indicators missing from the table.
        padded = np.full((len(features), features.shape[1] + 1), np.nan)
        np.copyto(padded[:, :-1], features, where=np.isfinite(features))
        chunks = np.split(padded, range(_CHUNK_ROWS, len(padded), _CHUNK_ROWS))
        return pa.array(
            np.concatenate(
                [_traverse_forest(chunk, **forest.value) for chunk in chunks]
            )
        )

    return forest_probability("indicators")


def _imputed_value(term: Column) -> Column:
    return F.coalesce(finite(F.get("indicators", term["position"])), term["fill_value"])


def _build_node_arrays(nodes: Sequence[Row], names: Sequence[str]) -> dict:
    """Flatten the forest into parallel arrays, encoding leaves and absent children as self-loops."""
    nodes = sorted(nodes, key=lambda node: (node.tree_no, node.node_no))
    node_indices = {
        (node.tree_no, node.node_no): index for index, node in enumerate(nodes)
    }
    roots = [index for (_, node_no), index in node_indices.items() if node_no == 1]
    if not roots:
        raise ValueError("forest_nodes holds no tree.")
    positions = {name: position for position, name in enumerate(names)}
    children = []
    columns = []
    thresholds = []
    shares = []
    for index, (tree_no, node_no, name, threshold, share) in enumerate(nodes):
        has_split = name is not None and threshold is not None
        for child_no in (2 * node_no + 1, 2 * node_no):
            children.append(
                node_indices.get((tree_no, child_no), index) if has_split else index
            )
        columns.append(positions.get(name, len(names)))
        thresholds.append(threshold if has_split else math.nan)
        shares.append(share)
    return {
        "roots": np.array(roots),
        "children": np.array(children),
        "columns": np.array(columns),
        "thresholds": np.array(thresholds),
        "shares": np.array(shares),
        "depth": max(node_no for _, node_no in node_indices).bit_length() - 1,
    }


def _traverse_forest(
    features: np.ndarray, roots, children, columns, thresholds, shares, depth
) -> np.ndarray:
    nodes = np.broadcast_to(roots, (len(features), len(roots)))
    for _ in range(depth):
        goes_left = (
            np.take_along_axis(features, columns[nodes], axis=1) <= thresholds[nodes]
        )
        nodes = children[2 * nodes + goes_left]
    return shares[nodes].mean(axis=1)
