"""Detect near-duplicate embeddings with an exact metric range join.

On the unit sphere, cosine similarity of at least ``t`` is equivalent to a distance of at most
``r = sqrt(2 - 2t)``. Each label's vectors are partitioned into Voronoi cells by nearest pivot. By
the triangle inequality, a vector can match one in another cell only if that pivot is at most ``2r``
farther than its own, in which case it is replicated to that cell (``_GUEST``). Cells are then
joined independently, with large cells split into tiles.

Vectors within ``r / 2`` of their pivot form the cell's core. They all match each other without
being compared, so a dense cluster takes linear time. The join is exact for any choice of pivots;
they affect only pruning, which saves little for uniformly distributed high-dimensional vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.functions.arrow import as_matrix
from warnpanel.llm.components import (
    connected_components,
    find_local_roots,
    add_component_roots,
)
from warnpanel.llm.rows import KEY_TYPE, quoted_col, id_from_key, row_key
from warnpanel.llm.tiles import TILE_KEYS, replicate_to_tiles, get_tile_side_indices
from warnpanel.operators.joins import join_aggregate, shuffled
from warnpanel.sources.storage import materialize, materialize_columns

MAX_PIVOTS = 1024

# A label with n vectors gets sqrt(n) times this many pivots. More pivots would prune more
# comparisons but replicate vectors to more cells, and replication costs far more than a comparison.
_PIVOTS_PER_ROOT = 1 / 16
_PAIRS_PER_STEP = 1 << 21
# Minimum dimension used for tile sizing, so tiles of short vectors do not hold too many pairs.
_MIN_ROW_VALUES = 64
_PIVOT, _VECTOR = range(2)
_CORE, _RIM, _GUEST = range(3)
# Exceeds any floating-point error in a distance, so pruning never drops a true match.
_DISTANCE_TOLERANCE = 1e-6


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    label_col: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    tile_values: int = 1 << 20,
) -> DataFrame:
    """Cluster near-duplicates and return each row's ID, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if they have the same label and vector dimension and their double-precision
    cosine similarity is at least ``threshold``. ``n_links`` counts the other rows that a row
    matches, ``component_id`` is the smallest ID in its connected component, and ``kept`` is true
    if that is the row's own ID.

    Rows with a null label, or a vector that is null, zero or has a null or non-finite element,
    match nothing. Rows that share an ID are treated as separate vectors, so identical rows match.
    ``tile_values`` is the approximate number of vector elements per tile side and does not affect
    the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine is from -1 to 1")
    vector = quoted_col(vector_col)
    label = quoted_col(label_col) if label_col else F.lit(0)
    blocking_key = F.struct(label.alias("label"), F.size(vector).alias("length"))
    digest = F.struct(F.xxhash64(label, vector), F.xxhash64(F.lit(1), label, vector))
    rows = vectors.select(
        row_key(id_col, label, vector).alias("key"),
        F.when(label.isNotNull() & _is_finite_nonzero(vector), digest).alias("digest"),
        blocking_key.alias("group"),
        vector.alias("vector"),
    )
    nodes = materialize_columns(
        rows.filter(F.col("digest").isNotNull())
        .groupBy("group", "digest", "vector")
        .agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    )

    range_join = _RangeJoin(threshold, tile_values)
    cells = materialize_columns(range_join.place_in_cells(nodes.drop("digest")))
    matches = materialize(
        range_join.links_by_comparison(cells).unionByName(_link_core_members(cells))
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    results = (
        add_component_roots(nodes, connected_components(matches.select("node", "root")))
        .join(shuffled(degrees), "node", "left")
        .select(
            "digest",
            "root",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        )
    )

    row_id = id_from_key(F.col("key"))
    component_id = id_from_key(F.coalesce("root", "key"))
    return rows.join(shuffled(results), "digest", "left").select(
        row_id.alias(id_col),
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        row_id.eqNullSafe(component_id).alias("kept"),
    )


@dataclass(frozen=True)
class _RangeJoin:
    threshold: float
    tile_values: int

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def place_in_cells(self, nodes: DataFrame) -> DataFrame:
        """Assign each node to its nearest pivot's cell and replicate it to candidate cells.

        The cell is added to ``group``, and ``side`` holds the node's role in that cell.
        """
        uniform = F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.lit(2**53)) / 2**53
        count = F.count("*")
        fraction = (
            F.least(F.ceil(F.sqrt(count) * _PIVOTS_PER_ROOT), F.lit(MAX_PIVOTS)) / count
        )
        cutoffs = nodes.groupBy("group").agg(
            F.greatest(fraction, F.min(uniform)).alias("limit")
        )
        pivots = (
            join_aggregate(nodes, cutoffs, ["group"])
            .filter(uniform <= F.col("limit"))
            .drop("limit")
        )
        pivots_and_nodes = materialize(
            pivots.withColumn("side", F.lit(_PIVOT))
        ).unionByName(nodes.withColumn("side", F.lit(_VECTOR)))
        # Keep a label's pivots in a single chunk so that every tile receives all of them.
        row_weight = F.when(F.col("side") == _PIVOT, 1e-9).otherwise(
            MAX_PIVOTS / _PAIRS_PER_STEP
        )
        schema = nodes.select(
            "*", F.lit(0).alias("cell"), F.lit(0).alias("side")
        ).schema
        node_cols = nodes.columns

        def assign_cells(tile: pa.Table) -> pa.Table:
            left, right = get_tile_side_indices(tile)
            members = tile.take(right).select(node_cols)
            rows, cells, sides = self._cells_of(
                members, tile.take(left).sort_by("node")
            )
            assigned = members.take(rows).append_column(
                "cell", pa.array(cells, pa.int32())
            )
            return assigned.append_column("side", pa.array(sides, pa.int32()))

        tiles = replicate_to_tiles(
            pivots_and_nodes, [(_PIVOT, _VECTOR)], row_weight
        ).groupBy(*TILE_KEYS)
        assigned = tiles.applyInArrow(assign_cells, schema.toNullable())
        return assigned.withColumn("group", F.struct("group.*", "cell")).drop("cell")

    def _cells_of(
        self, members: pa.Table, candidate_pivots: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, cell and side of each cell assignment, including replicas."""
        pivots = _to_scaled_matrix(candidate_pivots)
        # Drop pivots close to an earlier one, as they would split a dense cluster across cores.
        pivots = pivots[
            ~np.tril(_unit_vector_distances(pivots, pivots) <= self.radius, -1).any(
                axis=1
            )
        ]
        distances = _unit_vector_distances(_to_scaled_matrix(members), pivots)
        nearest = distances.argmin(axis=1)[:, None]
        min_dist = distances.min(axis=1)[:, None]

        search_radius = self.radius + _DISTANCE_TOLERANCE
        cells = np.arange(len(pivots))
        in_triangle_bound = distances - min_dist <= 2 * search_radius
        inter_pivot_dist = _unit_vector_distances(pivots, pivots)[nearest[:, 0]]
        near_boundary = (
            distances**2 - min_dist**2
            <= 2 * search_radius * inter_pivot_dist + _DISTANCE_TOLERANCE
        )
        # Replicate in only one direction per cell pair, chosen by parity to balance the load.
        is_target = (nearest < cells) == ((nearest + cells) % 2 == 1)
        rows, cells = np.nonzero(
            (cells == nearest) | (is_target & in_triangle_bound & near_boundary)
        )
        primary_side = np.where(
            min_dist[rows, 0] <= self.radius / 2 - _DISTANCE_TOLERANCE, _CORE, _RIM
        )
        return rows, cells, np.where(cells == nearest[rows, 0], primary_side, _GUEST)

    def links_by_comparison(self, cells: DataFrame) -> DataFrame:
        """Return each matched ``node``, its match count (``links``) and its ``root``, per tile."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            (left, right), vectors, count = (
                get_tile_side_indices(tile),
                _to_scaled_matrix(tile),
                len(tile),
            )
            right_vectors = vectors[right]
            copies = tile["copies"].to_numpy()
            sides_differ = not np.array_equal(left, right)
            degrees, roots = np.zeros(count), np.arange(count)
            for batch in np.array_split(
                left, len(left) * len(right) // _PAIRS_PER_STEP + 1
            ):
                a, b = np.nonzero(
                    _cosine_similarities(vectors[batch], right_vectors)
                    >= self.threshold
                )
                is_unique_pair = (batch[a] < right[b]) | sides_differ
                a = batch[a[is_unique_pair]]
                b = right[b[is_unique_pair]]
                degrees += np.bincount(a, copies[b], count) + np.bincount(
                    b, copies[a], count
                )
                roots = find_local_roots(count, roots[a], roots[b])[roots]
            nodes = tile["node"]
            degrees = degrees.astype(np.int64)
            matches = pa.table(
                {"node": nodes, "links": degrees, "root": nodes.take(roots)}
            )
            return matches.filter(degrees > 0)

        side_pairs = [(_RIM, _RIM), (_RIM, _CORE), (_RIM, _GUEST), (_CORE, _GUEST)]
        row_weight = (
            F.greatest("group.length", F.lit(_MIN_ROW_VALUES)) / self.tile_values
        )
        tiles = replicate_to_tiles(cells, side_pairs, row_weight).groupBy(*TILE_KEYS)
        return tiles.applyInArrow(
            compare_tile, f"node {KEY_TYPE}, links long, root {KEY_TYPE}"
        )


def _link_core_members(cells: DataFrame) -> DataFrame:
    members = cells.filter(F.col("side") == _CORE).select("group", "node", "copies")
    cores = members.groupBy("group").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    degree = (F.col("size") - F.col("copies")).alias("links")
    return join_aggregate(members, cores, ["group"]).select("node", degree, "root")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale vectors by powers of two, keeping their squares in range without losing precision."""
    vectors = as_matrix(rows["vector"])
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def _unit_vector_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * _cosine_similarities(left, right), 0))
