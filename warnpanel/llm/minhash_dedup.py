"""Near-duplicate detection using circulant MinHash LSH, verified by exact Jaccard similarity.

No step materializes all pairs in a bucket or caps the bucket size:

1. Documents with identical shingle sets are collapsed into a single node.
2. Buckets with the same minimum node (the leader) are merged into one candidate group.
   Near-duplicates that collide in many bands are therefore compared only once or a few times.
3. Groups are split into chunks, and each chunk is verified together with the leader. This resolves
   small groups and connects almost all of a large group of near-duplicates, at linear cost.
4. If a large group still spans several connected components, the nodes outside the largest
   component are compared with the whole group, in tiles of bounded size.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    sliced_udf,
    to_struct_array,
)
from warnpanel.llm.components import (
    connected_components,
    find_local_roots,
    add_component_roots,
)
from warnpanel.llm.rows import (
    KEY_TYPE,
    quoted_col,
    id_from_key,
    select_keyed_texts,
    row_key,
    unused_column_name,
)
from warnpanel.llm.shingles import (
    CirculantMinHash,
    count_shared_shingles,
    build_shingle_sets,
)
from warnpanel.llm.tiles import TILE_KEYS, replicate_to_tiles, get_tile_side_indices
from warnpanel.operators.joins import LookupTable, join_aggregate, shuffled
from warnpanel.sources.storage import materialize, materialize_columns

_NODE_COLUMNS = ["node", "n_shingles"]
_CHUNK_SHINGLES = 1 << 19
# The first pass replicates only leaders, so it can use smaller chunks at no extra cost.
_FIRST_CHUNK_FRACTION = 1 / 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is
    at least ``threshold``. Signatures have up to ``coordinates`` values, banded so that the false
    negative rate is at most ``miss_rate`` at the threshold and far lower above it. Each side of a
    tile holds about ``chunk_rows`` documents; this setting does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 256
    miss_rate: float = 1e-6
    chunk_rows: int = 512

    def is_reached(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, using exact integer math."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's id. Text is split on ASCII whitespace, and only A to Z are lowercased. A text
    shorter than a shingle counts as one shingle; a null or blank text has none and never matches.
    Rows that share an id are treated as separate documents, and identical rows get the same result.
    """
    doc_id = id_from_key(F.col("key"))
    component_id = id_from_key(F.col("root"))
    return _assign_clusters(
        select_keyed_texts(docs, id_col, text_col), similarity
    ).select(
        doc_id.alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each `near_duplicate_classes` cluster."""
    key_col = unused_column_name(docs, "key")
    keyed_df = docs.select(row_key(id_col, quoted_col(text_col)).alias(key_col), "*")
    duplicates = materialize(
        _assign_clusters(select_keyed_texts(docs, id_col, text_col), similarity)
        .groupBy(
            F.col("key").alias(key_col),
            (F.col("key") == F.col("root")).alias("is_root"),
        )
        .count()
        .filter(~F.col("is_root") | (F.col("count") > 1))
    )
    deduped_df = LookupTable(
        duplicates.select(key_col), [key_col], 128, stored=True
    ).join_to(keyed_df, how="left_anti")
    duplicate_roots = LookupTable(
        duplicates.filter("is_root").select(key_col), [key_col], 128, stored=True
    )
    if duplicate_roots.size:
        deduped_df = deduped_df.union(
            duplicate_roots.join_to(keyed_df, how="left_semi").dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def _assign_clusters(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``root`` (the smallest key in its cluster)."""
    signatures = materialize_columns(_compute_signatures(texts, similarity))
    nodes = materialize_columns(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest", "n_shingles")
        .agg(F.min("key").alias("node"), F.first("buckets").alias("buckets"))
    )
    members = materialize(_find_candidate_groups(nodes))
    candidates = LookupTable(members.select("node").distinct(), ["node"], 128)
    candidate_texts = candidates.join_to(
        texts.withColumnRenamed("key", "node"), how="left_semi"
    )
    verifier = _CandidateVerifier(
        materialize_columns(candidate_texts.dropDuplicates(["node"])), similarity
    )

    components = connected_components(verifier.links_within_chunks(members))
    unresolved_df = materialize(
        verifier.undecided_groups(add_component_roots(members, components))
    )
    if unresolved_df.count():
        components = connected_components(
            components.union(verifier.remaining_links(unresolved_df))
        )

    roots = add_component_roots(nodes, components).select("set_digest", "root")
    clustered_df = signatures.join(shuffled(roots), "set_digest", "left")
    return clustered_df.select(
        "key", "n_shingles", F.coalesce("root", "key").alias("root")
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    minhash = CirculantMinHash.for_threshold(
        similarity.threshold, similarity.coordinates, similarity.miss_rate
    )

    def compute_batch_signatures(text_batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(text_batch, similarity.shingle_words)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            set_digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            buckets=list(minhash.buckets(shingle_sets)),
        )

    signature_udf = sliced_udf(
        compute_batch_signatures,
        "n_shingles long, set_digest binary, buckets array<long>",
    )
    return texts.select("key", signature_udf("text").alias("signature")).select(
        "key", "signature.*"
    )


def _find_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, with the bucket's leader as ``group``."""
    node_buckets = nodes.select(*_NODE_COLUMNS, F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket")
    )
    members = materialize(join_aggregate(node_buckets, shared_buckets, ["bucket"]))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("group"))
    return (
        join_aggregate(members, leaders, ["bucket"])
        .select("group", *_NODE_COLUMNS)
        .distinct()
    )


@dataclass(frozen=True)
class _CandidateVerifier:
    """Verifies candidate pairs on full shingle sets. ``texts`` has one ``text`` per ``node``."""

    texts: DataFrame
    similarity: SimilarityConfig

    def links_within_chunks(self, members: DataFrame) -> DataFrame:
        """Find edges within each chunk of a group, and between the chunk and the group's leader."""
        members_with_side = members.withColumn(
            "side", (F.col("node") != F.col("group")).cast("int")
        )
        tile_assignments = replicate_to_tiles(
            members_with_side, [(0, 1)], self._load(_FIRST_CHUNK_FRACTION)
        )
        return self._links(
            tile_assignments.withColumns(
                {"is_left": F.lit(True), "is_right": F.lit(True)}
            )
        )

    def undecided_groups(self, members: DataFrame) -> DataFrame:
        """Return the non-leader nodes of groups that span multiple chunks and components.

        Nodes in a group's largest component get ``side`` 1.
        """
        non_leaders = members.filter(F.col("node") != F.col("group"))
        group_stats = (
            non_leaders.groupBy("group", "root")
            .agg(
                F.count("*").alias("size"),
                F.sum(self._load(_FIRST_CHUNK_FRACTION)).alias("load"),
            )
            .groupBy("group")
            .agg(
                F.max(F.struct("size", "root"))["root"].alias("largest"),
                (F.sum("size") - F.max("size")).alias("outsiders"),
                F.sum("load").alias("chunks"),
            )
            # Use 0.999 instead of 1, since the sum used for chunking may have rounded differently.
            .filter((F.col("outsiders") > 0) & (F.col("chunks") > 0.999))
        )
        return join_aggregate(non_leaders, group_stats, ["group"]).select(
            "group",
            (F.col("root") == F.col("largest")).cast("int").alias("side"),
            *_NODE_COLUMNS,
            (F.col("outsiders") > self.similarity.chunk_rows).alias("crowded"),
        )

    def remaining_links(self, unresolved_df: DataFrame) -> DataFrame:
        """Find the edges within `undecided_groups` that could still merge two components."""
        oversized_df = unresolved_df.filter("crowded")
        if oversized_df.count():
            pruned_df = oversized_df.join(
                shuffled(self._loners(oversized_df)), "node", "left_anti"
            )
            unresolved_df = materialize(
                unresolved_df.filter(~F.col("crowded")).unionByName(pruned_df)
            )
        return self._links(
            replicate_to_tiles(unresolved_df, [(0, 0), (0, 1)], self._load())
        )

    def _load(self, chunk_scale: float = 1) -> Column:
        """Return the fraction of a chunk a node fills, with ``chunk_scale`` scaling its row limit."""
        row_load = F.lit(1 / (chunk_scale * self.similarity.chunk_rows))
        return F.least(
            F.greatest(row_load, F.col("n_shingles") / _CHUNK_SHINGLES), F.lit(1.0)
        )

    def _loners(self, members: DataFrame) -> DataFrame:
        """Find nodes with too many unique shingles to match any other node in ``members``.

        Unrelated documents that quote the same passage can collide in one bucket. This identifies
        them in linear time, so they can be pruned before pairwise comparison.
        """
        shingle_size = self.similarity.shingle_words

        def compute_shingles(text_batch: pa.Array) -> pa.Array:
            shingle_sets = build_shingle_sets(text_batch, shingle_size)
            return to_list_array(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )

        node_key = F.struct(
            F.min("node.id").alias("id"), F.min("node.digest").alias("digest")
        )
        unique_shingle_counts = (
            self.texts.join(shuffled(members.select(*_NODE_COLUMNS).distinct()), "node")
            .withColumn(
                "shingle",
                F.explode_outer(sliced_udf(compute_shingles, "array<long>")("text")),
            )
            .groupBy("shingle")
            .agg(
                F.count("*").alias("holders"),
                node_key.alias("node"),
                F.min("n_shingles").alias("n"),
            )
            .filter(F.col("holders") == 1)
            .groupBy("node", "n")
            .count()
        )
        can_match = self.similarity.is_reached(F.col("n") - F.col("count"), F.col("n"))
        return unique_shingle_counts.filter(~can_match).select("node")

    def _links(self, tile_assignments: DataFrame) -> DataFrame:
        """Compare the two sides of each tile and return at most one edge per input row."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            nodes, (left, right) = tile["node"], get_tile_side_indices(tile)
            shingle_sets = build_shingle_sets(
                tile["text"].combine_chunks(), similarity.shingle_words
            )
            sizes = np.array(list(map(len, shingle_sets)))
            intersection_sizes = count_shared_shingles(shingle_sets, left, right)
            union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
            left_matches, right_matches = np.nonzero(
                similarity.is_reached(intersection_sizes, union_sizes)
            )
            roots = find_local_roots(
                len(shingle_sets), left[left_matches], right[right_matches]
            )
            non_roots = np.flatnonzero(roots != np.arange(len(shingle_sets)))
            return pa.table(
                {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
            )

        tiles = tile_assignments.join(shuffled(self.texts), "node").groupBy(*TILE_KEYS)
        return tiles.applyInArrow(verify_tile, f"node {KEY_TYPE}, root {KEY_TYPE}")
