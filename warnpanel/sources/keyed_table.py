"""Upserts on plain Parquet, for clusters without a table format that supports ``MERGE``."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warnpanel.operators.joins import LookupTable
from warnpanel.operators.latest import get_latest_records
from warnpanel.session import create_local_dataframe
from warnpanel.sources.storage import (
    join_path,
    get_path_stats,
    list_names,
    move,
    read_text,
    write_text,
)
from warnpanel.sources.tables import table_path

_COMMITS_FOLDER = "_commits"
_COMMITS_PER_FOLDER = 1_000
_BUCKET_COLUMN = "area_bucket"
_BUCKET_BYTES = 1 << 30
_MIN_BUCKETS, _MAX_BUCKETS = 8, 1 << 16

# A bucket's layers, oldest first. Each entry holds its path (``folder``) and row count (``rows``).
_Layers = list[dict]


class _Commit(NamedTuple):
    version: int
    buckets: list[_Layers]


def estimate_bucket_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate the bucket count for a derived table from the size of its input table."""
    size_bytes = get_path_stats(spark, table_path(data_dir, name)).size
    return min(max(math.ceil(size_bytes / _BUCKET_BYTES), _MIN_BUCKETS), _MAX_BUCKETS)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, hash-partitioned by ``area_id`` into ``buckets``.

    An upsert appends a layer to each affected bucket, compacts the newest layers of buckets that
    exceed ``max_layers``, and then commits a manifest of all layers. Other buckets are untouched,
    an interrupted write leaves the previous version readable, and replaying a version is a no-op.
    The table is fully rewritten only when ``buckets`` is at least four times the committed count.
    Concurrent writers are not supported.

    By default the latest row for a key wins. ``combine`` overrides this with an order-independent
    aggregation to one row per key, such as summing counts. Rows that fail the ``live`` predicate
    are treated as deleted. Without ``keys`` the table is append-only. A key's ``area_id`` must
    never change, and a single-bucket table does not need that column.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    live: Column | None = None
    buckets: int = 1
    max_layers: int = 8

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows`` (one per key) as ``version`` (default: next), unless already committed."""
        last_commit = self._last_commit()
        version = last_commit.version + 1 if version is None else version
        if version <= last_commit.version:
            return
        folder, buckets = f"{version:010d}-{uuid.uuid4().hex}", last_commit.buckets
        if self.buckets >= 4 * len(buckets):
            buckets = [[] for _ in range(self.buckets)]
            if any(last_commit.buckets):
                self._add_layer(
                    self._rows_of(last_commit.buckets),
                    buckets,
                    join_path(folder, "regrouped"),
                )
        self._add_layer(rows, buckets, join_path(folder, "changes"))
        if to_compact := [
            _pop_layers_to_compact(layers)
            for layers in buckets
            if len(layers) > self.max_layers
        ]:
            self._add_layer(
                self._rows_of(to_compact), buckets, join_path(folder, "merged")
            )

        manifest_path = join_path(self.path, folder, "_layers.json")
        write_text(self.spark, manifest_path, json.dumps(buckets))
        group = f"{version // _COMMITS_PER_FOLDER:07d}"
        move(
            self.spark,
            manifest_path,
            join_path(self.path, _COMMITS_FOLDER, group, f"{version:010d}"),
        )

    def has_version(self, version: int) -> bool:
        """Return whether this version, or a later one, is committed."""
        return version <= self._last_commit().version

    def read(
        self, before: int | None = None, areas: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the last one ``before`` a version, isolated from later upserts.

        If ``areas`` is given, the scan is pruned to the buckets that contain those areas.
        """
        buckets = self._last_commit(before).buckets
        if areas is not None and any(buckets):
            bucket_ids = areas.select(_bucket_id(len(buckets))).distinct().collect()
            buckets = [buckets[bucket_id] for (bucket_id,) in bucket_ids]
        df = self._rows_of(buckets)
        return df if self.live is None else df.filter(self.live)

    def unused_folders(self) -> list[str]:
        """List folders used only by old or uncommitted versions, for a retention job to delete."""
        layers = (layer for layers in self._last_commit().buckets for layer in layers)
        referenced = {layer["folder"].partition("/")[0] for layer in layers} | {
            _COMMITS_FOLDER
        }
        names = list_names(self.spark, self.path)
        return [join_path(self.path, name) for name in names if name not in referenced]

    def _rows_of(self, buckets: Iterable[_Layers]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        level_dfs = [
            reader.parquet(
                *(join_path(self.path, layer["folder"]) for layer in level if layer)
            )
            for level in zip_longest(*buckets)
        ]
        if not level_dfs:
            return create_local_dataframe(self.spark, [], self.schema)
        if self.keys and len(level_dfs) > 1:
            return self._merge(*level_dfs)
        return reduce(DataFrame.union, level_dfs)

    def _merge(self, base_df: DataFrame, *change_dfs: DataFrame) -> DataFrame:
        """Merge changes into the base. Only changed keys are aggregated; other rows pass through."""
        keys = list(self.keys)
        sequenced_dfs = [
            df.withColumn("_age", F.lit(index)) for index, df in enumerate(change_dfs)
        ]
        changes_df = reduce(DataFrame.unionByName, sequenced_dfs)
        changed_keys = LookupTable(
            changes_df.select(*keys), keys, row_bytes=96, stored=True
        )
        if self.combine is None:
            merged_df = get_latest_records(changes_df, keys, ["_age"]).drop("_age")
        else:
            existing_df = changed_keys.join_to(base_df, how="left_semi")
            merged_df = self.combine(existing_df.unionByName(changes_df.drop("_age")))
        return (
            changed_keys.join_to(base_df, how="left_anti")
            .unionByName(merged_df)
            .to(base_df.schema)
        )

    def _add_layer(self, rows: DataFrame, buckets: list[_Layers], folder: str) -> None:
        """Write ``rows`` to a new folder and append each partition to its bucket as a layer."""
        path = join_path(self.path, folder)
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, _bucket_id(len(buckets)))
        if len(buckets) > 1:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)
        written_df = self.spark.read.schema(bucketed_df.schema).parquet(path)
        for bucket_id, count in written_df.groupBy(_BUCKET_COLUMN).count().collect():
            buckets[bucket_id].append(
                {
                    "folder": join_path(folder, f"{_BUCKET_COLUMN}={bucket_id}"),
                    "rows": count,
                }
            )

    def _last_commit(self, before: int | None = None) -> _Commit:
        commits_dir = join_path(self.path, _COMMITS_FOLDER)
        for group in reversed(list_names(self.spark, commits_dir)):
            for version in reversed(
                list_names(self.spark, join_path(commits_dir, group))
            ):
                if before is None or int(version) < before:
                    manifest = read_text(
                        self.spark, join_path(commits_dir, group, version)
                    )
                    return _Commit(int(version), json.loads(manifest))
        return _Commit(-1, [])


def _bucket_id(buckets: int) -> Column:
    if buckets == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(F.col("area_id").cast("bigint")), F.lit(buckets)).cast(
        "int"
    )


def _pop_layers_to_compact(layers: _Layers) -> _Layers:
    """Pop the two newest layers, then older ones until one has over twice the rows popped so far."""
    to_compact = [layers.pop(-2), layers.pop()]
    while layers and layers[-1]["rows"] <= 2 * sum(
        layer["rows"] for layer in to_compact
    ):
        to_compact.insert(0, layers.pop())
    return to_compact
