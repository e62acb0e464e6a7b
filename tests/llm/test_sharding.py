"""Tests for sharding by jump consistent hash, with contiguous slot numbers in each shard."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    add_conflicting_columns,
)
from warnpanel.llm.jobs import document_shards
from warnpanel.llm.sharding import MAX_SHARDS, assign_shards, jump_hash, find_moved_rows
from warnpanel.session import create_local_dataframe


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 16, 17, 1_000, MAX_SHARDS)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    df = create_local_dataframe(spark, zip(keys), "key long")
    for key, *shards in df.select(
        "key", *(jump_hash(df.key, n) for n in shard_counts)
    ).collect():
        assert shards == [brute_force.jump_hash(key, count) for count in shard_counts]


def test_adding_shards_moves_proportional_share_to_new_shards(spark):
    moved_rows = find_moved_rows(spark.range(20_000), 16, 20, "id").collect()
    assert {row.new_shard for row in moved_rows} == {16, 17, 18, 19}
    assert len(moved_rows) == pytest.approx(20_000 * 4 / 20, rel=0.05)


def test_slots_are_independent_of_partitioning(spark):
    def collect_assignments(num_partitions: int) -> list:
        spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return sorted(
            assign_shards(
                spark.range(2_000).repartition(num_partitions), 3, "id"
            ).collect()
        )

    original_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert collect_assignments(2) == collect_assignments(original_partitions)


def test_hot_key_slot_assignment_is_spread_across_tasks(spark, as_on_a_cluster):
    skewed_df = spark.range(6_000).withColumn(
        "doc_id", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    sharded_df = assign_shards(skewed_df, 2, tie_cols=["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    result = sharded_df.collect()
    assert_contiguous_slots(result)
    assert len({row.shard for row in result if row.doc_id is None}) == 1
    assert len({row.task for row in result if row.doc_id is None}) > 4


def test_handles_edge_case_rows(spark):
    result = assign_shards(
        add_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        4,
        tie_cols=["text"],
    )
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        dict(make_edge_case_rows())
    )
    assert_contiguous_slots(rows)
    assert_conflicting_columns_preserved(result)


def test_rejects_out_of_range_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        assign_shards(spark.range(1), 0, "id")


def test_job_returns_shard_metadata_for_every_document(spark, corpus_dir):
    input_rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    texts = {doc_id: text.encode() for doc_id, text in input_rows}
    rows = document_shards(spark, corpus_dir).collect()
    metadata = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert metadata == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)
