"""Pack documents, in order, into training sequences, choosing splits by dynamic programming.

The corpus is partitioned in id order into blocks of equal byte size, and each block is packed
optimally and independently. Block boundaries depend only on the data, so the output is the same on
any cluster. Texts are shuffled once, by block.
"""

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warnpanel.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from warnpanel.llm.rows import id_from_key, select_keyed_texts
from warnpanel.llm.word_tokens import WordTokenizer
from warnpanel.operators.blocks import BlockLayout
from warnpanel.operators.series import with_running_totals
from warnpanel.sources.storage import materialize

MAX_BLOCKS = 1 << 21

_PIECE_SCHEMA = (
    "id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_bytes binary"
)
_ROW_BYTES = 64
_TASK_BYTES = 64 << 20
# Large enough to tokenize a default-sized block in a single slice.
_SLICE_BYTES = 5 << 20


@dataclass(frozen=True)
class SplitCosts:
    """Split penalties, measured in padding tokens. Splitting between documents is free.

    A split at a sentence boundary costs ``sentence``. A split within a sentence costs
    ``mid_sentence`` and is allowed only if the sentence is longer than ``mid_sentence`` tokens or
    the sequence capacity.
    """

    sentence: int = 16
    mid_sentence: int = 256

    def candidates(
        self, ends_sentence: np.ndarray, doc_offsets: np.ndarray, capacity: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a token stream's allowed split positions, including both ends, and their costs."""
        boundaries = np.union1d(np.flatnonzero(ends_sentence) + 1, doc_offsets)
        costs = np.where(np.isin(boundaries, doc_offsets), 0, self.sentence)
        lengths = np.diff(boundaries)
        is_long = lengths > min(self.mid_sentence, capacity)
        mid_sentence_splits = concat_ranges(
            boundaries[:-1][is_long] + 1, lengths[is_long] - 1
        )
        insert_idx = np.searchsorted(boundaries, mid_sentence_splits)
        return np.insert(boundaries, insert_idx, mid_sentence_splits), np.insert(
            costs, insert_idx, self.mid_sentence
        )


def find_optimal_splits(
    positions: Sequence[int], costs: Sequence[int], capacity: int
) -> list[int]:
    """Return the positions, including the first and last, that minimise padding plus split costs.

    The token count is fixed, so padding equals ``capacity`` per sequence minus a constant. The
    optimal cost at each position builds on the minimum over the preceding ``capacity`` tokens,
    which a monotonic queue tracks. Runs in linear time. Ties are broken by the later split.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, 0)])
    for i in range(1, len(positions)):
        while positions[i] - positions[queue[0][1]] > capacity:
            queue.popleft()
        min_cost, predecessors[i] = queue[0]
        total_cost = min_cost + capacity + costs[i]
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, i))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    costs: SplitCosts = SplitCosts(),
    *,
    block_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, with one row per piece.

    Each document is tokenized and terminated with ``end_id``; a null or empty text yields only that
    token. A piece has the document's id and ``doc_tokens``, its ``start`` in the document, its
    ``length``, its ``sequence_id``, its ``offset`` in the sequence, and ``token_bytes`` (its token
    ids as little-endian uint32).

    Sorting the pieces by sequence and offset reconstructs all documents in id order. Sequence ids
    increase, with gaps between blocks. Identical rows and rows that share an id are all packed.

    A block holds about ``block_bytes`` of text, or more if needed to stay within `MAX_BLOCKS`. Each
    block adds at most one sequence of padding.
    """
    if capacity < 1 or min(costs.sentence, costs.mid_sentence) < 0:
        raise ValueError("the capacity must be positive, and no cost negative")
    tokenizer = WordTokenizer(tokenizer_file)

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("key")
        token_ids, ends_sentence, doc_offsets = _build_token_stream(
            block["text"], tokenizer, end_id
        )
        positions, split_costs = costs.candidates(ends_sentence, doc_offsets, capacity)
        splits = np.array(
            find_optimal_splits(
                memoryview(positions), memoryview(split_costs), capacity
            )
        )
        piece_offsets = np.union1d(splits, doc_offsets)
        doc_idx, sequence_idx = (
            np.searchsorted(offsets, piece_offsets[:-1], "right") - 1
            for offsets in (doc_offsets, splits)
        )
        return pa.table(
            {
                "id": pc.struct_field(block["key"], "id").take(doc_idx),
                "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_idx],
                "sequence_id": (block["block"][0].as_py() << 32) + sequence_idx,
                "offset": piece_offsets[:-1] - splits[sequence_idx],
                "token_bytes": to_binary_array(
                    4 * piece_offsets, token_ids.astype("<u4", copy=False)
                ),
            }
        )

    blocks = _partition_into_blocks(
        select_keyed_texts(docs, id_col, text_col), block_bytes
    ).groupBy("block")
    pieces = blocks.applyInArrow(pack_block, _PIECE_SCHEMA)
    return pieces.select(id_from_key(F.struct("id")).alias(id_col), *pieces.columns[1:])


def _build_token_stream(
    texts: pa.ChunkedArray, tokenizer: WordTokenizer, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `WordTokenizer.tokenize` on bounded slices and append ``end_id`` to each text."""
    token_ids, ends_sentence, lengths = [], [], []
    for row_slice in iter_slices(texts, _SLICE_BYTES, _ROW_BYTES):
        slice_token_ids, slice_ends_sentence, offsets = tokenizer.tokenize(
            texts[row_slice].combine_chunks()
        )
        token_ids.append(np.insert(slice_token_ids, offsets[1:], end_id))
        ends_sentence.append(np.insert(slice_ends_sentence, offsets[1:], False))
        lengths.append(np.diff(offsets) + 1)
    # The Python worker is reused and would otherwise retain the slices' memory during later jobs.
    pa.default_memory_pool().release_unused()
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    ends_sentence = np.concatenate(ends_sentence)
    # Treat the end token as part of the document's last sentence.
    ends_sentence[np.maximum(doc_offsets[1:] - 2, 0)] = False
    return np.concatenate(token_ids), ends_sentence, doc_offsets


def _partition_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Repartition by ``block``: the total bytes of all smaller keys divided by the block size."""
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    key_sizes = materialize(
        texts.groupBy("key").agg(
            F.sum(row_bytes).alias("bytes"), F.count("*").alias("copies")
        )
    )
    num_keys, total_bytes = key_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    block_bytes = max(block_bytes, math.ceil(total_bytes / MAX_BLOCKS))

    salt_count = F.least("copies", F.expr(f"bytes div {block_bytes}"))
    blocks = (
        with_running_totals(
            key_sizes, BlockLayout.of(key_sizes, [], ["key"], num_keys), "bytes"
        )
        .groupBy(F.expr(f"(running_bytes - bytes) div {block_bytes}").alias("block"))
        .agg(F.max(F.struct("key", salt_count.alias("lanes"))).alias("last"))
        .select("block", "last.*")
        .toArrow()
        .sort_by("block")
    )
    # Size tasks by bytes, since larger tasks need fewer tokenizer lookups overall.
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(len(blocks), parallelism), math.ceil(total_bytes / _TASK_BYTES)
    )
    return texts.withColumn("block", _lookup_block(blocks)).repartitionById(
        num_partitions, "block"
    )


def _lookup_block(blocks: pa.Table) -> Column:
    """Find each row's block by binary search on the blocks' last keys.

    Identical rows that together fill several blocks are salted across ``lanes`` blocks.
    """

    def to_record_array(keys: pa.StructArray) -> np.ndarray:
        return np.rec.fromarrays([field.to_numpy() for field in keys.flatten()])

    last_keys = to_record_array(blocks["key"].combine_chunks())
    block_ids, salt_counts = (
        blocks[name].to_numpy().astype(np.int32) for name in ("block", "lanes")
    )

    def find_block_ids(keys: pa.Array, partition_ids: pa.Array) -> pa.Array:
        row_keys = to_record_array(keys)
        block_idx = np.searchsorted(last_keys, row_keys)
        salts = partition_ids.to_numpy() % np.maximum(salt_counts[block_idx], 1)
        return pa.array(
            block_ids[block_idx] + salts * (last_keys[block_idx] == row_keys),
            pa.int32(),
        )

    return F.arrow_udf(find_block_ids, "int")("key", F.spark_partition_id())
