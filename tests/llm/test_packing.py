"""Tests that sequence packing preserves document tokens and order at minimum cost."""

import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from warnpanel.llm import word_tokens
from warnpanel.llm.jobs import packed_sequences
from warnpanel.llm.packing import SplitCosts, find_optimal_splits, pack_documents
from warnpanel.llm.word_tokens import WordTokenizer

EOS_ID = 1


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> str:
    return str(tokenizer_dir / "word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    reference_tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def sort_and_validate_pieces(pieces, capacity: int) -> list:
    """Sort pieces by sequence and offset, asserting they are contiguous and within capacity."""
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    sequence_lengths = Counter()
    for piece in sorted_pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted_pieces


def reconstruct_documents(pieces, capacity: int) -> list[tuple]:
    """Rebuild (document ID, token IDs) pairs from packed sequences."""
    docs = []
    for piece in sort_and_validate_pieces(pieces, capacity):
        if piece.start == 0:
            docs.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (docs[-1][0], len(docs[-1][1]))
        docs[-1][1].extend(np.frombuffer(piece.token_bytes, "<u4").tolist())
    return docs


@given(st.lists(st.tuples(st.integers(1, 12), st.sampled_from([0, 3, 20])), min_size=1))
def test_splits_minimize_packing_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    costs = [0, *(cost for _, cost in segments)]
    splits = find_optimal_splits(positions, costs, 12)
    paddings = [12 - (end - start) for start, end in pairwise(splits)]
    total_cost = sum(paddings) + sum(costs[positions.index(split)] for split in splits)
    assert (splits[0], splits[-1]) == (0, positions[-1]) and min(paddings) >= 0
    assert total_cost == brute_force.min_packing_cost(positions, costs, 12)


@settings(deadline=None)
@given(st.lists(st.text(" \n ́~.,'sSJΣİe7") | st.text() | st.just("Ab<|endoftext|>b.")))
def test_per_word_tokenization_matches_full_text_tokenization(tokenizer, ids_of, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_tokens, "_MAX_KNOWN_WORDS", 20)
        patch.setattr(word_tokens, "_WORDS_PER_CALL", 2)
        ids, _, offsets = tokenizer.tokenize(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(tokenizer_dir / "byte_bpe_50k.json")


def test_splits_prefer_document_then_sentence_boundaries(spark, vocabulary):
    rows = [(1, "a b c d."), (2, "e. f g h."), (3, "i j k l m. n o p q r s t.")]
    pieces = pack_documents(
        make_documents_df(spark, rows), vocabulary, EOS_ID, 9, SplitCosts(2, 9)
    ).collect()
    placements = [
        (row.doc_id, row.start, row.length, row.sequence_id)
        for row in sort_and_validate_pieces(pieces, 9)
    ]
    assert placements == [(1, 0, 6, 0), (2, 0, 7, 1), (3, 0, 6, 2), (3, 6, 9, 3)]


def test_blocks_preserve_order_regardless_of_partitioning(spark, vocabulary, ids_of):
    rows = [
        (number**3 - 500, generate_text(number, number % 40) + ".")
        for number in range(300)
    ]

    def pack(num_partitions: int) -> list:
        docs = make_documents_df(spark, rows).repartition(num_partitions)
        return pack_documents(
            docs, vocabulary, EOS_ID, 256, block_bytes=4_000
        ).collect()

    pieces = pack(2)
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 8
    assert reconstruct_documents(pieces, 256) == [
        (doc_id, [*ids_of(text), EOS_ID]) for doc_id, text in rows
    ]
    assert sorted(pieces) == sorted(pack(5))


def test_handles_edge_case_rows(spark, vocabulary, ids_of):
    rows = make_edge_case_rows() + [(8, "One row, many times.")] * 300
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    pieces = pack_documents(docs, vocabulary, EOS_ID, block_bytes=5_000).collect()
    actual = reconstruct_documents(pieces, 2048)
    expected = [(doc_id, [*ids_of(text), EOS_ID]) for doc_id, text in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [doc[0] for doc in actual] == sorted(
        (row[0] for row in rows), key=brute_force.nulls_last
    )
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 8}) > 1


def test_job_packs_all_tokens_with_low_padding_overhead(spark, corpus_dir, ids_of):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    tokens = {doc_id: np.array([*ids_of(text), EOS_ID], "<u4") for doc_id, text in rows}
    pieces = sort_and_validate_pieces(
        packed_sequences(spark, corpus_dir).collect(), 2048
    )
    packed_counts = Counter()
    for piece in pieces:
        ids = tokens[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    assert packed_counts.total() > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
