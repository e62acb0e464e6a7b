"""Test that BPE encoding and decoding match the ``tokenizers`` library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    add_conflicting_columns,
)
from warnpanel.llm.bpe import ByteBpe, decode_ids, encode_and_decode, encode_texts
from warnpanel.llm.jobs import token_round_trips

# Fragments that exercise the boundaries between pre-tokenization rules.
FRAGMENTS = [
    *" '\n\t \x1cstmdaé1!🙂",
    "  ",
    "re",
    "ll",
    "'ve",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def bpe(tokenizer_dir) -> ByteBpe:
    return ByteBpe.from_file(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encode_matches_library_and_round_trips(bpe, library, texts):
    ids = bpe.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_library(library, text) for text in texts]
    assert bpe.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 255) | st.integers(50_200, 50_300)))
def test_decode_matches_library(bpe, library, ids):
    decoded = bpe.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_decode_skips_null_and_unknown_ids(bpe):
    ids = pa.array([None, [], [None, -5, 64, 10**6]], pa.list_(pa.int32()))
    assert bpe.decode(ids).to_pylist() == ["", "", "a"]


@pytest.mark.parametrize("length", [1_023, 1_024, 100_001])
def test_long_words_with_tied_ranks_merge_leftmost_first(bpe, library, length):
    texts = [
        "a" * length,
        " " * length,
        "".join(random.Random(0).choices("the", k=length)),
    ]
    assert bpe.encode(pa.array(texts)).to_pylist() == [
        encode_with_library(library, text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_dir / "word_bpe_49k.json")


def test_handles_edge_case_rows(spark, bpe, library):
    docs = add_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    expected = [
        (doc_id, text or "", encode_with_library(library, text))
        for doc_id, text in make_edge_case_rows()
    ]
    for result in (
        decode_ids(encode_texts(docs, bpe), bpe),
        encode_and_decode(docs, bpe),
    ):
        assert_same_rows(
            result.select("doc_id", "decoded", "token_ids").collect(), expected
        )
        assert_conflicting_columns_preserved(result)


def test_job_digests_match_library(spark, corpus_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = encode_with_library(library, text)
        payloads = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *compute_digests(text)) for doc_id, text in rows]
    assert_same_rows(token_round_trips(spark, corpus_dir).collect(), expected)
