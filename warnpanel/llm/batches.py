"""Arrow and NumPy helpers for batch processing on executors."""

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to twice the slice size instead of 64 MB.

    Executors hold several off-heap copies of each batch and are slow to release them.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2 * SLICE_BYTES)


def iter_slices(
    texts: pa.Array, size: int = SLICE_BYTES, row_bytes: int = 256
) -> Iterator[slice]:
    """Iterate over slices of about ``size`` bytes, adding ``row_bytes`` of overhead per row."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes, dtype=np.int64
    )
    bounds = [*np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def sliced_udf(
    func: Callable, result_type: str, **slice_options
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each batch in slices (see `iter_slices`).

    The UDF's first argument must be a text column, which determines the slice boundaries.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], **slice_options):
                yield func(*(column[row_slice] for column in columns))

    return F.arrow_udf(process_batches, result_type)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays or lists into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1])
    positions += np.repeat(starts - offsets[:-1], lengths)
    return positions


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data) -> pa.BinaryArray:
    """Build a binary array from offsets and a byte buffer without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_ngrams(words: pa.Array, offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of the ``size``-gram starting at each word, truncated at text ends."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    padded = np.append(hashes[encoded.indices.to_numpy()], np.zeros(size, np.uint64))
    words_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    ngram_hashes = np.zeros(len(words), np.uint64)
    for step in range(size):
        ngram_hashes = mix64(
            ngram_hashes + padded[step : step + len(words)] * (words_left > step)
        )
    return ngram_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
