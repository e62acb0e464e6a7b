"""Executor-side helpers for splitting texts into super-k-mers and counting windows per bucket.

A window's minimiser is its word n-gram with the smallest hash, so identical windows have the same
minimiser. Adjacent windows usually share one too. Such a run of windows is a super-k-mer, and its
words are stored once instead of once per window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from warnpanel.llm.batches import (
    hash_ngrams,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)
from warnpanel.llm.rows import KEY_TYPE

PACKED_SCHEMA = f"bucket long, flags byte, key {KEY_TYPE}, start int, packed binary"
COUNTED_SCHEMA = f"key {KEY_TYPE}, start int, end int, window string"

_MINIMISER_WORDS = 5
_MAX_WINDOWS = 128
# Bit flags: the minimiser is salted (_SPREAD) or repeats within this super-k-mer (_PERIODIC).
_SPREAD, _PERIODIC = 1, 2


class HotKeys(NamedTuple):
    """Sorted minimisers that are too frequent for one bucket, and their salt bucket counts."""

    minimisers: np.ndarray
    buckets: np.ndarray


class SuperKmers(NamedTuple):
    """Each super-k-mer's row, offset in the word array, window count, minimiser and periodic flag."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    minimiser: np.ndarray
    periodic: np.ndarray


def find_super_kmers(words: pa.Array, offsets: np.ndarray, window: int) -> SuperKmers:
    """Group the sliding windows of each text into super-k-mers."""
    ngram_size = min(_MINIMISER_WORDS, window)
    hashes = hash_ngrams(words, offsets, ngram_size)
    # Replace the hash's low 32 bits with the position, so ties resolve to the leftmost n-gram.
    position_mask = np.uint64(2**32 - 1)
    rolling_min = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step

    rows, starts = _locate_windows(offsets, window)
    minimiser_positions = (rolling_min[starts] & position_mask).astype(np.int64)
    minimisers = hashes[minimiser_positions].view(np.int64)
    run_starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(minimisers, prepend=0)
    )
    position_in_run = concat_ranges(
        np.zeros_like(run_starts), np.diff(run_starts, append=len(starts))
    )
    first_idx = np.flatnonzero(position_in_run % _MAX_WINDOWS == 0)
    window_counts = np.diff(first_idx, append=len(starts))
    is_periodic = (
        minimiser_positions[first_idx]
        != minimiser_positions[first_idx + window_counts - 1]
    )
    return SuperKmers(
        rows[first_idx],
        starts[first_idx],
        window_counts,
        minimisers[first_idx],
        is_periodic,
    )


@dataclass(frozen=True)
class Packer:
    """Losslessly compresses super-k-mers, and counts their ``window``-word windows after a shuffle.

    The strings are too short to compress individually, so they share a Zstandard ``dictionary``.
    """

    window: int
    dictionary: bytes

    @classmethod
    def tuned_on(cls, window: int, samples: list[bytes]) -> "Packer":
        """Create a packer trained on ``samples``, which affect only the compression ratio."""
        try:
            dictionary = zstandard.train_dictionary(
                1 << 15, samples, k=200, d=6, level=1
            )
        except zstandard.ZstdError:
            return cls(window, b"")
        return cls(window, dictionary.as_bytes())

    def pack(self, docs: pa.RecordBatch, hot_keys: HotKeys) -> pa.RecordBatch:
        """Convert ``key`` and ``text`` rows into compressed super-k-mers in `PACKED_SCHEMA`."""
        words, offsets = split_words(docs["text"])
        super_kmers = find_super_kmers(words, offsets, self.window)
        keys = docs["key"].take(super_kmers.row)
        starts = super_kmers.first - offsets[super_kmers.row]

        hot_key_idx = np.searchsorted(hot_keys.minimisers, super_kmers.minimiser)
        is_salted = hot_key_idx < np.searchsorted(
            hot_keys.minimisers, super_kmers.minimiser, side="right"
        )
        salt_seeds = sum(field.to_numpy() for field in keys.flatten()) + starts
        salts = mix64(salt_seeds[is_salted].view(np.uint64)).view(np.int64)
        buckets = super_kmers.minimiser.copy()
        buckets[is_salted] += salts % hot_keys.buckets[hot_key_idx[is_salted]]

        compressor = zstandard.ZstdCompressor(1, self._shared(), write_dict_id=False)
        passages = _build_passages(
            words, super_kmers.first, super_kmers.windows + self.window - 1
        )
        return pa.record_batch(
            {
                "bucket": buckets,
                "flags": (
                    is_salted * _SPREAD + super_kmers.periodic * _PERIODIC
                ).astype(np.int8),
                "key": keys,
                "start": starts.astype(np.int32),
                "packed": pa.array(map(compressor.compress, passages), pa.binary()),
            }
        )

    def count(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sort and count the windows in a batch of super-k-mers that is ordered by bucket.

        Returns rows in `COUNTED_SCHEMA`. A row with a null ``window`` is a confirmed duplicate
        span. Any other row is a window that may have duplicates in another batch, because its
        minimiser is salted or its bucket is at a batch boundary. Each such window is emitted once.
        """
        buckets = batch["bucket"].to_numpy()
        flags = batch["flags"].to_numpy()
        is_partial = (
            (flags & _SPREAD > 0) | (buckets == buckets[0]) | (buckets == buckets[-1])
        )
        shares_bucket = (buckets == np.roll(buckets, 1)) | (
            buckets == np.roll(buckets, -1)
        )
        is_candidate = is_partial | shares_bucket | (flags & _PERIODIC > 0)
        batch = batch.filter(is_candidate)
        is_partial = is_partial[is_candidate]

        decompressor = zstandard.ZstdDecompressor(self._shared())
        passages = map(decompressor.decompress, batch["packed"].to_pylist())
        words, offsets = split_words(pa.array(passages, pa.string()))
        rows, starts = _locate_windows(offsets, self.window)
        word_ids = words.dictionary_encode().indices.to_numpy()
        windows = sliding_window_view(word_ids, self.window)[starts]
        _, unique_idx, inverse_idx, counts = np.unique(
            windows.view(f"V{word_ids.itemsize * self.window}").ravel(),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )

        is_duplicate = counts[inverse_idx] > 1
        continues_span = is_duplicate[1:] & is_duplicate[:-1] & (rows[1:] == rows[:-1])
        span_first_idx = np.flatnonzero(
            is_duplicate & ~np.append(False, continues_span)
        )
        span_last_idx = np.flatnonzero(is_duplicate & ~np.append(continues_span, False))
        unique_idx = unique_idx[is_partial[rows[unique_idx]]]
        first_idx = np.append(span_first_idx, unique_idx)
        last_idx = np.append(span_last_idx, unique_idx)
        doc_positions = (
            starts - offsets[rows] + batch["start"].to_numpy()[rows]
        ).astype(np.int32)
        unresolved_windows = _build_passages(words, starts[unique_idx], self.window)
        return pa.record_batch(
            {
                "key": batch["key"].take(rows[first_idx]),
                "start": doc_positions[first_idx],
                "end": doc_positions[last_idx] + np.int32(self.window),
                "window": pa.array(
                    [None] * len(span_first_idx) + unresolved_windows, pa.string()
                ),
            }
        )

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _locate_windows(offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's row index and its start position in the flattened word array."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        offsets[:-1], counts
    )


def _build_passages(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    """Return each range of words as a byte string, joined by single spaces."""
    word_list = to_list_array(np.array([0, len(words)]), words.cast(pa.binary()))
    joined_text = pc.binary_join(word_list, b" ")[0].as_py()
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    spans = zip(
        byte_offsets[starts].tolist(), (byte_offsets[starts + lengths] - 1).tolist()
    )
    return [joined_text[start:end] for start, end in spans]
