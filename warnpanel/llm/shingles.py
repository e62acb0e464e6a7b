"""Executor-side helpers for shingling, circulant MinHash banding and exact set intersection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from warnpanel.llm.batches import hash_ngrams, mix64, iter_slices, split_words

UNIVERSE_BITS = 22

_SHINGLES_PER_BATCH = 512
_CELLS_PER_BATCH = 1 << 22


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, lowercasing A to Z."""
    shingle_sets = []
    for row_slice in iter_slices(texts):
        words, offsets = split_words(pc.ascii_lower(texts[row_slice]))
        hashes = hash_ngrams(words, offsets, shingle_size)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            sorted_hashes = np.sort(
                hashes[start : min(end, max(start + 1, end - shingle_size + 1))]
            )
            shingle_sets.append(
                np.concatenate(
                    [
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    ]
                )
            )
    return shingle_sets


def count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set.

    Counts are not valid for a set paired with itself.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    set_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    equals_previous = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = equals_previous | np.append(equals_previous[1:], False)
    set_idx = set_idx[is_shared]
    column_idx = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    num_columns = column_idx.max(initial=-1) + 1
    batch_size = max(1, _CELLS_PER_BATCH // len(shingle_sets))
    for start in range(0, num_columns, batch_size):
        batch_slice = slice(*np.searchsorted(column_idx, [start, start + batch_size]))
        incidence_matrix = np.zeros(
            (len(shingle_sets), min(batch_size, num_columns - start)), np.float32
        )
        incidence_matrix[set_idx[batch_slice], column_idx[batch_slice] - start] = 1
        counts += (incidence_matrix[left] @ incidence_matrix[right].T).astype(np.int64)
    return counts


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a whole signature from two permutations.

    The first permutes the universe of shingle hashes. Coordinate ``k`` is the minimum, over the
    set, of the second permutation circularly shifted by ``k``.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int = 0):
        self.bands = bands
        self.rows_per_band = rows_per_band
        self.seed = seed
        self._first = self._shifts = None

    @classmethod
    def for_threshold(cls, threshold: float, num_hashes: int, miss_rate: float):
        """Create a MinHash with the most rows per band that meet ``miss_rate`` at ``threshold``."""
        for rows_per_band in range(num_hashes, 0, -1):
            if (1 - threshold**rows_per_band) ** (
                num_hashes // rows_per_band
            ) <= miss_rate:
                return cls(num_hashes // rows_per_band, rows_per_band)
        raise ValueError(
            f"{num_hashes} coordinates are too few for this threshold and miss rate"
        )

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate both permutations from the seed, so they are identical in every task."""
        rng = np.random.default_rng(self.seed)
        identity = np.arange(1 << UNIVERSE_BITS, dtype=np.int32)
        return rng.permutation(identity), rng.permutation(identity)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one shingle set."""
        num_hashes = self.bands * self.rows_per_band
        if self._first is None:
            self._first, second_perm = self.permutations()
            # A position's values under all shifts form a contiguous slice of the permutation.
            self._shifts = sliding_window_view(
                np.append(second_perm, second_perm[: num_hashes - 1]), num_hashes
            )
        positions = self._first[shingles >> np.uint64(64 - UNIVERSE_BITS)]
        min_hashes = np.full(num_hashes, 1 << UNIVERSE_BITS, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            shifted = self._shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, shifted.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key per set and band: a 64-bit hash of the band number and values."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        banded = signatures.reshape(len(shingle_sets), self.bands, self.rows_per_band)
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows_per_band):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)
