"""Executor-side byte-pair encoding (BPE) merges using segment trees, vectorized across words.

Each word has a min segment tree. Leaf ``i`` holds the rank of the pair starting at symbol ``i``,
with ``i`` as the tie-breaker, so the root is the leftmost merge with the lowest rank. A merge
updates three leaves and their ancestors, so a word of n bytes takes O(n log n). Words of similar
length are batched as the rows of one array.
"""

from dataclasses import dataclass

import numpy as np

_NO_MERGE = np.iinfo(np.int32).max
_REMOVED = -1
_LEAVES_PER_BATCH = 1 << 16
# Above this tree depth, a batch holds too few words to benefit from vectorization.
_MAX_SHARED_DEPTH = 11


@dataclass(frozen=True)
class Merges:
    """BPE merge rules: sorted id ``pairs``, their ``ranks``, and the ``result`` id of each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    result: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build from (left id, right id, merged id) rules in rank order.

        If a pair appears more than once, its last rule takes precedence.
        """
        ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        sorted_pairs = sorted(ranks.items()) + [(np.iinfo(np.int64).max, _NO_MERGE)]
        return cls(
            *np.array(sorted_pairs).T.copy(),
            np.array([rule[2] for rule in rules], np.int64),
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or `_NO_MERGE` if no rule matches."""
        pair_keys = left << 32 | right
        idx = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[idx] == pair_keys, self.ranks[idx], _NO_MERGE)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each word delimited by ``offsets`` and return the new ids and offsets."""
        merged = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # A tree has more leaves than its word has symbols, so every symbol has two neighbours.
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(depths == depth)
            batch_size = max(1, _LEAVES_PER_BATCH >> depth)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                symbol_mask = np.arange(1 << depth) < lengths[batch, None]
                positions = (offsets[batch, None] + np.arange(1 << depth))[symbol_mask]
                rows = np.full(symbol_mask.shape, _REMOVED, np.int64)
                rows[symbol_mask] = merged[positions]
                if depth <= _MAX_SHARED_DEPTH:
                    self._merge_rows(rows, depth)
                else:
                    rows[:] = [self._merge_one(row) for row in rows.tolist()]
                merged[positions] = rows[symbol_mask]
        keep_mask = merged != _REMOVED
        return (
            merged[keep_mask].astype(np.int32),
            np.append(0, np.cumsum(keep_mask))[offsets],
        )

    def _merge_rows(self, rows: np.ndarray, depth: int) -> None:
        """Apply merges to each row in place. A merged symbol replaces its pair's left symbol."""
        n_rows, width = rows.shape
        symbols = rows.ravel()
        positions = np.arange(n_rows * width).reshape(n_rows, width)
        prev_idx = np.roll(positions, 1, axis=1).ravel()
        next_idx = np.roll(positions, -1, axis=1).ravel()

        def compute_leaves(idx: np.ndarray) -> np.ndarray:
            return self.rank_of(symbols[idx], symbols[next_idx[idx]]) << 32 | idx

        trees = np.empty((n_rows, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions)
        for level in reversed(range(depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.ravel()
        tree_offsets = np.arange(n_rows) * 2 * width
        while len(
            tree_offsets := tree_offsets[nodes[tree_offsets + 1] >> 32 != _NO_MERGE]
        ):
            roots = nodes[tree_offsets + 1]
            left = roots & 0xFFFFFFFF
            right = next_idx[left]
            symbols[left], symbols[right] = self.result[roots >> 32], _REMOVED
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left

            changed_idx = np.stack([prev_idx[left], left, right])
            node_idx = width + (changed_idx & width - 1)
            nodes[tree_offsets + node_idx] = min_values = compute_leaves(changed_idx)
            for _ in range(depth):
                min_values = np.minimum(
                    min_values, nodes[tree_offsets + (node_idx ^ 1)]
                )
                node_idx >>= 1
                nodes[tree_offsets + node_idx] = min_values

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single row; the list-based equivalent of `_merge_rows`."""
        width = len(symbols)
        ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        prev_idx = [width - 1, *range(width - 1)]
        next_idx = [*range(1, width), 0]

        def compute_leaf(idx: int) -> int:
            return (
                ranks.get(symbols[idx] << 32 | symbols[next_idx[idx]], _NO_MERGE) << 32
                | idx
            )

        tree = [0] * width + [compute_leaf(idx) for idx in range(width)]
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (rank := tree[1] >> 32) != _NO_MERGE:
            left = tree[1] & 0xFFFFFFFF
            right = next_idx[left]
            symbols[left], symbols[right] = self.result.item(rank), _REMOVED
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for idx in (prev_idx[left], right, left):
                node, min_value = width + idx, compute_leaf(idx)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols
