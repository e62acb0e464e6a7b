"""Single-machine reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(row_id: int | None) -> tuple:
    return row_id is None, row_id or 0


def find_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum id in each node's connected component. Edges index into ``ids``."""
    components = [{i} for i in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        min((ids[member] for member in component), key=nulls_last)
        for component in components
    ]


def remove_common_lines(
    rows, min_documents=2, min_chars=10, keep_first=True
) -> list[tuple]:
    """Return (id, cleaned text, line count, dropped line count) for each row."""

    def normalise(line: str) -> str:
        return line.strip(" \t\n\v\f\r").translate(_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(doc_id, line: str) -> bool:
        ids = doc_ids_by_line[normalise(line)]
        is_common = len(normalise(line)) >= min_chars and len(ids) >= min_documents
        return not is_common or (keep_first and doc_id == min(ids, key=nulls_last))

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def remove_duplicate_passages(rows, window: int) -> list[tuple]:
    """Return (id, remaining words joined by spaces, removed word count) for each row."""

    def get_ngrams(text: str | None) -> list[tuple]:
        tokens = words(text)
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    result = []
    for doc_id, text in rows:
        starts = [i for i, ngram in enumerate(get_ngrams(text)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        result.append((doc_id, " ".join(kept_words), len(removed_indices)))
    return result


def cluster_near_duplicates(rows, shingle_size: int, threshold: str) -> list[tuple]:
    """Return (id, shingle count, component id, keep flag) for each row."""
    ids, shingle_sets = [row[0] for row in rows], []
    for _, text in rows:
        tokens = words((text or "").translate(_LOWER))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[i : i + shingle_size]) for i in starts})

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= Fraction(threshold) * (
            len(a) + len(b) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    roots = find_component_ids(ids, edges)
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(ids, shingle_sets, roots)
    ]


def cluster_near_duplicate_vectors(rows, threshold: float) -> list[tuple]:
    """Return (id, degree, component id, keep flag) for each (id, vector, label) row."""
    indices_by_label_and_dim = defaultdict(list)
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            indices_by_label_and_dim[label, len(values)].append(i)
    edges = []
    for indices in indices_by_label_and_dim.values():
        vectors = np.array([rows[index][1] for index in indices], float)
        norms = np.linalg.norm(vectors, axis=1)
        is_similar = np.triu(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1
        )
        edges += [(indices[a], indices[b]) for a, b in zip(*np.nonzero(is_similar))]
    ids = [row[0] for row in rows]
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_component_ids(ids, edges)
    return [
        (vec_id, degrees[index], roots[index], vec_id == roots[index])
        for index, vec_id in enumerate(ids)
    ]


def weighted_jaccard(text_a: str, text_b: str) -> float:
    a = Counter(words(text_a.lower()))
    b = Counter(words(text_b.lower()))
    return (a & b).total() / (a | b).total()


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def min_packing_cost(offsets: list[int], costs: list[int], capacity: int) -> int:
    """Return the minimum total padding and split cost, trying every predecessor of each split."""
    min_costs = [0]
    for i, offset in enumerate(offsets[1:], start=1):
        paddings = (capacity - (offset - prev_offset) for prev_offset in offsets[:i])
        candidates = [
            total + padding
            for total, padding in zip(min_costs, paddings)
            if padding >= 0
        ]
        min_costs.append(min(candidates) + costs[i])
    return min_costs[-1]
