"""Test the connected components and tiling logic shared by the near-duplicate operators."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import find_component_ids
from warnpanel.llm.components import connected_components, find_local_roots
from warnpanel.llm.tiles import TILE_KEYS, replicate_to_tiles
from warnpanel.session import create_local_dataframe


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_roots_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(30, left, right).tolist() == find_component_ids(
        list(range(30)), edges
    )


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(100, 399)),
        (400, 400),
    ]
    roots = dict(
        connected_components(
            create_local_dataframe(spark, edges * 2, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(101, 400), 100
    )


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    rows = [(node, int(node < 20), node % 3) for node in range(200)]
    df = create_local_dataframe(spark, rows, "node long, group int, side int")
    tiles = defaultdict(list)
    for row in replicate_to_tiles(df, [(0, 0), (0, 1)], F.lit(1 / 8)).collect():
        tiles[tuple(row[name] for name in TILE_KEYS)].append(row)

    pair_counts = Counter()
    for tile_rows in tiles.values():
        pairs = (
            (a, b)
            for a, b in product(tile_rows, tile_rows)
            if a.is_left and b.is_right and a != b
        )
        pair_counts.update({frozenset((a.node, b.node)) for a, b in pairs})
    expected_pairs = [
        (a, b) for a, b in combinations(rows, 2) if a[1] == b[1] and a[2] + b[2] <= 1
    ]
    assert pair_counts == Counter(frozenset((a[0], b[0])) for a, b in expected_pairs)
    assert max(map(len, tiles.values())) < 32
