"""Tests for connected components and tiling, shared by MinHash and embedding deduplication."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from loadwright.llm.buckets import assign_tiles
from loadwright.llm.components import find_connected_components
from tests.llm.support import smallest_reachable


def test_finds_connected_components_in_path_star_and_random_graphs(frame, spread_out):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(200, 500)], (7, 7)]
    edges += [
        (rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)
    ] * 2
    expected = smallest_reachable(range(1000), edges)
    result = find_connected_components(frame("a long, b long", *edges)).collect()
    assert sorted(result) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_tiles_cover_cross_group_pairs_once_and_stay_linear_under_skew(frame):
    groups = {member: 0 if member >= 12 else member // 2 + 1 for member in range(400)}
    rows = [(1, member, group, 1) for member, group in groups.items()]
    single_group_rows = [(2, member, 0, 1) for member in range(50)]
    tiles = assign_tiles(
        frame("unit long, id long, group long, weight long", *rows, *single_group_rows),
        10,
    )
    tile_members = defaultdict(list)
    for row in tiles.collect():
        tile_members[row.unit, row.left, row.right].append((row.id, row.block))

    pair_counts = Counter(
        (id_a, id_b)
        for (_, left, right), members in tile_members.items()
        for (id_a, block_a), (id_b, block_b) in combinations(sorted(members), 2)
        if groups[id_a] != groups[id_b] and (left == right or block_a != block_b)
    )
    expected_pairs = [
        pair for pair in combinations(groups, 2) if groups[pair[0]] != groups[pair[1]]
    ]
    assert pair_counts == Counter(expected_pairs) and {
        unit for unit, *_ in tile_members
    } == {1}
    assert (
        sum(map(len, tile_members.values())) < 4 * len(groups)
        and max(map(len, tile_members.values())) < 30
    )
