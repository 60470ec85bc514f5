import random

import pytest

from tests.support import to_multiset, make_df
from waybook.operators.components import connected_components


def brute_force_components(edges: list[tuple]) -> dict:
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    root_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in root_by_node:
                root_by_node[node] = root
                stack.extend(neighbours[node])
    return {(node, root): 1 for node, root in root_by_node.items() if node != root}


@pytest.mark.parametrize("links_per_merge", [1, 1000])
def test_connected_components_match_brute_force(spark, as_if_large, links_per_merge):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1040), 40)
    edges = [
        *((n, n + 1) for n in range(-20, 20)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(5000, 5100), rng.randrange(5000, 5100)) for _ in range(70)),
        (9000, 9000),
        (2**62, 2**62 + 1),
        (2**62 + 1, 2**62),
    ]
    result_df = connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT"), links_per_merge
    )
    assert to_multiset(result_df) == brute_force_components(edges)
