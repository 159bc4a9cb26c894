"""Tests that in-row and pointer-doubling chain traversal both match a sequential traversal."""

import random

import pytest

from skyledger.operators.chains import traverse_chains
from tests.builders import make_df
from tests.comparison import rows


def make_chains():
    """Build terminated, dangling and cyclic chains, plus random graphs with unreachable nodes."""
    rng = random.Random(2)
    chains = {
        "one": {0: None},
        "self loop": {0: 0},
        "ends": {**{node: node + 1 for node in range(15)}, 15: None},
        "breaks": {node: node + 1 for node in range(8)},
        "full loop": {node: (node + 1) % 16 for node in range(16)},
        "late loop": {**{node: node + 1 for node in range(18)}, 18: 11},
    }
    chains.update(
        {
            f"random {i}": {node: rng.randrange(22) for node in range(20)}
            for i in range(10)
        }
    )
    return chains


def walk(successors):
    visited, node = [], 0
    while node in successors and node not in visited:
        visited.append(node)
        node = successors[node]
    return visited


@pytest.mark.parametrize(
    "short_chain_nodes", [256, 10], ids=["in the row", "doubling for long chains"]
)
def test_hops_match_sequential_traversal(spark, short_chain_nodes):
    chains = make_chains()
    start_orders = {0: 1, 3: 2}
    edges = [
        (name, node, next_node, start_orders.get(node))
        for name, chain in chains.items()
        for node, next_node in chain.items()
    ]
    edges += [("no start", 0, 1, None), ("no start", 1, None, None)]
    edges_df = make_df(
        spark, "chain STRING, node INT, next_node INT, start_order INT", edges
    )
    hops_df = traverse_chains(edges_df, ["chain"], short_chain_nodes).select(
        "chain", "hop", "node"
    )
    assert rows(hops_df) == sorted(
        (name, *step)
        for name, chain in chains.items()
        for step in enumerate(walk(chain))
    )
