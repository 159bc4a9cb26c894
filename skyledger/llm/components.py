"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.session import materialize


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``pairs_df`` is an edge list with two node columns. Each iteration points every node to its smallest neighbour and
    rewires each edge to the nodes its endpoints point to. Paths shrink by a constant factor, so few iterations are
    needed. Each iteration is materialized.
    """
    directed_df = pairs_df.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges_df = materialize(directed_df.filter("node != root").distinct(), "links")
    while True:
        edges_df = materialize(_contract_edges(edges_df), "links")
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", "root")


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Run one contraction iteration on edges directed from a ``node`` to a smaller ``root``.

    ``moved`` is false for all edges once every component is a star.
    """
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("via_node"))
    joined_df = edges_df.select("node", "root")
    for endpoint, lookup_df in (
        ("node", min_neighbour_df),
        ("root", min_neighbour_df.toDF("root", "via_root")),
    ):
        joined_df = join_lookup(
            joined_df, lookup_df, [endpoint], "node, root", key_source=edges_df
        )
    return (
        joined_df.selectExpr(
            "IF(root = via_node, node, via_node) AS one",
            "coalesce(via_root, root) AS other",
            "root != via_node OR via_root IS NOT NULL AS moved",
        )
        .filter("one != other")
        .groupBy(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        )
        .agg(F.bool_or("moved").alias("moved"))
    )


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, linking it to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
