"""Traverse many linked chains in parallel by following their ``next_node`` pointers.

Short chains are traversed within a single row. Longer ones use pointer doubling, which needs O(log n) joins for a
chain of length n and never collects a whole chain in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.session import materialize

MAX_SHORT_CHAIN_NODES = 256


def traverse_chains(
    links_df: DataFrame,
    keys: Sequence[str],
    short_chain_nodes: int = MAX_SHORT_CHAIN_NODES,
) -> DataFrame:
    """Return the rows of ``links_df`` reachable from their chain's start, adding ``hop``, the distance in links.

    ``links_df`` has one row per chain (``keys``) and ``node``, with ``next_node`` and ``start_order``. A chain starts
    at the node with the smallest non-null ``start_order``, and ends at a null link, a link to an unknown node, or
    an already visited node. ``links_df`` is scanned several times, so it should be materialized.
    """
    chains_df = links_df.groupBy(*keys).agg(
        F.expr("count(*) AS nodes"), F.expr("min_by(node, start_order) AS start")
    )
    chains_df = chains_df.filter("start IS NOT NULL")
    edges_df = links_df.select(*keys, "node", "next_node", "start_order")
    long_chains_df = chains_df.filter(f"nodes > {short_chain_nodes}")
    if links_df.groupBy(*keys).count().filter(f"count > {short_chain_nodes}").isEmpty():
        hops_df = _traverse_in_row(edges_df, keys)
    else:
        edges_with_size_df = join_lookup(edges_df, chains_df, keys, "node", "inner")
        short_links_df = edges_with_size_df.filter(f"nodes <= {short_chain_nodes}")
        long_links_df = edges_with_size_df.filter(f"nodes > {short_chain_nodes}")
        hops_df = _traverse_in_row(short_links_df, keys).unionByName(
            _traverse_by_pointer_doubling(long_links_df, long_chains_df, keys)
        )
    return links_df.join(hops_df, [*keys, "node"])


def _traverse_in_row(links_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    chains_df = links_df.groupBy(*keys).agg(
        F.expr("min_by(node, start_order) AS start"),
        F.expr("map_from_entries(collect_list(struct(node, next_node))) AS next_of"),
    )
    # One step per node covers the whole chain. Steps past the end append nulls, and cycles append duplicates.
    path_expr = """
        aggregate(map_keys(next_of), array(start),
                  (path, unused) -> array_append(path, try_element_at(next_of, element_at(path, -1))))
    """
    return chains_df.selectExpr(
        *keys, f"posexplode(array_compact(array_distinct({path_expr}))) AS (hop, node)"
    )


def _traverse_by_pointer_doubling(
    links_df: DataFrame, chains_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the hop count of each reachable node by pointer doubling.

    ``visited_df`` holds the nodes fewer than ``stride`` hops from the start, and ``jumps_df`` maps each node to the one
    ``stride`` hops ahead.
    """
    node_key = [*keys, "node"]
    visited_df = materialize(
        chains_df.selectExpr(*keys, "start AS node", "0 AS hop"), "chain-hops"
    )
    jumps_df = links_df.select(*node_key, "next_node").filter("next_node IS NOT NULL")
    stride = 1
    while True:
        jumps_df = materialize(jumps_df, "chain-jumps")
        frontier_df = visited_df.join(jumps_df, node_key).selectExpr(
            *keys, "next_node AS node", f"hop + {stride} AS hop"
        )
        min_hops_df = (
            visited_df.unionByName(frontier_df)
            .groupBy(*node_key)
            .agg(F.expr("min(hop) AS hop"))
        )
        visited_df = materialize(min_hops_df, "chain-hops")
        stride *= 2
        if visited_df.filter(f"hop = {stride - 1}").isEmpty():
            return visited_df
        next_jumps_df = jumps_df.selectExpr(
            *keys, "node AS next_node", "next_node AS beyond"
        )
        doubled_jumps_df = join_lookup(
            jumps_df, next_jumps_df, [*keys, "next_node"], "node", "inner"
        )
        jumps_df = doubled_jumps_df.selectExpr(*node_key, "beyond AS next_node")
