"""Connected components of a graph given as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020): each node is mapped to its minimum-hash neighbour and the edges are
relabelled. Each iteration is expected to remove a constant fraction of the nodes, so even a long
chain needs only O(log n) iterations, over progressively smaller tables.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from primaledger.operators.joins import lookup
from primaledger.workspace import materialize

SMALL_GRAPH_MAX_EDGES = 200_000


def connected_components(
    links: DataFrame, small_graph_links: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Return the `component` label of every `node` that has an edge (`a`, `b`) to another node.

    The label is one of the component's nodes. Once the graph has contracted to at most
    `small_graph_links` edges, a single task finishes it, avoiding a long tail of tiny iterations.
    """
    contractions = []
    links = _deduplicate_edges(links)
    while links.count() > small_graph_links:
        node_mapping = _map_to_min_neighbour(links, seed=len(contractions))
        links = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(links, "a", node_mapping), "b", node_mapping)
        )
        contractions.append(node_mapping)

    labels = _run_union_find(links)
    for node_mapping in reversed(contractions):
        labels = _relabel_nodes(node_mapping, "component", labels)
    return labels


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(links.where(col("a") != col("b")).select(*endpoints).distinct())


def _map_to_min_neighbour(links: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name), col(name).alias("node")) for name in "ab"
    ]
    candidates = links.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("least")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("least")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Apply `node_mapping` to `column`, leaving unmapped nodes unchanged."""
    joined = lookup(df, node_mapping.toDF(column, "_target"), [column])
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _run_union_find(links: DataFrame) -> DataFrame:
    def union_find(edges: pd.DataFrame) -> pd.DataFrame:
        parent = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(edges["a"], edges["b"]):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
        return pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )

    return links.groupBy().applyInPandas(
        union_find, links.toDF("node", "component").schema
    )
