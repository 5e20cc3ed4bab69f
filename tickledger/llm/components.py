"""Connected components for edge DataFrames and for in-memory edges within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tickledger.llm.staging import Stage
from tickledger.operators.keyed import lookup

EDGE_SCHEMA = "node long, other long"

_ORDERED_PASSES = 3


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return `node` and `component` (a representative node) for every node with an edge to a different node.

    Uses randomised contraction (Bögeholz et al., 2020). Each pass labels every node with the first node in its
    neighbourhood and relabels the edges, until no edges remain. The first passes order nodes by id, which collapses
    the stars from `spanning_stars` immediately. Later passes order them by hash, which shrinks any graph by a constant
    fraction. Neighbourhoods are aggregated rather than collected, so high-degree nodes are safe.
    """
    edges = stage(edges.filter("node <> other"))
    mappings = []
    while not edges.isEmpty():
        endpoints = edges.select(
            explode(array("node", "other")).alias("end"), "node", "other"
        )
        seed = lit(len(mappings))
        order_by_id = len(mappings) < _ORDERED_PASSES
        node, other = (
            col(name) if order_by_id else xxhash64(seed, name)
            for name in ("node", "other")
        )
        representative = min_by(
            when(node < other, col("node")).otherwise(col("other")), least(node, other)
        )
        mappings.append(
            stage(
                endpoints.groupBy("end").agg(representative).toDF("node", "component")
            )
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", "other", mappings[-1]),
            "other",
            "node",
            mappings[-1],
        )
        undirected = relabelled.select(
            greatest("node", "other"), least("node", "other")
        ).toDF("node", "other")
        edges = stage(undirected.filter("node <> other").distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    while mappings:
        labels = stage(_relabel_nodes(mappings.pop(), "component", "node", labels))
    return labels.select("node", "component")


def spanning_stars(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity, linking each component's nodes directly to its smallest node."""
    node_ids, endpoints = np.unique(np.r_[sources, targets], return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[root[is_leaf]]


def _relabel_nodes(
    pairs: DataFrame, column: str, other_column: str, mapping: DataFrame
) -> DataFrame:
    mapping = mapping.select("node", "component").toDF(column, "name")
    joined = lookup(pairs, mapping, [column], spread_by=other_column, how="left")
    return joined.select(other_column, coalesce("name", column).alias(column))
