"""Group near-duplicates into connected components without materializing all pairs in a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, xxhash64

from wardlens.operators.graphs import connected_components
from wardlens.operators.skew import (
    MAX_HOT_KEYS,
    detect_hot_keys,
    salted_join,
    get_shuffle_partitions,
)
from wardlens.sources.workspace import checkpoint

# Duplicate clusters are common in a corpus, so these joins are salted at a much lower threshold than others.
_HOT_KEY_THRESHOLD = 200


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the edges ``(a, b)`` in place into ``roots``, which maps each item to its component's smallest index.

    This lets a task emit one edge per item, to its root, regardless of how many edges it found.
    """
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_representative(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` in the connected component of each ``node``.

    ``nodes`` must be checkpointed with one row per node, and ``edges`` holds the two endpoints of each edge.
    """
    components = checkpoint(
        connected_components(edges, _HOT_KEY_THRESHOLD).join(
            nodes.select("node", "first"), "node"
        )
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments = salted_join(
        components,
        representatives,
        ["component"],
        hot=detect_hot_keys(components, ["component"], _HOT_KEY_THRESHOLD),
        row_id="node",
    )
    return nodes.join(assignments.select("node", "leader"), "node", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def get_hot_nodes(nodes: DataFrame) -> dict[int, int]:
    """Return the ``hot`` keys for a salted join on ``node``, based on each node's exact ``copies`` count."""
    hot_nodes = nodes.filter(col("copies") > _HOT_KEY_THRESHOLD).select(
        xxhash64("node"), "copies"
    )
    top_nodes = hot_nodes.orderBy(desc("copies")).take(MAX_HOT_KEYS)
    return {
        key: min(copies // _HOT_KEY_THRESHOLD + 1, 4 * get_shuffle_partitions(nodes))
        for key, copies in top_nodes
    }
