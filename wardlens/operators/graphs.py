"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    struct,
    xxhash64,
)

from wardlens.operators.skew import detect_hot_keys, salted_join
from wardlens.sources.workspace import checkpoint, checkpoint_with_stats


def _hash_priority(column: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), column).alias("lot"), col(column).alias("holder"))


def connected_components(
    input_edges: DataFrame, hot_key_threshold: int | None = None
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, a representative node id.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Each iteration maps every
    node to the node with the lowest hash among itself and its neighbours, then contracts the graph
    to these representatives (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph
    shrinks by a constant factor regardless of topology, so the total cost is a small multiple of
    the first iteration's. ``hot_key_threshold`` is the degree threshold for ``detect_hot_keys``.
    """
    endpoints = input_edges.toDF("a", "b").filter("a <> b")
    edges = checkpoint(
        endpoints.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)").distinct()
    )
    contractions = []
    while not contractions or not edges.isEmpty():
        hot_keys = detect_hot_keys(edges, ["node"], hot_key_threshold)
        seed = len(contractions)
        min_priority = least(
            _hash_priority("node", seed), F.min(_hash_priority("neighbour", seed))
        )
        representatives = checkpoint(
            edges.groupBy("node").agg(min_priority["holder"].alias("leader"))
        )
        contractions.append((representatives, hot_keys))
        # Replace one endpoint with its representative and reverse the edge, then repeat for the other.
        for _ in range(2):
            joined_edges = salted_join(
                edges, representatives, ["node"], hot=hot_keys, row_id="neighbour"
            )
            edges = joined_edges.selectExpr("neighbour AS node", "leader AS neighbour")
        edges = checkpoint_with_stats(edges.filter("node <> neighbour").distinct())

    components = contractions.pop()[0].withColumnRenamed("leader", "component")
    for representatives, hot_keys in reversed(contractions):
        members = representatives.selectExpr("node AS follower", "leader AS node")
        resolved = salted_join(
            members, components, ["node"], "left", hot_keys, row_id="follower"
        )
        components = resolved.selectExpr(
            "follower AS node", "coalesce(component, node) AS component"
        )
    return components


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and with every ``ancestor`` reached by following parents.

    ``parents`` has two columns, a node and its parent. A null or unknown parent ends a path, and
    cycles are traversed once. Each iteration doubles the length of the known paths (pointer jumping).
    """
    paths = parents.toDF("node", "next").withColumn("path", array("node"))
    while not paths.dropna(subset=["next"]).isEmpty():
        next_paths = paths.selectExpr("node AS next", "next AS beyond", "path AS rest")
        paths = checkpoint_with_stats(
            salted_join(paths, next_paths, ["next"], "left", row_id="node")
            .withColumn("path", expr("array_union(path, coalesce(rest, array()))"))
            .selectExpr(
                "node", "if(array_contains(path, beyond), NULL, beyond) AS next", "path"
            )
        )
    return paths.select("node", explode("path").alias("ancestor"))
