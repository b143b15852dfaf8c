"""Co-occurrence network of full codes, with edges weighted by the number of stays that contain both codes.

There are at most 122,100 full codes, so tables with one row per code are broadcast and the edges
are never shuffled for a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardlens.columns import CODE_COL, INDICATOR_COL
from wardlens.operators.baskets import count_code_pairs
from wardlens.operators.classify import with_flag_mask, with_indicator_mask
from wardlens.operators.ordered import top_n_per_group
from wardlens.rules import INDICATORS
from wardlens.sources.workspace import cached, checkpoint, checkpoint_with_stats

_EDGES_PER_TASK = 50_000
_STEPS_PER_CHECKPOINT = 6
_MOVE_SAMPLE_PERCENT = 70
_MAX_MODULARITY_REGRESSIONS = 2


def build_code_network(stay_codes: DataFrame, min_stays: int = 3) -> DataFrame:
    """Return the edge list in both directions, with columns ``code``, ``neighbour`` and ``weight``."""
    pairs = count_code_pairs(checkpoint(stay_codes), min_stays)
    symmetric_edges_sql = (
        "stack(2, code_a, code_b, code_b, code_a) AS (code, neighbour)"
    )
    return checkpoint(pairs.selectExpr(symmetric_edges_sql, "stays AS weight"))


def _compute_node_degrees(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.groupBy(CODE_COL).agg(
            count("*").alias("neighbours"), F.sum("weight").alias("strength")
        )
    )


def _with_self_loops(
    edges: DataFrame, nodes: DataFrame, partition_col: str
) -> DataFrame:
    """Add a zero-weight self-loop for each code and attach the source code's ``strength`` to every edge.

    Once cached, the result can be aggregated by the endpoint ``partition_col`` repeatedly without a shuffle.
    """
    self_loops = nodes.selectExpr(CODE_COL, f"{CODE_COL} AS neighbour", "0L AS weight")
    edges_with_loops = edges.unionByName(self_loops).join(
        broadcast(nodes.select(CODE_COL, "strength")), CODE_COL
    )
    return edges_with_loops.repartition(
        1 + edges.count() // _EDGES_PER_TASK, partition_col
    )


def centrality(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each code's degree (``neighbours``), weighted degree (``strength``) and weighted PageRank.

    Iterate until no rank's relative change exceeds ``tolerance``. On an undirected graph, the iteration
    matrix has real eigenvalues of magnitude at most ``damping``, which allows Polyak's heavy-ball
    momentum. At the default damping, this cuts the worst-case convergence factor from 0.85 to 0.56.
    """
    nodes = _compute_node_degrees(edges)
    num_nodes, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    teleport = (1 - damping) / max(num_nodes, 1)
    momentum = (damping / (1 + math.sqrt(1 - damping**2))) ** 2

    def self_loop_value(column: str) -> Column:
        return F.sum(when(col("weight") == 0, col(column)))

    power_step = teleport + damping * expr("sum(centrality * weight / strength)")
    update_exprs = [
        (power_step + momentum * (power_step - self_loop_value("last"))).alias(
            "centrality"
        ),
        self_loop_value("centrality").alias("last"),
    ]

    initial_rank = teleport + damping * col("strength") / total_strength
    ranks = nodes.select(
        CODE_COL, initial_rank.alias("centrality"), initial_rank.alias("last")
    )
    with cached(_with_self_loops(edges, nodes, "neighbour")) as edges_with_loops:
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                ranks = (
                    edges_with_loops.join(broadcast(ranks), CODE_COL)
                    .groupBy(col("neighbour").alias(CODE_COL))
                    .agg(*update_exprs)
                )
            ranks = checkpoint(ranks)
            if ranks.filter(
                F.abs(col("centrality") - col("last")) > tolerance * col("centrality")
            ).isEmpty():
                return nodes.join(broadcast(ranks.drop("last")), CODE_COL)


def _find_best_moves(
    edges_with_loops: DataFrame, labels: DataFrame, total_strength: float
) -> DataFrame:
    """For each code, return the neighbouring community (``target``) with the highest modularity ``gain``."""
    neighbour_communities = labels.select(
        col(CODE_COL).alias("neighbour"),
        "community",
        F.sum("strength")
        .over(Window.partitionBy("community"))
        .alias("community_strength"),
    )
    gain = col("weight") - expr(
        "community_strength - if(is_own, strength, 0)"
    ) / total_strength * col("strength")
    # Add an epsilon so that ties, including those within floating-point error, favour the current community.
    candidate = struct(
        (gain + expr("if(is_own, 1e-12 * strength, 0)")).alias("gain"), "community"
    )
    return (
        edges_with_loops.join(broadcast(neighbour_communities), "neighbour")
        .groupBy(CODE_COL, "strength", "community", "community_strength")
        .agg(
            F.sum("weight").alias("weight"),
            bool_or(col("neighbour") == col(CODE_COL)).alias("is_own"),
        )
        .groupBy(CODE_COL, "strength")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(col("is_own"), candidate)).alias("own"),
        )
        .selectExpr(
            CODE_COL,
            "strength",
            "own.community",
            "best.community AS target",
            "best.gain - own.gain AS gain",
        )
    )


def _find_best_move_cutoff(
    edges_with_loops: DataFrame, moves: DataFrame, total_strength: float
) -> int:
    """Return the ``turn`` after which modularity is highest when ``moves`` are applied sequentially.

    Each move's gain assumes that no other code moves. It is adjusted exactly for the neighbours
    and strength that earlier moves add to or remove from its source and target communities.
    """
    neighbour_moves = moves.selectExpr(
        f"{CODE_COL} AS neighbour",
        "community AS went_from",
        "target AS went_to",
        "turn AS went_at",
    )
    weight_factor_sql = "int(went_to = target) - int(went_from = target) - int(went_to = community) + int(went_from = community)"
    neighbour_adjustments = (
        edges_with_loops.join(broadcast(moves.drop("strength")), CODE_COL)
        .join(broadcast(neighbour_moves), "neighbour")
        .filter("went_at < turn")
        .selectExpr("turn", f"weight * ({weight_factor_sql}) AS gain")
    )
    strength_changes = moves.selectExpr(
        "turn", "strength", "stack(2, target, 1, community, -1) AS (side, sign)"
    )
    strength_delta = col("sign") * col("strength")
    preceding_delta = (
        F.sum(strength_delta).over(Window.partitionBy("side").orderBy("turn"))
        - strength_delta
    )
    strength_adjustments = strength_changes.select(
        "turn", -preceding_delta / total_strength * strength_delta
    )
    gains = (
        moves.select("turn", "gain")
        .union(neighbour_adjustments)
        .union(strength_adjustments)
        .groupBy("turn")
    )
    cumulative_gains = gains.agg(expr("sum(sum(gain)) OVER (ORDER BY turn) AS total"))
    return cumulative_gains.orderBy(desc("total"), "turn").first().turn


def _assign_community_labels(
    edges: DataFrame, nodes: DataFrame, max_sweeps: int
) -> DataFrame:
    total_strength = float(nodes.agg(F.sum("strength")).first()[0] or 1)
    labels = nodes.selectExpr(CODE_COL, "strength", f"{CODE_COL} AS community")
    move_order = row_number().over(Window.orderBy(desc("gain"), CODE_COL))
    min_move_count, stalled_sweeps = math.inf, 0
    with cached(_with_self_loops(edges, nodes, CODE_COL)) as edges_with_loops:
        for sweep in range(max_sweeps):
            candidates = checkpoint_with_stats(
                _find_best_moves(edges_with_loops, labels, total_strength).withColumn(
                    "turn", move_order
                )
            )
            moves = candidates.filter("target <> community")
            if not (move_count := moves.count()):
                return candidates
            min_move_count, stalled_sweeps = min(
                min_move_count, move_count
            ), stalled_sweeps + (move_count >= min_move_count)
            if stalled_sweeps <= _MAX_MODULARITY_REGRESSIONS:
                # Moving all codes at once can oscillate forever, so only a sample moves in each sweep.
                can_move = (
                    pmod(xxhash64(lit(f"sweep {sweep}"), CODE_COL), lit(100))
                    < _MOVE_SAMPLE_PERCENT
                )
            else:
                # Groups of codes still oscillate. From here on, every sweep increases modularity, ensuring convergence.
                can_move = col("turn") <= _find_best_move_cutoff(
                    edges_with_loops, moves, total_strength
                )
            community = when(can_move, col("target")).otherwise(col("community"))
            labels = candidates.select(
                CODE_COL, "strength", community.alias("community")
            )
    raise RuntimeError(f"the communities have not settled after {max_sweeps} sweeps")


def detect_communities(edges: DataFrame, max_sweeps: int = 1000) -> DataFrame:
    """Group codes into communities and compare each community with the rule-based indicators.

    Each sweep moves codes to the neighbouring community with the highest modularity gain, until no move
    improves modularity. Raise ``RuntimeError`` if this does not converge within ``max_sweeps``. A
    community is named after its highest-strength code. ``internal_share`` is the fraction of a code's
    strength within its community. ``leading_indicator`` is the indicator that covers the most codes
    in the community, and ``leading_share`` is the fraction that it covers.
    """
    community_window = Window.partitionBy("community")
    labelled = _assign_community_labels(
        edges, _compute_node_degrees(edges), max_sweeps
    ).select(
        CODE_COL,
        F.max(struct("strength", CODE_COL))
        .over(community_window)[CODE_COL]
        .alias("community"),
        count("*").over(community_window).alias("community_codes"),
        "strength",
    )
    classified = with_indicator_mask(with_flag_mask(labelled))
    codes = checkpoint(
        classified.select(*labelled.columns, INDICATORS.members().alias("indicators"))
    )

    internal_strength = (
        edges.join(broadcast(codes.select(CODE_COL, "community")), CODE_COL)
        .join(
            broadcast(codes.selectExpr(f"{CODE_COL} AS neighbour", "community")),
            ["neighbour", "community"],
        )
        .groupBy(CODE_COL)
        .agg(F.sum("weight").alias("internal"))
    )
    indicator_counts = (
        codes.select("community", explode("indicators").alias(INDICATOR_COL))
        .groupBy("community", INDICATOR_COL)
        .count()
    )
    leading_indicators = top_n_per_group(
        indicator_counts, ["community"], [desc("count"), INDICATOR_COL], 1
    )
    return (
        codes.join(broadcast(internal_strength), CODE_COL, "left")
        .join(broadcast(leading_indicators), "community", "left")
        .selectExpr(
            *codes.columns,
            "coalesce(internal, 0) / strength AS internal_share",
            f"{INDICATOR_COL} AS leading_indicator",
            "coalesce(count, 0) / community_codes AS leading_share",
        )
    )
