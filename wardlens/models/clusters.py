"""Cluster stays by comorbidity profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, count, expr

from wardlens.columns import INDICATOR_COL, INDICATOR_MASK_COL, STAY_ID_COL
from wardlens.functions.literals import typed_literal
from wardlens.models.examples import sort_and_checkpoint
from wardlens.models.linear import with_features
from wardlens.operators.skew import salted_join
from wardlens.operators.tally import explode_indicators
from wardlens.rules import INDICATORS
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import checkpoint

_NUM_INITIALIZATIONS = 3


def _with_cluster_id(patterns: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    first_masks = sorted(
        row[INDICATOR_MASK_COL] for row in patterns.take(num_clusters + 1)
    )
    if len(first_masks) <= num_clusters:
        cluster_id = (
            array_position(
                typed_literal(first_masks, "array<bigint>"), col(INDICATOR_MASK_COL)
            )
            - 1
        )
        return patterns.withColumn("cluster_id", cluster_id.cast("int"))
    points = checkpoint(with_features(patterns, INDICATORS.names))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_id",
        maxIter=100,
        tol=0.0,
    )
    # Spark ignores weights when choosing initial centroids, so a single run can get stuck on rare patterns.
    models = [
        kmeans.setSeed(seed + run).fit(points) for run in range(_NUM_INITIALIZATIONS)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def cluster_stays(
    stays: DataFrame, output_dir: str, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each stay with at least one comorbidity to one of ``num_clusters`` k-means clusters.

    ``distance`` is the squared Euclidean distance from the stay's indicator vector to its centroid.
    Each cluster's ``stays`` count and per-indicator ``share`` are written to ``output_dir``.
    """
    comorbid_stays = checkpoint(
        stays.filter(col("burden") > 0).select(
            STAY_ID_COL, "burden", INDICATOR_MASK_COL
        )
    )
    patterns = sort_and_checkpoint(
        comorbid_stays.groupBy(INDICATOR_MASK_COL).agg(count("*").alias("weight"))
    )
    indicator_values = explode_indicators(
        _with_cluster_id(patterns, num_clusters, seed),
        INDICATOR_MASK_COL,
        "cluster_id",
        "weight",
    )
    centroids = indicator_values.groupBy("cluster_id", INDICATOR_COL).agg(
        F.sum("weight").alias("stays"),
        expr("sum(weight * indicator_value) / sum(weight) AS share"),
    )
    # Broadcast the centroids, which have only 30 rows per cluster.
    pattern_distances = (
        indicator_values.join(
            broadcast(overwrite_table(centroids, output_dir)),
            ["cluster_id", INDICATOR_COL],
        )
        .groupBy(INDICATOR_MASK_COL, "cluster_id")
        .agg(expr("sum(pow(indicator_value - share, 2)) AS distance"))
    )
    assignments = salted_join(
        comorbid_stays, pattern_distances, [INDICATOR_MASK_COL], row_id=STAY_ID_COL
    )
    return assignments.select(STAY_ID_COL, "burden", "cluster_id", "distance")
