"""Embeddings for full codes, learned from their co-occurrence within stays."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wardlens.columns import CODE_COL, INDICATOR_COL, STAY_ID_COL
from wardlens.functions.literals import typed_literal
from wardlens.operators.baskets import compute_code_support
from wardlens.operators.classify import with_flag_mask, with_indicator_mask
from wardlens.rules import INDICATORS
from wardlens.sources.workspace import checkpoint


def _build_cooccurrence_features(stay_codes: DataFrame, num_buckets: int) -> DataFrame:
    """Return each code's ``stays`` count and a vector of scaled co-occurrence residuals (observed minus expected).

    Signed feature hashing maps each code to +1 or -1 in one of ``num_buckets`` buckets. A stay's codes
    are summed once, and each code's context is that sum minus its own contribution.
    """
    hash_bucket = pmod(F.hash(CODE_COL), lit(num_buckets))
    hash_sign = pmod(xxhash64(CODE_COL), lit(2)) * 2 - 1
    cooccurrences = checkpoint(
        stay_codes.repartition(STAY_ID_COL)
        .groupBy(STAY_ID_COL, hash_bucket.alias("slot"))
        .agg(
            F.sum(hash_sign).alias("signed"),
            F.count("*").alias("met"),
            collect_list(CODE_COL).alias("codes"),
        )
        .groupBy(STAY_ID_COL)
        .agg(
            flatten(collect_list("codes")).alias("codes"),
            expr("collect_list((slot, signed, met)) AS sums"),
        )
        .withColumn(CODE_COL, explode("codes"))
        .select(CODE_COL, inline("sums"))
        .withColumn("own", (col("slot") == hash_bucket).cast("int"))
        .groupBy(CODE_COL, "slot")
        .agg(
            F.sum(col("signed") - col("own") * hash_sign).alias("signed"),
            expr("sum(met - own) AS met"),
        )
    )
    bucket_totals = {
        bucket: (signed_sum, count)
        for bucket, signed_sum, count in cooccurrences.groupBy("slot")
        .sum("signed", "met")
        .collect()
    }
    total_cooccurrences = max(sum(count for _, count in bucket_totals.values()), 1)
    expected_rates = [
        bucket_totals.get(bucket, (0, 0))[0] / total_cooccurrences
        for bucket in range(num_buckets)
    ]

    def compute_residual(expected_rate: Column, bucket: Column) -> Column:
        observed = zeroifnull(try_element_at("signed", bucket))
        return (observed - col("met") * expected_rate) / sqrt(greatest("met", lit(1)))

    code_totals = cooccurrences.groupBy(CODE_COL).agg(
        map_from_entries(collect_list(struct("slot", "signed"))).alias("signed"),
        F.sum("met").alias("met"),
    )
    context_vector = array_to_vector(
        transform(typed_literal(expected_rates, "array<double>"), compute_residual)
    )
    return (
        compute_code_support(stay_codes)
        .join(code_totals, CODE_COL)
        .select(CODE_COL, "stays", context_vector.alias("company"))
    )


def compute_code_embeddings(
    stay_codes: DataFrame, dimensions: int = 32, num_buckets: int = 256
) -> DataFrame:
    """Return each code's ``stays`` count and unit ``vector``, or a zero vector if it has no co-occurrences.

    Each code is represented by a signed random projection of its co-occurring codes, reduced to
    ``dimensions`` with PCA. Codes used in similar contexts get similar vectors even if they never
    co-occur, and the cost is linear in the number of recorded codes.
    """
    features = checkpoint(
        _build_cooccurrence_features(checkpoint(stay_codes), num_buckets)
    )
    if len(features.select(CODE_COL).take(2)) < 2:
        return features.select(
            CODE_COL,
            "stays",
            array_to_vector(array_repeat(lit(0.0), dimensions)).alias("vector"),
        )
    stages = [
        PCA(k=dimensions, inputCol="company", outputCol="reduced"),
        Normalizer(inputCol="reduced", outputCol="vector"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(CODE_COL, "stays", "vector")
    )


def with_nearest_indicator(embeddings: DataFrame) -> DataFrame:
    """Add each code's rule-based ``indicators`` and the indicator with the most similar centroid.

    An indicator's centroid is the mean vector of its codes, weighted by the square root of their stay
    counts, and ``similarity`` is the cosine similarity to it. A frequent code with no ``indicators``
    but high similarity is a candidate for inclusion in the rules.
    """
    classified = with_indicator_mask(with_flag_mask(embeddings))
    codes = checkpoint(
        classified.select(*embeddings.columns, INDICATORS.members().alias("indicators"))
    )
    centroids = (
        codes.withColumn(INDICATOR_COL, explode("indicators"))
        .groupBy(INDICATOR_COL)
        .agg(Summarizer.mean(col("vector"), sqrt("stays")))
    )
    unit_centroids = [
        {"name": name, "direction": (centroid.toArray() / centroid.norm(2)).tolist()}
        for name, centroid in centroids.collect()
        if centroid.norm(2) > 0
    ]

    def score_centroid(centroid: Column) -> Column:
        products = zip_with("vector", centroid["direction"], lambda a, b: a * b)
        cosine = aggregate(products, lit(0.0), lambda total, product: total + product)
        return struct(
            cosine.alias("similarity"), centroid["name"].alias("nearest_indicator")
        )

    centroid_array = typed_literal(
        unit_centroids, "array<struct<name string, direction array<double>>>"
    )
    best_match = array_max(transform(centroid_array, score_centroid))
    return (
        codes.withColumn("vector", vector_to_array(col("vector")))
        .withColumn(
            "best", when(exists("vector", lambda value: value != 0), best_match)
        )
        .select(*codes.columns, "best.nearest_indicator", "best.similarity")
    )
