"""Predict code categories from diagnosis text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
    sqrt,
    struct,
    xxhash64,
)

from wardlens.columns import (
    DIAGNOSIS_ID_COL,
    LOADED_TIME_COL,
    RAW_CODE_COL,
    DIAGNOSIS_TEXT_COL,
)
from wardlens.functions.codes import code_category, is_non_empty
from wardlens.models.examples import TEST_START_DATE, split
from wardlens.operators.skew import salted_join
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.workspace import checkpoint


def _extract_text_features(texts: DataFrame) -> DataFrame:
    """Extract the distinct hashed features of each text: the full string, its unigrams and its bigrams."""
    words = regexp_extract_all("text", lit(r"[\p{L}\p{N}]+"), 0)
    features_sql = """concat(
        array(xxhash64('whole', text)),
        transform(words, word -> xxhash64('word', word)),
        transform(slice(words, 2, size(words)), (word, before) -> xxhash64('pair', words[before], word)))"""
    return texts.withColumn("words", words).selectExpr(
        "wording", f"explode(array_distinct({features_sql})) AS cue"
    )


def _argmax_category(score_col: str) -> Column:
    return F.max(struct(score_col, "category"))["category"]


def impute_categories(
    diagnosis: DataFrame, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Return the actual and predicted three-character code ``category`` of each diagnosis that has text.

    Training uses only coded diagnoses loaded before ``test_from``. Each text feature votes for its
    most frequent category, weighted by that category's share of the training texts with the feature.
    Each text is weighted by the square root of its count, so that a single picklist entry cannot
    dominate. Texts with no known features fall back to the most frequent category overall.

    Matching is case-insensitive, and features are extracted and scored once per distinct text.
    """
    diagnoses_with_text = (
        select_required_columns(
            diagnosis,
            "diagnosis",
            DIAGNOSIS_ID_COL,
            RAW_CODE_COL,
            DIAGNOSIS_TEXT_COL,
            LOADED_TIME_COL,
        )
        .filter(is_non_empty(col(DIAGNOSIS_TEXT_COL)))
        .withColumns(
            {
                "text": lower(DIAGNOSIS_TEXT_COL),
                "category": code_category(col(RAW_CODE_COL)),
            }
        )
        .withColumns(
            {
                "wording": xxhash64("text"),
                "split": split("category", LOADED_TIME_COL, test_from),
            }
        )
    )
    records = checkpoint(
        diagnoses_with_text.select(
            DIAGNOSIS_ID_COL, "split", "category", "wording"
        ).distinct()
    )
    features = checkpoint(
        _extract_text_features(diagnoses_with_text.select("wording", "text").distinct())
    )
    training_records = records.filter(col("split") == "train")

    # Weights and votes are decimals, so sums do not depend on row order and ties break deterministically.
    examples = training_records.groupBy("wording", "category").agg(
        sqrt(count("*")).cast("decimal(12, 4)").alias("weight")
    )
    top_category_share = (F.max("weight") / (1 + F.sum("weight"))).cast(
        "decimal(13, 12)"
    )
    feature_votes = (
        examples.join(features, "wording")
        .groupBy("cue", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cue")
        .agg(
            _argmax_category("weight").alias("category"),
            top_category_share.alias("vote"),
        )
    )
    predictions = (
        salted_join(features, feature_votes, ["cue"], row_id="wording")
        .groupBy("wording", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("wording")
        .agg(_argmax_category("votes").alias("elected"))
    )
    fallback_category = (
        training_records.groupBy("category")
        .count()
        .agg(_argmax_category("count"))
        .scalar()
    )
    return salted_join(
        records, predictions, ["wording"], "left", row_id=DIAGNOSIS_ID_COL
    ).select(
        DIAGNOSIS_ID_COL,
        "split",
        "category",
        coalesce("elected", fallback_category).alias("predicted_category"),
    )
