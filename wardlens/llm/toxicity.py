"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if, lit, pmod

from wardlens.llm.arrays import as_list_array, as_numpy, iter_text_slices
from wardlens.llm.frames import (
    INPUT_STRUCT_COL,
    pack_input_columns,
    sample_by_hash,
    get_valid_labels,
    text_bytes,
    unpack_input_columns,
    sanitize_text,
)
from wardlens.llm.lexicon import (
    ALL_FOLDS,
    NUM_FOLDS,
    MIN_STRENGTH,
    Lexicon,
    TokenizedTexts,
)
from wardlens.llm.simhash import hash_shingles
from wardlens.sources.workspace import cached, checkpoint

# "You" and "your" in English, German, French and Spanish, excluding forms that usually mean something else.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()
STRENGTH_TIERS = (MIN_STRENGTH, 0.35, 0.5, 0.65, 0.8)
CONTEXT_WINDOW_WORDS = 5
_CALIBRATION_FOLD = 0
_TRAINING_TASKS = 4
# Calibration maps ranges of scores to one value. Blending in the raw score with this weight preserves their ranking.
_TIE_BREAKER = 1e-3


def extract_dense_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per text."""
    words = TokenizedTexts(texts)
    strength = lexicon.strength_of(words, folds)
    n_words = np.bincount(words.doc, minlength=len(texts))

    def lookup_per_word(vocab_values: pa.Array) -> np.ndarray:
        return as_numpy(vocab_values)[words.number]

    def mean_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.doc, word_values, len(texts)) / np.maximum(n_words, 1)

    max_strength = np.zeros(len(texts), np.float32)
    np.maximum.at(max_strength, words.doc, strength)
    features = {"words": n_words, "strongest_term": max_strength}
    for tier in STRENGTH_TIERS:
        meets_tier = strength >= tier
        distinct_term_docs = (
            np.unique(words.doc[meets_tier] << 32 | words.number[meets_tier]) >> 32
        )
        features[f"density_{tier}"] = mean_per_text(meets_tier)
        features[f"distinct_{tier}"] = np.bincount(
            distinct_term_docs, minlength=len(texts)
        )

    is_second_person = lookup_per_word(
        pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS))
    )
    # Pad positions between texts so that a context window never reaches into another text.
    positions = np.arange(len(words.doc)) + words.doc * CONTEXT_WINDOW_WORDS
    near_second_person = np.isin(
        positions,
        positions[is_second_person, None]
        + np.arange(-CONTEXT_WINDOW_WORDS, CONTEXT_WINDOW_WORDS + 1),
    )
    letter_counts = pc.utf8_length(words.bare)
    return features | {
        "second_person": mean_per_text(is_second_person),
        "aimed_at_second_person": mean_per_text(near_second_person * strength),
        "capitals": mean_per_text(
            lookup_per_word(
                pc.and_(pc.utf8_is_upper(words.bare), pc.greater(letter_counts, 1))
            )
        ),
        "punctuation": mean_per_text(
            lookup_per_word(pc.subtract(pc.utf8_length(words.raw), letter_counts))
        ),
        "exclamations": mean_per_text(
            lookup_per_word(pc.count_substring(words.raw, "!"))
        ),
        "obfuscation": mean_per_text(lookup_per_word(words.obfuscated)),
        "obfuscated_terms": mean_per_text(lookup_per_word(words.obfuscated) * strength),
    }


def _build_features_column(lexicon: Lexicon, fold: Column) -> Column:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        feature_batches = (
            extract_dense_features(
                texts[text_slice], as_numpy(folds[text_slice]), lexicon
            )
            for text_slice in iter_text_slices(texts)
        )
        return as_list_array(
            np.concatenate(
                [np.column_stack(list(batch.values())) for batch in feature_batches]
            )
        )

    return extract_features(sanitize_text(), fold).alias("features")


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    """Return a MinHash key that near-duplicates usually share.

    Without deduplication, every rare word in a repeated toxic text would look toxic.
    """
    hashes = (hash_shingles(text.as_py(), 3).view(np.int64) for text in texts)
    return pa.array(
        [text_hashes.min(initial=2**63 - 1) for text_hashes in hashes], pa.int64()
    )


def _with_raw_score(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    scored = trees.transform(df.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. Unless trained on both classes, it has no trees and predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 40_000,
        max_terms: int = 20_000,
        trees: int = 15,
    ) -> ToxicityModel:
        """Train a model to predict each ``doc_id``'s ``toxic`` label (0 or 1) from its ``text`` alone.

        At most ``max_training_rows`` labels are sampled by id hash, and the lexicon is capped at
        ``max_terms``. The texts are deduplicated and split 80/20 into training and calibration sets.
        Null labels, conflicting labels and labels for unknown ids are ignored.
        """
        matched_labels = get_valid_labels(labels, "toxic").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels = sample_by_hash(matched_labels, max_training_rows)
        examples = (
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                arrow_udf(_min_shingle_hash, "long")(text_bytes()).alias("lot"),
                "label",
                "text",
            )
            .groupBy("lot", "label")
            .agg(F.max("text").alias("text"))
            .withColumn("fold", pmod("lot", lit(NUM_FOLDS)))
        )
        with cached(examples):
            total_count, toxic_count = examples.agg(
                count("*"), count_if(col("label") == 1)
            ).first()
            base_rate = toxic_count / (total_count + 1)
            if toxic_count in (0, total_count):
                return cls(base_rate)
            lexicon = Lexicon.learn(examples, base_rate, max_terms)
            featurized = examples.select(
                "lot", "fold", "label", _build_features_column(lexicon, col("fold"))
            )
            featurized = checkpoint(
                featurized.repartition("lot")
                .coalesce(_TRAINING_TASKS)
                .sortWithinPartitions("lot")
            )
        return cls(base_rate, lexicon, *_fit_trees(featurized, trees))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, without a shuffle.

        Null text is scored as an empty string, and the score depends only on the text. Other columns
        pass through, except that an existing ``score`` is replaced. Empty input returns an empty DataFrame.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.base_rate))
        raw_scores = _with_raw_score(
            docs.select(
                pack_input_columns(),
                _build_features_column(self.lexicon, lit(ALL_FOLDS)),
            ),
            self.trees,
        )
        score = (1 - _TIE_BREAKER) * col("calibrated") + _TIE_BREAKER * col("raw")
        return unpack_input_columns(
            self.calibration.transform(raw_scores.select(INPUT_STRUCT_COL, "raw")),
            score=score,
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return unpack_input_columns(
            self.score(docs.select(pack_input_columns(), "text")).filter(
                col("score") < threshold
            )
        )


def _fit_trees(
    examples: DataFrame, num_trees: int
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    is_holdout = col("fold") == _CALIBRATION_FOLD
    training_set = examples.filter(~is_holdout)
    if training_set.agg(F.min("label") < F.max("label")).first()[0] is not True:
        training_set = examples
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=3,
        stepSize=0.3,
        maxBins=128,
        minInstancesPerNode=5,
        seed=0,
    )
    trees = classifier.fit(
        training_set.select(array_to_vector("features").alias("features"), "label")
    )
    # A few points with label = score keep the calibration close to the raw score where there is no holdout data.
    prior = examples.sparkSession.range(0, 101, 10, numPartitions=1).selectExpr(
        "id / 100", "id / 100"
    )
    holdout_scores = _with_raw_score(examples.filter(is_holdout), trees).select(
        "raw", "label"
    )
    return trees, IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        holdout_scores.union(prior)
    )
