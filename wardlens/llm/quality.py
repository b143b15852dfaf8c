"""Document quality filtering: two heuristic rules, followed by an isolation forest on text statistics."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, expr, greatest, lit

from wardlens.llm.arrays import as_matrix
from wardlens.llm.frames import sample_by_hash, get_valid_labels, text_bytes
from wardlens.llm.isolation_forest import IsolationForest
from wardlens.sources.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
)
# Use ratios as features so that length alone does not make a document an outlier.
_RATIO_COLUMNS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "n_words"),
)
# Large samples expose each tree to rare but good documents, such as short ones with a duplicate line.
_TREES, _ROWS_PER_TREE = 64, 4096
_SCORE_STEPS = 10_000


def compute_text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` for a UTF-8 encoded text."""

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*[words[offset:] for offset in range(REPEAT_WINDOW)]))
    ngram_counts, n_repeat_words = Counter(ngrams), 0
    if len(ngram_counts) < len(ngrams):
        is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(REPEAT_WINDOW))
        )
    return (
        len(words),
        len(text.decode()) - count_chars(string.whitespace),
        count_chars(SYMBOLS),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(lines),
        count_chars(string.ascii_uppercase),
        count_chars(string.punctuation),
    )


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for the full ``text`` and a ``base_failed`` flag for short or repetitive texts.

    ``word_chars`` counts code points in words. Blank lines are ignored, and a line is a duplicate if it equals
    an earlier line. ``n_repeat_words`` counts the words covered by trigrams that occur at least twice.
    """

    @arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        stats_type = pa.struct(dict.fromkeys(STATISTICS, pa.int64()))
        return pa.array(
            [compute_text_statistics(text.as_py()) for text in texts], stats_type
        )

    stats = statistics_udf(text_bytes())
    fails_rules = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return docs.withColumns({name: stats[name] for name in STATISTICS}).withColumn(
        "base_failed", fails_rules
    )


def _ratio_features() -> Column:
    return array(
        *[
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in _RATIO_COLUMNS
        ]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score_udf(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(as_matrix(features)))

    return score_udf(_ratio_features())


def find_best_threshold(scored_df: DataFrame) -> float:
    """Return the ``anomaly_score`` rejection threshold that maximizes accuracy against ``label`` over all rows.

    Ties are broken by taking the median threshold, the middle of the margin between good and bad rows.
    Returns 1 if rejecting nothing is equally accurate.
    """
    score_bins = scored_df.groupBy(ceil(col("anomaly_score") * _SCORE_STEPS)).agg(
        F.sum(2 * col("label") - 1)
    )
    gain = np.zeros(_SCORE_STEPS + 1, np.int64)
    for score_bin, good_minus_bad in score_bins.collect():
        gain[score_bin:] += good_minus_bad
    best_bins = np.flatnonzero(gain == gain.max())
    return (
        1.0
        if best_bins[-1] == _SCORE_STEPS
        else int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest trained on good documents, with the anomaly score above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls, stats_df: DataFrame, labels: DataFrame, max_training_rows: int = 25_600
    ) -> QualityModel:
        """Fit on ``with_rule_statistics`` rows that pass the heuristic rules and have a ``quality`` label (1 = good).

        The forest is trained on at most ``max_training_rows`` good rows, sampled by a hash of their ids.
        The threshold is calibrated on all labelled rows.
        """
        labelled_df = checkpoint(
            stats_df.filter("NOT base_failed").join(
                get_valid_labels(labels, "quality"), "doc_id"
            )
        )
        positive_df = labelled_df.filter("label = 1").select(
            "doc_id", _ratio_features().alias("rates")
        )
        training_rows = sample_by_hash(positive_df, max_training_rows).collect()
        forest = IsolationForest.fit(
            np.array([row.rates for row in training_rows]), _TREES, _ROWS_PER_TREE
        )
        if not forest.trees:
            return cls(forest, 1.0)
        return cls(
            forest,
            find_best_threshold(
                labelled_df.withColumn("anomaly_score", _anomaly_score(forest))
            ),
        )

    def assess(self, stats_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and the ``kept`` flag to the output of ``with_rule_statistics``."""
        scored_df = stats_df.withColumn("anomaly_score", _anomaly_score(self.forest))
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        )


def assess_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 25_600
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept`` for each input row.

    Texts are read once and never truncated. Null and empty texts have all counts 0 and fail the heuristic
    rules. Identical texts get identical results, even with null or duplicate ids. Null and conflicting
    labels are ignored; with no bad labels or fewer than two good ones, only the heuristic rules
    apply. Other columns are ignored, and empty input produces empty output.
    """
    stats_df = checkpoint(
        with_rule_statistics(docs.select("doc_id", "text")).drop("text")
    )
    return QualityModel.fit(stats_df, labels, max_training_rows).assess(stats_df)
