"""A language-agnostic lexicon of abusive words and stems, learned from labelled texts.

Scoring a text with strengths learned from its own label causes target leakage, so a model would rely
too heavily on the lexicon. Texts are therefore split into folds, and each term has one out-of-fold
strength per fold plus one learned from all folds.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, desc, greatest, lit, sqrt, when

from wardlens.llm.arrays import as_numpy, iter_text_slices

NUM_FOLDS = 5
ALL_FOLDS = NUM_FOLDS
STEM_LENGTHS = (4, 5, 6, 7)
MIN_STRENGTH = 0.2
_WILSON_Z_SCORE = 2.0
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
# Matches digits or symbols between letters ("id10t") and delimiter-separated single letters ("i.d.i.o.t").
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|^\pL([._-]\pL){3,}$"
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")


class TokenizedTexts:
    """Dictionary-encoded words. Each word has a document index (``doc``) and a vocabulary index (``number``)."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        self.doc = np.repeat(
            np.arange(len(texts)), as_numpy(pc.list_value_length(word_lists))
        )[as_numpy(non_empty)]
        self.number = as_numpy(encoded.indices)
        self.raw = encoded.dictionary
        self.bare = pc.utf8_trim(self.raw, _PUNCTUATION)
        lowercased = pc.utf8_lower(self.bare)
        self.obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in lowercased.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            lowercased, self.obfuscated, pa.array(deobfuscated, lowercased.type)
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary's words with a trailing space, then their stems of each length (null if too short)."""
        yield pc.binary_join_element_wise(
            self.plain, *[pa.scalar(literal, self.plain.type) for literal in ("", " ")]
        )
        lengths = pc.utf8_length(self.plain)
        for size in STEM_LENGTHS:
            yield pc.if_else(
                pc.greater_equal(lengths, size),
                pc.utf8_slice_codeunits(self.plain, 0, size),
                None,
            )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each term, per fold."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            examples = batch[text_slice]
            words = TokenizedTexts(examples["text"])
            column_idx = 2 * as_numpy(examples["fold"]) + as_numpy(examples["label"])
            for terms in words.terms():
                encoded = terms.dictionary_encode(null_encoding="encode")
                n_terms = len(encoded.dictionary)
                term_idx = as_numpy(encoded.indices)[words.number]
                doc_idx, term_idx = np.divmod(
                    as_numpy(pc.unique(words.doc * n_terms + term_idx)), n_terms
                )
                counts = np.bincount(
                    column_idx[doc_idx] * n_terms + term_idx,
                    minlength=2 * NUM_FOLDS * n_terms,
                ).reshape(2 * NUM_FOLDS, n_terms)
                yield pa.record_batch(
                    [encoded.dictionary, *counts], ["term", *_count_column_names()]
                )


def _count_column_names() -> list[str]:
    return [
        f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
    ]


def _term_strength(held_out_fold: int, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, rescaled from ``[base_rate, 1]`` to ``[0, 1]``."""
    folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
    clean, toxic = (
        sum(col(f"{label}_{fold}") for fold in folds) for label in ("clean", "toxic")
    )
    z = _WILSON_Z_SCORE
    margin = z * sqrt(toxic * clean / greatest(toxic + clean, lit(1)) + z * z / 4)
    strength = ((toxic + z * z / 2 - margin) / (toxic + clean + z * z) - base_rate) / (
        1 - base_rate
    )
    # Score weak terms like out-of-vocabulary ones, or their presence in the lexicon would leak held-out labels.
    return when(strength >= MIN_STRENGTH, strength).otherwise(0)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their toxicity strengths.

    ``strengths`` has one column per held-out fold and one for ``ALL_FOLDS``. Its last row is all zeros
    and is used for out-of-vocabulary terms.
    """

    terms: pa.Array
    strengths: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
        """Learn the top ``max_terms`` terms by strength from rows of ``text``, ``label`` and ``fold``."""
        count_columns = _count_column_names()
        top_terms = (
            examples.mapInArrow(
                _count_terms,
                ", ".join(["term string", *[f"{name} long" for name in count_columns]]),
            )
            .filter("trim(term) <> ''")
            .groupBy("term")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
            .select(
                "term",
                array(
                    *[_term_strength(fold, base_rate) for fold in range(NUM_FOLDS + 1)]
                ).alias("strengths"),
            )
            .filter(array_max("strengths") > 0)
            .orderBy(desc(array_max("strengths")), "term")
            .take(max_terms)
        )
        strengths = np.array(
            [*[row.strengths for row in top_terms], [0] * (NUM_FOLDS + 1)], np.float32
        )
        return cls(pa.array([row.term for row in top_terms], pa.string()), strengths)

    def strength_of(self, words: TokenizedTexts, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum term strength, learned with its text's fold held out."""
        term_indices = [
            as_numpy(pc.index_in(terms, self.terms).fill_null(-1))
            for terms in words.terms()
        ]
        return np.max([self.strengths[indices] for indices in term_indices], axis=0)[
            words.number, folds[words.doc]
        ]
