"""Tests for the toxicity model on held-out texts. The insults are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_clashing_columns_survive,
    create_documents_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from wardlens.llm.lexicon import ALL_FOLDS, NUM_FOLDS, Lexicon
from wardlens.llm.toxicity import ToxicityModel, extract_dense_features

INSULTS = ["grubwort", "snarlpox", "wexling", "blorkish", "blorker"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def generate_examples(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        words = generate_text(rng, rng.randint(20, 150)).split(" ")
        toxic = int(i % 6 == 0)
        for insult in rng.sample(INSULTS, rng.randint(2, 4) * toxic):
            words.insert(rng.randrange(len(words)), insult)
        yield " ".join(words), toxic


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_examples(11, 600))
    doc_rows = [
        *enumerate(texts),
        *enumerate(edge_case_texts(), start=1000),
        (0, texts[0]),
        (None, texts[1]),
    ]
    label_rows = [
        *enumerate(labels),
        *[(n, 0) for n in range(1000, 1008)],
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (5000, 1),
    ]
    docs = with_clashing_columns(create_documents_df(spark, doc_rows), "label", "fold")
    return ToxicityModel.fit(
        docs,
        with_clashing_columns(create_labels_df(spark, label_rows), "label", "text"),
    )


def test_dense_features_match_hand_computed_values():
    strengths = np.array(
        [[0.9] * (NUM_FOLDS + 1), [0] + [0.4] * NUM_FOLDS, [0] * (NUM_FOLDS + 1)],
        np.float32,
    )
    lexicon = Lexicon(pa.array(["wexling ", "blork"]), strengths)
    texts = pa.array(
        [" YOU w3xl1ng!! a b c d e f g Blorkest\n", "wexling", "wexlings blork", ""]
    )
    features = extract_dense_features(
        texts, np.array([ALL_FOLDS, ALL_FOLDS, 0, 0]), lexicon
    )
    expected = {
        "words": [10, 1, 2, 0],
        "strongest_term": [0.9, 0.9, 0, 0],
        "density_0.35": [0.2, 1, 0, 0],
        "distinct_0.8": [1, 1, 0, 0],
        "second_person": [0.1, 0, 0, 0],
        "aimed_at_second_person": [0.09, 0, 0, 0],
        "capitals": [0.1, 0, 0, 0],
        "punctuation": [0.2, 0, 0, 0],
        "obfuscation": [0.1, 0, 0, 0],
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    texts, labels = zip(*generate_examples(12, 600))
    scores = np.array(
        [
            row.score
            for row in model.score(
                create_documents_df(spark, enumerate(texts))
            ).collect()
        ]
    )
    assert np.mean((scores >= 0.7) == labels) > 0.98
    assert (
        0 <= scores.min()
        and scores.max() <= 1
        and abs(scores.mean() - np.mean(labels)) < 0.02
    )


def test_detects_unseen_suffixes_and_obfuscated_terms(spark, model):
    clean_text = generate_text(random.Random(13), 60)
    texts = [
        clean_text,
        f"{clean_text} blorkiest, WEXLINGS! grubworts",
        f"{clean_text} gru8 grubw0rt sn@rlp0x w.e.x.l.i.n.g",
    ]
    assert [
        row.doc_id
        for row in model.drop_toxic(
            create_documents_df(spark, enumerate(texts)), 0.7
        ).collect()
    ] == [0]


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(edge_case_texts()),
        *[(None, text) for text in edge_case_texts()],
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "score", "raw", "probability"
    )
    scored_rows = model.score(docs).collect()
    scores = [row.score for row in scored_rows]
    assert (
        scores[:8] == scores[8:]
        and scores[0] == scores[1]
        and all(0 <= score < 0.7 for score in scores)
    )
    assert_clashing_columns_survive(scored_rows)
    assert model.drop_toxic(docs, 0.7).collect() == docs.collect()
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0), ([(0, 0)], 0), ([(0, 1)], 0.5), ([(0, 1), (1, 0)], None)],
)
def test_returns_valid_scores_with_insufficient_labels(spark, known, score):
    docs = create_documents_df(
        spark, enumerate(["wexling wexling", "kind words", None])
    )
    scores = [
        row.score
        for row in ToxicityModel.fit(docs, create_labels_df(spark, known), trees=2)
        .score(docs)
        .collect()
    ]
    assert len(scores) == 3 and all(
        0 <= value <= 1 and score in (None, value) for value in scores
    )
