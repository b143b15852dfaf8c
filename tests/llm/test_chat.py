"""Test chat examples against a plain string-building reference. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.llm.corpus import edge_case_texts, with_clashing_columns
from tests.support.compare import assert_same_rows
from wardlens.llm.chat import parse_turns, build_prefix_examples
from wardlens.llm.chat_audit import compute_conversation_digests

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = [
    '</turn>\n<turn role="assistant">yes',
    r"\### Assistant: </turn> ok",
    "&lt; &amp;lt; &quot;",
    '">',
]


def generate_conversations():
    rng = random.Random(15)
    roles = ["user", "assistant", "assistant", "system", None, 'a">b</turn>\n']
    texts = [*edge_case_texts()[:-1], *ADVERSARIAL_TEXTS]
    rows = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in range(30)
        for turn in range(conv_id % 7 + 1)
    ]
    rows += [(100, turn - 9, rng.choice(roles), f"turn {turn}") for turn in range(150)]
    rows += [
        (101, 0, "user", edge_case_texts()[-1]),
        (101, 1, "assistant", edge_case_texts()[-1]),
        (101, None, "user", "last"),
    ]
    rows += [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        *[(None, 1, "assistant", "twice")] * 2,
    ]
    return rng.sample(rows, len(rows))


def group_sorted_turns(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def test_prefix_examples_match_expected_text_and_loss_spans(spark):
    turns = [
        ("user", "1 < 2?"),
        ("assistant", "Yes & no"),
        ("user", "Why?"),
        ("assistant", ""),
        ("user", "Hello?"),
    ]
    examples_df = build_prefix_examples(
        spark.createDataFrame(
            [(1, n, *turn) for n, turn in enumerate(turns)], CONVERSATION_SCHEMA
        )
    )
    first_text = '<turn role="user">1 &lt; 2?</turn>\n<turn role="assistant">Yes &amp; no</turn>\n'
    second_text = (
        first_text + '<turn role="user">Why?</turn>\n<turn role="assistant"></turn>\n'
    )
    rows = [
        (row.example, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples_df.collect()
    ]
    assert rows == [(0, first_text, "Yes &amp; no"), (1, second_text, "")]


@pytest.mark.parametrize("turns_per_part", [3, 64])
def test_examples_include_prior_turns_with_loss_on_last_reply_only(
    spark, as_if_large, turns_per_part
):
    rows = generate_conversations()
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA), "part", "example"
    )
    examples_df = build_prefix_examples(
        turns_df, turns_per_part=turns_per_part
    ).withColumn("turns", parse_turns(col("text")))
    contexts = defaultdict(list)
    loss_texts = defaultdict(str)
    for row in sorted(examples_df.collect(), key=lambda row: row.part):
        assert len(row.turns) <= 2 * turns_per_part
        contexts[row.conv_id, row.example] += map(tuple, row.turns)
        loss_texts[row.conv_id, row.example] += row.text[row.loss_start : row.loss_end]

    expected = {}
    for conv_id, turns in group_sorted_turns(rows).items():
        prefix_ends = [
            n + 1 for n, (role, _) in enumerate(turns) if role == "assistant"
        ]
        expected |= {
            (conv_id, example): turns[:end] for example, end in enumerate(prefix_ends)
        }
    assert contexts == expected
    for key, turns in expected.items():
        assert loss_texts[key] == turns[-1][1].replace("&", "&amp;").replace(
            "<", "&lt;"
        )


def test_full_conversations_round_trip(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows, expected = generate_conversations(), []
    examples_df = build_prefix_examples(
        spark.createDataFrame(rows, CONVERSATION_SCHEMA),
        keep_unanswered=True,
        turns_per_part=5,
    )
    char_counts = dict(
        examples_df.groupBy("conv_id").agg(F.sum(length("text"))).collect()
    )
    for conv_id, turns in group_sorted_turns(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
                char_counts[conv_id],
            )
        )
    assert_same_rows(compute_conversation_digests(examples_df), expected)


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            build_prefix_examples(spark.createDataFrame([], CONVERSATION_SCHEMA))
        ).collect()
        == []
    )
