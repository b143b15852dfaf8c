"""Test tokenization against the reference tokenizer, and bin packing against plain best fit and the lower bound."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_clashing_columns_survive,
    create_documents_df,
    edge_case_texts,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from wardlens.llm.packing import assemble_sequences, pack_pieces
from wardlens.llm.packing_plan import (
    pack_best_fit,
    optimal_configurations,
    plan_layouts,
    round_up_in_groups,
)
from wardlens.llm.tokens import Encoder, tokenize_into_pieces

FRAGMENTS = [*" \n\t.,'sa1é×  \u0085😀\0", "  ", "the", "'ll", "<|endoftext|>"]
hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


@hypothesis_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    [(_, ids, token_counts)] = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(token_counts)[:-1])
    ] == list(map(encode, texts))


def test_rejects_tokenizer_that_alters_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            create_documents_df(spark, []),
            tokenizer_path=f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_groups_have_equal_counts_and_are_rounded_up():
    groups = round_up_in_groups({9: 1, 8: 3, 7: 1, 5: 4}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_optimal_configurations_improve_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert sum(layout.sequences for layout in pack_best_fit([], histogram, 100)) == 1100
    assert (
        sum(sequences for _, sequences in optimal_configurations(histogram, 100)) == 900
    )
    assert (
        sum(layout.sequences for layout in plan_layouts(histogram, 100, 0.2, 5)) == 900
    )


@hypothesis_settings
@given(
    histogram=st.dictionaries(
        st.integers(1, 60), st.integers(1, 30) | st.integers(1, 10**11)
    ),
    groups=st.sampled_from([1, 3, 64]),
    small_share=st.sampled_from([0.05, 0.25, 0.6]),
)
def test_plan_packs_each_piece_once_within_approximation_bound(
    histogram, groups, small_share
):
    layouts = plan_layouts(histogram, 60, small_share, groups)
    packed_counts = Counter()
    for layout in layouts:
        assert 0 < layout.tokens <= 60
        for length, piece_count in layout.runs:
            packed_counts[length] += piece_count * layout.sequences
    assert packed_counts == histogram
    best_fit_count = sum(
        layout.sequences for layout in pack_best_fit([], histogram, 60)
    )
    upper_bound = (
        max(
            best_fit_count + sum(histogram.values()) / groups + groups,
            best_fit_count / (1 - small_share),
        )
        + 1
    )
    assert sum(layout.sequences for layout in layouts) <= upper_bound


def test_documents_round_trip_through_packed_sequences(spark, as_if_large, encode):
    rng, capacity = random.Random(1), 128
    boundary_texts = [
        " a" * token_count for token_count in (capacity - 1, capacity, 2 * capacity - 1)
    ]
    rows = list(
        enumerate(
            [
                *edge_case_texts(),
                *boundary_texts,
                *[generate_text(rng, rng.randint(1, 90)) for _ in range(400)],
            ]
        )
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_clashing_columns(create_documents_df(spark, rows), "length"), capacity
        ),
        capacity,
    )
    sequences = assemble_sequences(packed_df).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.piece] = ids[piece.offset : offset]
        assert offset == len(ids) <= capacity

    expected = {doc_id: [*encode(text), 2] for doc_id, text in rows}
    for doc_id, ids in expected.items():
        first, *rest = (
            pieces_by_doc[doc_id][index] for index in range(len(pieces_by_doc[doc_id]))
        )
        assert sum(rest, first) == ids and all(len(piece) == capacity for piece in rest)
    for row in packed_df.collect():
        assert (
            expected[row.doc_id][row.start : row.start + row.length]
            == pieces_by_doc[row.doc_id][row.piece]
        )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert len(sequences) <= 1.005 * sum(map(len, expected.values())) / capacity + 1


def test_duplicate_and_null_id_rows_get_unique_positions_regardless_of_partitioning(
    spark,
):
    docs = create_documents_df(
        spark, [(1, "a b c")] * 5 + [(None, "a b c"), (None, None), (2, None)]
    )
    pieces_df = with_clashing_columns(tokenize_into_pieces(docs, 9), "OFFSET", "rank")
    rows = pack_pieces(pieces_df, 9).collect()
    assert len({(row.sequence_id, row.OFFSET) for row in rows}) == 8 and {
        row.sequence_id for row in rows
    } == {0, 1, 2}
    assert_clashing_columns_survive(rows)
    assert_same_rows(pack_pieces(pieces_df.repartition(3), 9), rows)


def test_empty_input(spark):
    assert (
        pack_pieces(tokenize_into_pieces(create_documents_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(spark.createDataFrame([(5,), (length,)], "length int"), 10)
