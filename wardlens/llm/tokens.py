"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlens.llm.arrays import (
    as_numpy,
    split_bytes,
    sizes_to_offsets,
    iter_text_slices,
)
from wardlens.llm.frames import text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
_WORDS_PER_CALL = 256
_LONG_RUN_THRESHOLD = 20_000
# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - _PRINTABLE), start=0x100)
)


class Encoder:
    """A byte-level BPE encoder that deduplicates words within a batch and matches the tokenizer's output exactly.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded once and its
    ids are reused for every occurrence. Latin-script words are encoded by ``tiktoken``, which produces
    the same ids from the same vocabulary several times faster; all others fall back to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {
            token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        added_tokens = {
            token.content: token_id
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._unusual = re.compile(
            "|".join([r"[^\x00-\u024F]", *map(re.escape, added_tokens)])
        )
        byte_lengths = {token_id: len(token) for token, token_id in ranks.items()}
        byte_lengths |= {
            token_id: len(token.encode()) for token, token_id in added_tokens.items()
        }
        self._token_bytes = np.array(
            [
                byte_lengths.get(token_id, 0)
                for token_id in range(max(byte_lengths) + 1)
            ],
            np.uint16,
        )

    @staticmethod
    def check(definition: str) -> None:
        """Raise ``ValueError`` if splitting texts into words first would change the tokenizer's output."""
        spec = json.loads(definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        alters_encoding = (
            pre_tokenizer.get("add_prefix_space")
            or spec["normalizer"]
            or model.get("dropout")
        )
        has_boundary_sensitive_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,")
            for token in spec["added_tokens"]
        )
        merge_ids = [
            model["vocab"].get("".join(pair).replace(" ", ""))
            for pair in model.get("merges", ())
        ]
        if (
            not splits_words
            or alters_encoding
            or has_boundary_sensitive_tokens
            or merge_ids != sorted(merge_ids)
        ):
            raise ValueError(
                "packing needs a byte-level BPE tokenizer that alters no text and has ids in merge order"
            )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield consecutive slices of the UTF-8 texts, each with its flattened token ids and per-text token counts."""
        text_slices = list(iter_text_slices(texts))
        word_splits = [
            _split_into_words(texts[text_slice]) for text_slice in text_slices
        ]
        words = pa.concat_arrays(
            [slice_words for slice_words, _ in word_splits]
        ).dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary)
        word_start = 0
        for text_slice, (_, word_offsets) in zip(text_slices, word_splits):
            token_ids = ids_by_word.take(
                words.indices[word_start : word_start + word_offsets[-1]]
            )
            word_start += word_offsets[-1]
            yield text_slice, as_numpy(token_ids.flatten()), np.diff(
                as_numpy(token_ids.offsets)[word_offsets]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated runs to reduce call overhead, then regroup the ids by word using byte offsets."""
        data, byte_offsets = _get_bytes_and_offsets(words)
        inner_offsets = byte_offsets[1:-1]
        is_run_start = ~_word_boundary_mask(data)[inner_offsets] | (
            np.arange(len(inner_offsets)) % _WORDS_PER_CALL == 0
        )
        runs = (
            split_bytes(
                data,
                np.concatenate([[0], inner_offsets[is_run_start], byte_offsets[-1:]]),
            )
            .cast(pa.string())
            .to_pylist()
        )
        token_ids = np.fromiter(chain.from_iterable(map(self._encode_run, runs)), "<u4")
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    def _encode_run(self, run: str) -> list[int]:
        if len(run) > _LONG_RUN_THRESHOLD or self._unusual.search(run):
            return self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[
                0
            ].ids
        return self._merger.encode_ordinary(run)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the byte offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark guaranteed word boundaries: a space after non-whitespace, or a period or comma after a-z.

    Only printable ASCII and U+00C0 to U+07FF count as non-whitespace. Other boundaries are left unmarked.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= data == 0x20
    is_boundary[1:-1] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    return is_boundary


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading spaces, and the word offsets that delimit each text."""
    data, text_offsets = _get_bytes_and_offsets(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return split_bytes(data, split_offsets), np.searchsorted(
        split_offsets, text_offsets
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_index = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    end = (
        token_counts[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": split_bytes(token_ids, sizes_to_offsets(length) * ID_BYTES),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``text`` and return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's token ids. Only documents that exceed ``capacity`` are
    split: the first piece holds the remainder and the rest are full. ``ids`` holds little-endian
    32-bit integers. Null or empty text yields only ``end_id``. Rows with a null or duplicate id each
    produce their own pieces. Other columns are ignored, and empty input returns an empty DataFrame.

    ``tokenizer_path`` is a ``tokenizers`` file on the submitting machine. It defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds one token or more, not {capacity}")
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    Encoder.check(definition)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in filter(len, batches):
            encoder = encoder or Encoder(definition)
            for text_slice, token_ids, token_counts in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][text_slice],
                    np.insert(token_ids, np.cumsum(token_counts), end_id),
                    token_counts + 1,
                    capacity,
                )

    texts = docs.select("doc_id", text_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )
