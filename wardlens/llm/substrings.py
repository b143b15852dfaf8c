"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

When a text is split into blocks of ``b`` words, every span of ``2b - 1`` words contains a complete block.
Only those blocks, the anchors, are indexed, and every sliding window of ``b`` words probes the index.
Each hit is extended left and right into every window of ``min_words`` words that contains it. These
extensions are matched to those of the anchors by digest, which avoids generating pairs even when a million
documents share an anchor. Consecutive matches from the same source are merged into maximal duplicate spans.

Documents are hash-partitioned into shards and digests into buckets, both of bounded size. A shard emits each
distinct digest at most twice, regardless of its frequency, and sends one row of arrays to each bucket.
The texts are shuffled once, and all three passes over them reuse that shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlens.llm.arrays import as_numpy, sizes_to_offsets, find_run_starts
from wardlens.llm.frames import (
    INPUT_STRUCT_COL,
    pack_input_columns,
    text_bytes,
    unpack_input_columns,
)
from wardlens.operators.skew import get_shuffle_partitions

_SHARDS_PER_BUCKET = 3
# A probe packs 30 digest bits and these two low-order flags into 32 bits. False positives are dropped after extension.
_IS_ANCHOR = 1
_IN_SEVERAL_DOCS = 2
_FLAG_BITS = 2
_KEY_BITS = 30
_ROUTING_SCHEMA = "shard int, bucket int"
_OCCURRENCE_SCHEMA = "position array<int>, doc_id array<long>, start array<int>"
_RESULT_SCHEMA = """text binary, n_words long, n_removed long,
    repeats array<struct<start int, end int, source_id long, source_start int>>"""


class _Shard:
    """A shard's documents as a flat array of word hashes, sorted so that positions are stable across passes."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.docs["text"].to_pylist()
        word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in self.texts
        ]
        self.sizes = np.array(list(map(len, word_hashes)))
        self.words = np.concatenate(word_hashes)
        self.bounds = sizes_to_offsets(self.sizes)
        self.row = np.repeat(np.arange(len(word_hashes), dtype=np.int32), self.sizes)
        self.start = (np.arange(len(self.words)) - self.bounds[self.row]).astype(
            np.int32
        )

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return as_numpy(self.docs["doc_id"].fill_null(0))[self.row[positions]]

    def windows(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows within a document, skipping null ids."""
        return np.flatnonzero(
            self.start + width
            <= (self.sizes * as_numpy(self.docs["doc_id"].is_valid()))[self.row]
        )

    def digests(self, positions: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window at each position. Different seeds give independent hashes."""
        digests = np.zeros(len(self.words), np.uint64)
        for offset in range(min(width, len(digests))):
            multiplier = np.uint64(
                xxhash.xxh3_64_intdigest(str(offset).encode(), seed) | 1
            )
            digests[: len(digests) - offset] += self.words[offset:] * multiplier
        return digests[positions]


def _min_max_positions(
    positions: np.ndarray, order: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum.reduceat(positions[order], run_starts), np.maximum.reduceat(
        positions[order], run_starts
    )


def _group_by_shard_and_bucket(
    shard: np.ndarray | int, bucket: np.ndarray | int, **columns: np.ndarray
) -> pa.Table:
    """Collect consecutive entries with the same shard and bucket into one row of list columns."""
    shard, bucket = (key.astype(np.int32) for key in np.broadcast_arrays(shard, bucket))
    run_starts = find_run_starts(shard, bucket)
    offsets = np.append(run_starts, len(shard)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table(
        {"shard": shard[run_starts], "bucket": bucket[run_starts], **list_columns}
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return as_numpy(pc.list_flatten(table[column]))


def _get_source_shards(table: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        as_numpy(table["shard"]), as_numpy(pc.list_value_length(table[column]))
    )


@dataclass(frozen=True)
class _DuplicateSubstringSearch:
    """Search stages: ``probe``, ``extend`` and ``cut`` run per shard; ``look_up`` and ``match`` run per bucket."""

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def _blocks(
        self, shard: _Shard
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the window positions, their sort order by key, the start of each key's run, and the distinct keys."""
        positions = shard.windows(self.block_words)
        keys = (shard.digests(positions, self.block_words) >> 8) % np.uint64(
            self.buckets << _KEY_BITS
        )
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        return positions, order, run_starts, keys[order[run_starts]]

    def probe(self, docs: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        positions, order, run_starts, keys = self._blocks(shard)
        is_anchor = np.logical_or.reduceat(
            shard.start[positions[order]] % self.block_words == 0, run_starts
        )
        first, last = _min_max_positions(positions, order, run_starts)
        flags = (
            is_anchor * _IS_ANCHOR
            + (shard.row[first] != shard.row[last]) * _IN_SEVERAL_DOCS
        )
        probes = (keys << _FLAG_BITS).astype(np.int32) | flags.astype(np.int32)
        return _group_by_shard_and_bucket(
            docs["shard"][0].as_py(), keys >> _KEY_BITS, probes=probes
        )

    def look_up(self, table: pa.Table) -> pa.Table:
        """Mark a probe as a hit if its key matches an anchor and occurs in more than one document."""
        probes = _flatten_column(table, "probes")
        keys, key_idx, key_counts = np.unique(
            probes >> _FLAG_BITS, return_inverse=True, return_counts=True
        )
        is_anchor = np.zeros(len(keys), bool)
        is_shared = key_counts > 1
        is_anchor[key_idx[probes & _IS_ANCHOR > 0]] = True
        is_shared[key_idx[probes & _IN_SEVERAL_DOCS > 0]] = True
        return _group_by_shard_and_bucket(
            _get_source_shards(table, "probes"),
            table["bucket"][0].as_py(),
            hits=(is_anchor & is_shared)[key_idx],
        )

    def extend(self, docs: pa.Table, probe_results: pa.Table) -> pa.Table:
        """Extend hits and emit each distinct window's first occurrence, plus its last if that is in another document."""
        shard = _Shard(docs)
        block_positions, order, run_starts, _ = self._blocks(shard)
        is_hit = np.zeros(len(shard.words), bool)
        is_hit[block_positions[order]] = np.repeat(
            _flatten_column(probe_results.sort_by("bucket"), "hits"),
            np.diff(run_starts, append=len(order)),
        )
        cumulative_hits = sizes_to_offsets(is_hit)
        positions = shard.windows(self.min_words)
        positions = positions[
            cumulative_hits[positions + self.min_words - self.block_words + 1]
            > cumulative_hits[positions]
        ]

        digest, bucket = self._identify(shard, positions)
        order = np.argsort(digest)
        first, last = _min_max_positions(
            np.arange(len(order)), order, find_run_starts(digest[order], bucket[order])
        )
        emit_idx = np.sort(
            np.concatenate(
                [first, last[shard.row[positions[first]] != shard.row[positions[last]]]]
            )
        )
        emit_idx = emit_idx[np.argsort(bucket[emit_idx], kind="stable")]
        emit_positions = positions[emit_idx].astype(np.int32)
        occurrences = {
            "position": emit_positions,
            "doc_id": shard.doc_ids(emit_positions),
            "start": shard.start[emit_positions],
        }
        return _group_by_shard_and_bucket(
            docs["shard"][0].as_py(),
            bucket[emit_idx],
            digest=digest[emit_idx],
            **occurrences,
        )

    def _identify(
        self, shard: _Shard, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each window to an independent digest and bucket, so a larger corpus's extra buckets reduce collisions."""
        bucket = (shard.digests(positions, self.min_words, seed=1) >> 32) % np.uint64(
            self.buckets
        )
        return shard.digests(positions, self.min_words, seed=2).view(np.int64), bucket

    def match(self, extensions: pa.Table) -> pa.Table:
        """Map each extension that also occurs under a smaller ``doc_id`` to its first occurrence in the corpus."""
        digest, doc_id, start = (
            _flatten_column(extensions, column)
            for column in ("digest", "doc_id", "start")
        )
        order = np.lexsort((start, doc_id, digest))
        run_starts = find_run_starts(digest[order])
        source_idx = np.empty_like(order)
        source_idx[order] = np.repeat(
            order[run_starts], np.diff(run_starts, append=len(order))
        )
        is_duplicate = doc_id[source_idx] < doc_id
        sources = {
            "doc_id": doc_id[source_idx[is_duplicate]],
            "start": start[source_idx[is_duplicate]],
        }
        shard = _get_source_shards(extensions, "digest")[is_duplicate]
        position = _flatten_column(extensions, "position")[is_duplicate]
        return _group_by_shard_and_bucket(
            shard, extensions["bucket"][0].as_py(), position=position, **sources
        )

    def _repeated(
        self, shard: _Shard, matches: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of all duplicate windows in the shard, with each source's id and start offset."""
        positions = (
            shard.windows(self.min_words) if len(matches) else np.zeros(0, np.int64)
        )
        digest, bucket = self._identify(shard, positions)
        matched_windows = np.searchsorted(
            positions, _flatten_column(matches, "position")
        )
        match_idx = as_numpy(
            pc.index_in(digest, pa.array(digest[matched_windows])).fill_null(0)
        )
        source_id = _flatten_column(matches, "doc_id")[match_idx]
        source_start = _flatten_column(matches, "start")[match_idx]
        is_match = (digest[matched_windows[match_idx]] == digest) & (
            bucket[matched_windows[match_idx]] == bucket
        )
        is_duplicate = is_match & (source_id < shard.doc_ids(positions))
        return (
            positions[is_duplicate],
            source_id[is_duplicate],
            source_start[is_duplicate],
        )

    def cut(self, docs: pa.Table, matches: pa.Table) -> pa.Table:
        shard = _Shard(docs)
        positions, source_id, source_start = self._repeated(shard, matches)
        run_starts = find_run_starts(
            shard.row[positions],
            source_id,
            positions - source_start,
            positions - np.arange(len(positions)),
        )
        span_starts = positions[run_starts]
        span_lengths = (
            np.diff(run_starts, append=len(positions)) + self.min_words - 1
        ).astype(np.int32)
        duplicate_spans = pa.StructArray.from_arrays(
            [
                shard.start[span_starts],
                shard.start[span_starts] + span_lengths,
                source_id[run_starts],
                source_start[run_starts],
            ],
            ["start", "end", "source_id", "source_start"],
        )
        size = len(shard.words) + 1
        remove_mask = (
            np.cumsum(
                np.bincount(span_starts, minlength=size)
                - np.bincount(span_starts + span_lengths, minlength=size)
            )
            > 0
        )
        for row in np.unique(shard.row[span_starts]):
            keep_mask = ~remove_mask[shard.bounds[row] : shard.bounds[row + 1]]
            shard.texts[row] = b"".join(
                compress(re.findall(rb"\S+\s*", shard.texts[row]), keep_mask.tolist())
            )
        return pa.table(
            {
                INPUT_STRUCT_COL: shard.docs[INPUT_STRUCT_COL],
                "text": pa.array(shard.texts, pa.binary()),
                "n_words": shard.sizes,
                "n_removed": np.diff(sizes_to_offsets(remove_mask)[shard.bounds]),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(span_starts, shard.bounds).astype(np.int32),
                    duplicate_spans,
                ),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a smaller integer ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``repeats``, which holds each duplicate span's ``start`` and exclusive
    ``end`` in words and the location of its earliest source. Duplicates are detected on the original input, and
    retained words keep their trailing whitespace. Passages are considered equal if their bucket and
    64-bit digest match, giving about one false positive per 10**13 passages at any corpus size.

    Null texts stay null and, like empty texts, have zero words. Texts are never truncated. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns pass through unless they collide with an output column, and empty input produces empty output.
    Each task holds ``shard_bytes`` of text at a time and needs about 25 times that much memory.
    """
    if min_words < 1:
        raise ValueError(f"a repeat has one word or more, not {min_words}")
    min_shards = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    num_shards, num_buckets = (
        max(count, get_shuffle_partitions(docs))
        for count in (min_shards, min_shards // _SHARDS_PER_BUCKET)
    )
    search = _DuplicateSubstringSearch(min_words, num_buckets)

    input_struct = (
        pack_input_columns()
        .withField("text", isnotnull("text"))
        .alias(INPUT_STRUCT_COL)
    )
    sharded_df = (
        docs.select(
            input_struct,
            col("doc_id").cast("long").alias("doc_id"),
            text_bytes().alias("text"),
        )
        .withColumn(
            "shard", pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
        )
        .repartition("shard")
    )

    def apply_per_shard(
        func: Callable, bucket_results: DataFrame, schema: str | StructType
    ) -> DataFrame:
        cogrouped = sharded_df.groupBy("shard").cogroup(bucket_results.groupBy("shard"))
        return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)

    def apply_per_group(
        df: DataFrame, key: str, func: Callable, fields_ddl: str
    ) -> DataFrame:
        return df.groupBy(key).applyInArrow(
            lambda group: func(group), f"{_ROUTING_SCHEMA}, {fields_ddl}"
        )

    probes = apply_per_group(sharded_df, "shard", search.probe, "probes array<int>")
    probe_results = apply_per_group(
        probes, "bucket", search.look_up, "hits array<boolean>"
    )
    extensions = apply_per_shard(
        search.extend,
        probe_results,
        f"{_ROUTING_SCHEMA}, digest array<long>, {_OCCURRENCE_SCHEMA}",
    )
    matches = apply_per_group(extensions, "bucket", search.match, _OCCURRENCE_SCHEMA)
    results = apply_per_shard(
        search.cut,
        matches,
        StructType(
            [sharded_df.schema[INPUT_STRUCT_COL], *StructType.fromDDL(_RESULT_SCHEMA)]
        ),
    )
    result_cols = {name: col(name) for name in ("n_words", "n_removed", "repeats")}
    return unpack_input_columns(
        results,
        text=when(col(INPUT_STRUCT_COL)["text"], col("text").cast("string")),
        **result_cols,
    )
