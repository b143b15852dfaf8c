"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

A fingerprint's coordinates are its Hamming distances to a fixed set of reference fingerprints, the
pivots. By the triangle inequality, two fingerprints within ``d`` bits differ by at most ``d`` in
every coordinate. Pairs whose largest coordinate difference exceeds ``d`` are therefore pruned, and the
exact Hamming distance is computed only for the remaining candidates.

The coordinates also provide blocking keys for candidate generation. The 64 bits are split into ``d + 3``
sectors, each with pivots whose set bits all lie inside it. The distance to such a pivot, minus
the distance to zero, depends only on that sector. A matching pair is identical in at least three sectors,
so it shares a blocking key, or *cell*: the relative coordinates of some three sectors. There are no false
negatives, and about one in a hundred million unrelated pairs becomes a candidate.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from wardlens.llm.arrays import as_numpy, sizes_to_offsets, slice_by_size
from wardlens.llm.frames import pack_input_columns, text_bytes, unpack_input_columns
from wardlens.llm.groups import (
    get_hot_nodes,
    union_components,
    with_component_representative,
)
from wardlens.operators.skew import salted_join
from wardlens.operators.tiles import replicate_to_tiles
from wardlens.sources.workspace import checkpoint

HASH_SEED = 42
MAX_DISTANCE = 8
_SECTORS_PER_CELL = 3
_PIVOTS_PER_SECTOR = 10
_NUM_GLOBAL_PIVOTS = 32
_MAX_MEMBERS_PER_BATCH = 1 << 18


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes."""
    hashes = hash_shingles(text, shingle_words)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


@dataclass(frozen=True)
class Pivots:
    """Reference fingerprints: per-sector pivots (``families``) and global pivots spanning all 64 bits (``wide``)."""

    families: tuple[tuple[int, ...], ...]
    wide: tuple[int, ...]

    @classmethod
    def for_distance(cls, max_distance: int) -> Pivots:
        random_bits = random.Random(0).getrandbits
        num_sectors = max_distance + _SECTORS_PER_CELL
        bounds = [64 * sector // num_sectors for sector in range(num_sectors + 1)]
        sector_pivots = [
            tuple(random_bits(end - start) << start for _ in range(_PIVOTS_PER_SECTOR))
            for start, end in zip(bounds, bounds[1:])
        ]
        return cls(
            tuple(sector_pivots),
            tuple(random_bits(64) for _ in range(_NUM_GLOBAL_PIVOTS)),
        )

    def distance_table(self, fingerprints: np.ndarray) -> np.ndarray:
        pivots = np.array([0, *self.wide, *sum(self.families, ())], np.uint64)
        return np.stack(
            [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], axis=1
        ).view(np.int8)

    def cells(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each fingerprint (``node``) into one row per blocking key (``cell``)."""

        def relative_distance_sql(pivot: int) -> str:
            return f"bit_count(node ^ {np.uint64(pivot).view(np.int64)}L) - bit_count(node)"

        sector_coords = {
            f"place_{i}": ", ".join(map(relative_distance_sql, pivots))
            for i, pivots in enumerate(self.families)
        }
        sector_combinations = combinations(sector_coords, _SECTORS_PER_CELL)
        cell_keys = [
            xxhash64(lit(i), *sector_cols)
            for i, sector_cols in enumerate(sector_combinations)
        ]
        hashed_df = fingerprints.selectExpr(
            "node",
            *[
                f"xxhash64({coords}) AS {name}"
                for name, coords in sector_coords.items()
            ],
        )
        return hashed_df.select("node", explode(array(*cell_keys)).alias("cell"))


def _iter_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs as (left, right) arrays of member indices, with each left index at most once per batch."""
    sizes = as_numpy(pc.list_value_length(tiles["members"]))
    offsets = sizes_to_offsets(sizes)
    left = np.arange(offsets[-1])
    tile_end = np.repeat(offsets[1:], sizes)
    high_block_start = np.repeat(offsets[:-1] + as_numpy(tiles["low_size"]), sizes)
    cross_block_start = np.where(left < high_block_start, high_block_start, tile_end)
    right = np.where(
        np.repeat(as_numpy(tiles["diagonal"]), sizes), left + 1, cross_block_start
    )
    while (in_bounds := right < tile_end).any():
        left = left[in_bounds]
        right = right[in_bounds]
        tile_end = tile_end[in_bounds]
        yield left, right
        right = right + 1


def _find_spanning_edges(
    tiles: pa.RecordBatch, pivots: Pivots, max_distance: int
) -> pa.RecordBatch:
    fingerprints, fingerprint_idx = np.unique(
        as_numpy(tiles["members"].flatten()), return_inverse=True
    )
    bits = fingerprints.view(np.uint64)
    pivot_distances = pivots.distance_table(bits)
    roots = np.arange(len(bits))
    for left, right in _iter_candidate_pairs(tiles):
        a = fingerprint_idx[left]
        b = fingerprint_idx[right]
        is_candidate = (
            np.abs(pivot_distances[a] - pivot_distances[b]).max(axis=1) <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        union_components(roots, a[is_match], b[is_match])
    is_non_root = roots != np.arange(len(bits))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 512
) -> DataFrame:
    """Return spanning edges (``a``, ``b``) that connect all distinct ``node`` values within ``max_distance`` bits.

    Cells with more than ``block_rows`` fingerprints are split into tiles and distributed across tasks.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    pivots = Pivots.for_distance(max_distance)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                as_numpy(pc.list_value_length(batch["members"])), _MAX_MEMBERS_PER_BATCH
            ):
                yield _find_spanning_edges(batch[row_slice], pivots, max_distance)

    # A retried task may span the same components with different edges, so checkpoint each task's complete output.
    return checkpoint(
        replicate_to_tiles(pivots.cells(fingerprints), "cell", "node", block_rows)
        .selectExpr("cell", "tile.low", "tile.high", "block", "node")
        .repartition("cell", "low", "high")
        .groupBy("cell", "low", "high")
        .agg(
            expr("collect_list(node) FILTER (WHERE block = low) AS lows"),
            expr("collect_list(node) FILTER (WHERE block > low) AS highs"),
        )
        .selectExpr(
            "concat(lows, highs) AS members",
            "size(lows) AS low_size",
            "low = high AS diagonal",
        )
        .filter("size(members) > 1")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def _unique_row_key() -> Column:
    """Build a row key that sorts by id with nulls last, using a text hash to disambiguate null or duplicate ids."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_bytes()).alias("text_hash"),
    )


def _build_fingerprint_tables(
    docs: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document fingerprints (``node``), and distinct ones with their ``first`` row key and ``copies`` count."""
    if shingle_words < 1:
        raise ValueError(f"a shingle has one word or more, not {shingle_words}")

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    doc_fingerprints = checkpoint(
        docs.select(
            _unique_row_key().alias("identity"), simhash_udf(text_bytes()).alias("node")
        )
    )
    nodes = doc_fingerprints.groupBy("node").agg(
        F.min("identity").alias("first"), count("*").alias("copies")
    )
    return doc_fingerprints, checkpoint(nodes)


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` per input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Only ASCII letters are lowercased. A text with fewer
    than ``shingle_words`` words forms a single shingle; null and blank texts have fingerprint zero and
    are clustered normally. Texts are never truncated. Rows with a null or duplicate id are
    clustered by their own text, and a cluster with only null ids has a null ``component_id``. Other columns
    are ignored, and empty input produces empty output.
    """
    doc_fingerprints, nodes = _build_fingerprint_tables(docs, shingle_words)
    components = with_component_representative(
        nodes, find_fingerprint_edges(nodes, max_distance)
    ).select("node", "leader")
    clustered_df = salted_join(
        doc_fingerprints,
        components,
        ["node"],
        hot=get_hot_nodes(nodes),
        row_id="identity",
    )
    return clustered_df.selectExpr(
        "identity.doc_id", "node AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, choosing the smallest id and preserving all columns."""
    _, nodes = _build_fingerprint_tables(docs, shingle_words)
    components = with_component_representative(
        nodes, find_fingerprint_edges(nodes, max_distance)
    )
    representatives = components.filter("first = leader").selectExpr(
        "leader AS identity"
    )
    retained_df = docs.select(
        pack_input_columns(), _unique_row_key().alias("identity")
    ).join(representatives, "identity", "left_semi")
    return unpack_input_columns(retained_df.dropDuplicates(["identity"]))
