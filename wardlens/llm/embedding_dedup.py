"""Exact near-duplicate detection by cosine similarity, using int8 dot products with proven error bounds.

A unit vector ``x`` is quantised to ``scale * codes`` with int8 codes, and ``error`` is the norm of the
residual. By Cauchy-Schwarz, the dot product of two quantised vectors is within ``ex + ey + ex * ey`` of
the true cosine. Codes are multiplied tile by tile, and only pairs whose upper bound reaches the
threshold are recomputed in double precision, so there are no false negatives or false positives.

Compute cost is quadratic in the number of distinct vectors per label. The work is distributed over
tiles of bounded size, and each tile emits one row per linked vector rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, expr

from wardlens.llm.arrays import as_matrix, as_numpy, sizes_to_offsets
from wardlens.llm.groups import (
    get_hot_nodes,
    union_components,
    with_component_representative,
)
from wardlens.operators.skew import salted_join
from wardlens.operators.tiles import replicate_to_tiles
from wardlens.sources.workspace import checkpoint

_MAX_QUANTIZED_VALUE = 127
# Well above the double-precision rounding error of a bound or a cosine.
_ROUNDING_TOLERANCE = 1e-9
# The equivalent margin for single precision, where values of at most 4 are rounded three times.
_PREFILTER_TOLERANCE = 1e-5
_MAX_VALUES_PER_BATCH = 1 << 20
_VALID_VECTOR_FILTER = """
    label IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))
    AND exists(vector, x -> x <> 0)
"""


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalise and quantise finite, non-zero vectors, returning int8 ``codes``, ``scale`` and ``error`` for each."""
    sizes = as_numpy(pc.list_value_length(vectors))
    offsets = sizes_to_offsets(sizes)
    values = as_numpy(vectors.flatten()).astype(np.float64)
    scaled = (
        values
        / np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
        * _MAX_QUANTIZED_VALUE
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(np.add.reduceat(scaled**2, offsets[:-1]))
    error = scale * np.sqrt(np.add.reduceat((scaled - codes) ** 2, offsets[:-1]))
    code_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), codes.astype(np.int8)
    )
    return pa.StructArray.from_arrays(
        [code_lists, scale, error], ["codes", "scale", "error"]
    )


def find_candidate_pairs(
    tile: pa.Table, rows: np.ndarray, columns: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs from the tile's ``rows`` and ``columns`` whose cosine may reach the threshold.

    Dot products are prefiltered using the maximum error across the columns, which gives a single cutoff
    per row. The per-pair upper bound is computed only for pairs that pass the prefilter.
    """
    codes = as_matrix(tile["codes"])
    scale = as_numpy(tile["scale"])
    error = as_numpy(tile["error"])
    # BLAS has no integer matrix product, but floats sum integers exactly as long as they fit in the mantissa.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24 else np.float64
    )
    column_codes = codes[columns].T
    batch_size = _MAX_VALUES_PER_BATCH // (len(columns) + 1) + 1
    margin = (
        (1 + error) * (1 + error[columns].max(initial=0)) - 1 + _PREFILTER_TOLERANCE
    )
    column_scale = scale[columns].astype(codes.dtype)
    cutoff = ((threshold - margin) / scale).astype(codes.dtype)
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        products = codes[batch_rows] @ column_codes
        row, column = np.divmod(
            np.flatnonzero(products * column_scale >= cutoff[batch_rows, None]),
            len(columns),
        )
        a, b = batch_rows[row], columns[column]
        upper_bound = (
            scale[a] * scale[b] * products[row, column]
            + (1 + error[a]) * (1 + error[b])
            - 1
        )
        is_candidate = upper_bound >= threshold - _ROUNDING_TOLERANCE
        yield a[is_candidate], b[is_candidate]


def _find_verified_pairs(
    tile: pa.Table, low: int, high: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    block = as_numpy(tile["block"])
    vectors = as_matrix(tile["vector"]).astype(np.float64)
    # Scaling by a power of two preserves cosines and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = _MAX_VALUES_PER_BATCH // vectors.shape[1] + 1
    for rows, columns in find_candidate_pairs(
        tile, np.flatnonzero(block == low), np.flatnonzero(block == high), threshold
    ):
        if low == high:
            rows, columns = rows[rows < columns], columns[rows < columns]
        for start in range(0, len(rows), batch_size):
            a = rows[start : start + batch_size]
            b = columns[start : start + batch_size]
            is_match = (
                np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
                >= threshold
            )
            yield a[is_match], b[is_match]


def _find_tile_components(
    nodes: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return each linked ``node`` per tile, with its local ``root`` and ``links`` count, including duplicates."""

    def cluster_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        copies = as_numpy(tile["copies"])
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in _find_verified_pairs(
            tile, key[1].as_py(), key[2].as_py(), threshold
        ):
            np.add.at(degrees, a, copies[b])
            np.add.at(degrees, b, copies[a])
            union_components(roots, a, b)
        return pa.table(
            {"node": tile["node"], "root": tile["node"].take(roots), "links": degrees}
        ).filter(degrees > 0)

    keyed_nodes = nodes.selectExpr(
        "struct(label, size(vector) AS width) AS kind",
        "node",
        "copies",
        "vector",
        "int8.*",
    )
    tiles = (
        replicate_to_tiles(keyed_nodes, "kind", "node", block_rows)
        .select("*", "tile.*")
        .drop("tile")
    )
    return tiles.groupBy("kind", "low", "high").applyInArrow(
        cluster_tile, "node binary, root binary, links long"
    )


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = 4096
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    The input needs ``vec_id``, ``embedding`` and ``label``. Two vectors are linked if they have the same
    label and dimension and their cosine similarity is at least ``threshold``. Each connected component
    is identified by its smallest id, and the vector with that id is kept. Rows with a null label, or a
    vector that is null, empty, zero or has a null or non-finite element, are never linked. Every row
    counts as a vector, so duplicate rows link to each other. A component's id is null only if all of
    its ids are null. Other columns are ignored, and empty input produces empty output.

    Identical vectors are deduplicated before comparison. Each task holds about ``2 * block_rows`` vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine threshold is from -1 to 1, not {threshold}")
    hash_exprs = [
        f"lpad(hex(xxhash64({seed}, label, vector)), 16, '0')" for seed in (1, 2)
    ]
    hashed = embeddings.selectExpr("vec_id", "embedding AS vector", "label").withColumn(
        "node",
        expr(f"if({_VALID_VECTOR_FILTER}, unhex({' || '.join(hash_exprs)}), NULL)"),
    )
    nodes = checkpoint(
        hashed.dropna(subset=["node"])
        .groupBy("node", "label", "vector")
        .agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
        .withColumn(
            "int8",
            arrow_udf(quantise, "codes array<tinyint>, scale double, error double")(
                "vector"
            ),
        )
    )
    tile_components = checkpoint(_find_tile_components(nodes, threshold, block_rows))
    node_clusters = (
        with_component_representative(
            nodes.select("node", "first", "copies"),
            tile_components.select("node", "root"),
        )
        .join(
            tile_components.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .selectExpr("node", "leader", "copies - 1 + coalesce(links, 0) AS n_links")
    )
    # Invalid vectors get their own join key, which is longer than any node key and so never matches.
    fallback_key = expr("unhex(sha2(string(vec_id), 256))")
    members = hashed.select("vec_id", coalesce("node", fallback_key).alias("node"))
    return (
        salted_join(
            members,
            node_clusters,
            ["node"],
            "left",
            get_hot_nodes(nodes),
            row_id="vec_id",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
