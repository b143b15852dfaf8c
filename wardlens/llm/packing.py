"""Pack document pieces from the whole corpus into as few training sequences as possible."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlens.functions.literals import typed_literal, create_literal_df
from wardlens.llm.frames import (
    INPUT_STRUCT_COL,
    pack_input_columns,
    unpack_input_columns,
)
from wardlens.llm.packing_plan import Layout, plan_layouts
from wardlens.operators.skew import get_shuffle_partitions
from wardlens.sources.workspace import materialize_table

_BLOCKS_PER_TASK = 16
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def _iter_slots(layouts: list[Layout]) -> Iterator[dict[str, int]]:
    """Yield one slot per run of each layout, with the rank range of the same-length pieces assigned to it."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * layout.sequences
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "per_sequence": n_pieces,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            offset += length * n_pieces
        sequence_id += layout.sequences


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` within each length.

    Frequent lengths, especially the full sequence length, are ranked in multiple blocks to avoid skew.
    """
    block_rows = (
        sum(histogram.values()) // (_BLOCKS_PER_TASK * get_shuffle_partitions(df)) + 1
    )
    block_counts = [
        histogram.get(length, 0) // block_rows + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    salted = df.withColumn(
        "block", pmod("lot", typed_literal(block_counts, "array<int>")[col("length")])
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    # Safe to broadcast: the size is bounded by one block per length plus a few per task.
    blocks = broadcast(
        salted.groupBy("length", "block")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    rank_in_block = row_number().over(
        Window.partitionBy("length", "block").orderBy("lot")
    )
    return salted.join(blocks, ["length", "block"]).withColumn(
        "rank", col("earlier") + rank_in_block - 1
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    small_shares: Sequence[float] = (0.25, 0.35, 0.45),
    groups: int = 256,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``.

    Large pieces are rounded up within ``groups`` groups of equal count. Optimal configurations are
    computed for the rounded sizes and filled with actual pieces, then small pieces are added by best
    fit. Each fraction of the capacity in ``small_shares`` is tried as the small-piece threshold, and the
    plan with the fewest sequences is used. Only the length histogram is collected to the driver; each
    piece is then placed by its rank among pieces of the same length. Sequence ids are consecutive from 0.

    Pieces of equal length are ranked by row hash, so reruns are deterministic, and duplicate rows get
    distinct positions. A length that is null or outside 1 to ``capacity`` raises ``ValueError``. Other
    columns pass through unless an output column has the same name, and empty input produces empty output.
    """
    if not 0 < min(small_shares) <= max(small_shares) < 1 or groups < 1:
        raise ValueError("small_shares must be between 0 and 1, and groups at least 1")
    inputs = pieces.select(
        pack_input_columns(), col("length").cast("long").alias("length")
    )
    hashed = materialize_table(
        inputs.withColumn("lot", xxhash64(col(INPUT_STRUCT_COL).cast("string"))),
        "pieces",
    )
    histogram = dict(
        hashed.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plans = [plan_layouts(histogram, capacity, share, groups) for share in small_shares]
    layouts = min(plans, key=lambda plan: sum(layout.sequences for layout in plan))
    # Safe to broadcast: the plan has a few layouts per length, regardless of the number of pieces.
    slots = broadcast(
        create_literal_df(pieces.sparkSession, _iter_slots(layouts), _SLOT_SCHEMA)
    )
    return unpack_input_columns(
        _rank_within_length(hashed, histogram)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank"),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per ``sequence_id``, with ``ids`` and ``pieces``.

    The piece offsets provide the boundaries needed to build an attention mask.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
