"""Audit formatted chat examples by parsing and hashing their turns and trainable text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.chat import parse_turns, unescape

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _compute_digest(conv_id: object, parts: Iterable[dict]) -> dict:
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        totals = {name: total + part[name] for name, total in totals.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Return one digest row per conversation from ``build_prefix_examples``, using only the formatted text.

    ``turns_sha256`` hashes the role and text of each turn in the last example, each followed by a newline.
    ``loss_sha256`` hashes the unescaped trainable text of all examples in order, and
    ``formatted_chars`` is the total length of their formatted text. SHA-256 must be computed
    sequentially, so the parts of a long conversation are streamed through a single task.
    """
    schema = StructType(
        [examples.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _compute_digest(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    trainable = unescape(
        expr("substr(text, loss_start + 1, loss_end - loss_start)")
    ).alias("text")
    parts = (
        examples.groupBy("conv_id", "part", "n_parts")
        .agg(
            F.sum(length("text")).alias("formatted_chars"),
            expr("first(text) FILTER (WHERE example = n_examples - 1) AS whole"),
            collect_list(
                when(expr("loss_end > loss_start"), struct("example", trainable))
            ).alias("loss"),
        )
        .withColumns(
            {
                "turns": parse_turns(col("whole")),
                "loss": array_join(sort_array("loss")["text"], ""),
            }
        )
        .select(
            "conv_id",
            "part",
            "n_parts",
            "formatted_chars",
            size("turns").alias("n_turns"),
            length("loss").alias("loss_chars"),
            array_join(transform("turns", serialize_turn), "")
            .cast("binary")
            .alias("turns"),
            col("loss").cast("binary"),
        )
    )
    colocated_parts = parts.where("n_parts = 1").union(
        parts.where("n_parts > 1").repartition("conv_id")
    )
    return colocated_parts.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_partition, schema
    )
