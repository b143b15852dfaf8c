"""Shared conventions for corpus operators: text sanitization, word boundaries and column pass-through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
INPUT_STRUCT_COL = "box"


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_bytes(column: str = "text") -> Column:
    return sanitize_text(column).cast("binary")


def pack_input_columns() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias(INPUT_STRUCT_COL)


def unpack_input_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Unpack the input struct and add ``output_columns``, which replace input columns of the same name."""
    names = rows.schema[INPUT_STRUCT_COL].dataType.names
    unpacked = [
        output_columns.pop(name.lower(), col(INPUT_STRUCT_COL)[name]).alias(name)
        for name in names
    ]
    return rows.select(
        *unpacked, *[column.alias(name) for name, column in output_columns.items()]
    )


def get_valid_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping null ids, other values and conflicting labels."""
    valid = (
        labels.select("doc_id", col(column).try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    consistent_label = when(F.min("label") == F.max("label"), F.min("label"))
    return valid.groupBy("doc_id").agg(consistent_label.alias("label")).dropna()


def sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``doc_id``, keeping all rows if the input is within the limit.

    The rows are counted and downsampled first, because a plain limit would collect ``max_rows`` from every task.
    """
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        rows.filter(sample_key * rows.count() <= 1.1 * max_rows)
        .orderBy(sample_key, *rows.columns)
        .limit(max_rows)
    )
