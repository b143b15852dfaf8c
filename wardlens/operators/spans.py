"""Match values against inclusive ranges without comparing every value with every range."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlens.columns import CODE_COL
from wardlens.functions.literals import literal_sql

Bound = str | int
Span = tuple[Bound, Bound, int]
_MIN_LONG = -(2**63)


def _successor(bound: Bound) -> Bound:
    """Return the smallest value greater than ``bound``."""
    return bound + "\0" if isinstance(bound, str) else bound + 1


def _split_into_segments(
    spans: list[Span], min_bound: Bound
) -> tuple[list[Bound], list[set[int]]]:
    """Split spans at their boundaries into disjoint segments, and return the segment starts and labels."""
    starts = sorted(
        {
            min_bound,
            *(
                boundary
                for low, high, _ in spans
                for boundary in (low, _successor(high))
            ),
        }
    )
    labels: list[set[int]] = [set() for _ in starts]
    for low, high, label in spans:
        for index in range(
            bisect_left(starts, low), bisect_left(starts, _successor(high))
        ):
            labels[index].add(label)
    return starts, labels


def _explode_segment(
    df: DataFrame,
    column: str,
    spans: Iterable[Span],
    labels_to_values: Callable[[set[int]], list[int]],
    output_col: str,
) -> DataFrame:
    """Find each row's segment and emit one row per value that ``labels_to_values`` returns for its labels.

    Uses a binary search with one projection per step, so 243 rules take nine comparisons per row,
    no join is needed, and the generated code stays small enough for the JIT compiler. The final
    generator also prevents filters on the output from being pushed down through the projections,
    each of which would double the size of the filter expression.
    """
    is_string = dict(df.dtypes)[column] == "string"
    min_bound, bound_type = ("", "string") if is_string else (_MIN_LONG, "bigint")
    starts, labels = _split_into_segments(list(spans), min_bound)

    # Prepend at least one unlabelled padding segment, because nulls resolve to the first segment.
    depth = len(starts).bit_length()
    padding = 2**depth - len(starts)
    starts, labels = [min_bound] * padding + starts, [set()] * padding + labels

    search_df, segment_sql = df, "0"
    for level in reversed(range(depth)):
        pivots = literal_sql(
            starts[2**level :: 2 ** (level + 1)], f"array<{bound_type}>"
        )
        search_df = search_df.withColumn(
            "_segment",
            expr(
                f"2 * {segment_sql} + if(`{column}` >= {pivots}[{segment_sql}], 1, 0)"
            ),
        )
        segment_sql = "_segment"
    values_by_segment = literal_sql(
        [labels_to_values(segment_labels) for segment_labels in labels],
        "array<array<bigint>>",
    )
    return search_df.selectExpr(
        "*", f"explode({values_by_segment}[_segment]) AS `{output_col}`"
    ).drop("_segment")


def with_span_mask(
    df: DataFrame, column: str, spans: Iterable[Span], output_col: str
) -> DataFrame:
    """Add ``output_col``, the bitwise OR of all ``(low, high, bits)`` spans containing the column's value.

    The column must be a string or an integer. Spans may overlap, and null matches no span.
    """
    return _explode_segment(
        df, column, spans, lambda bits: [reduce(or_, bits, 0)], output_col
    )


def with_span_labels(
    df: DataFrame, column: str, spans: Iterable[Span], output_col: str
) -> DataFrame:
    """Emit one row per distinct label of the ``(low, high, label)`` spans containing the column's value."""
    return _explode_segment(df, column, spans, sorted, output_col)


def range_join(codes: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each ``code`` to the rows of ``spans`` where it is between ``low`` and ``high``, inclusive.

    Scales to span tables of any size. Every string between two bounds starts with their common
    prefix, so this runs as an equi-join between that prefix and the prefixes of the code.
    """
    common_prefix_length = (
        "size(filter(sequence(0, length(low)), n -> left(low, n) = left(high, n))) - 1"
    )
    span_prefixes = spans.filter(col("low") <= col("high")).withColumn(
        "_stem", expr(f"left(low, {common_prefix_length})")
    )
    code_prefixes = codes.withColumn(
        "_length", expr(f"explode(sequence(0, length({CODE_COL})))")
    ).withColumn("_stem", expr(f"left({CODE_COL}, _length)"))
    return (
        code_prefixes.join(span_prefixes, "_stem")
        .filter(col(CODE_COL).between(col("low"), col("high")))
        .drop("_stem", "_length", "low", "high")
    )
