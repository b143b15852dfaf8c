"""Unpivot and aggregate stay-level rows into one row per indicator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, explode, expr, lit

from wardlens.columns import INDICATOR_COL, INDICATOR_MASK_COL
from wardlens.functions.literals import literal_sql
from wardlens.rules import INDICATORS

_EXPLODE_INDICATORS_SQL = f"posexplode({literal_sql(INDICATORS.names, 'array<string>')}) AS (_position, {INDICATOR_COL})"


def explode_indicators(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot to one row per indicator, with ``keep_cols``, the indicator name and a 0/1 ``indicator_value``."""
    value_sql = f"cast(shiftright({INDICATOR_MASK_COL}, _position) & 1 AS int) AS indicator_value"
    return rows.selectExpr("*", _EXPLODE_INDICATORS_SQL).selectExpr(
        *keep_cols, INDICATOR_COL, value_sql
    )


def count_indicators(
    rows: DataFrame, by: Sequence[str] = (), *, copies: str = "1", **masks: str
) -> DataFrame:
    """Count rows per group and indicator, including zero counts, with the group's row count as ``stays``.

    ``masks`` maps an output column to a SQL expression for an indicator mask; the column counts
    the rows whose mask has the indicator set. The default is ``cases``, using the indicator mask column.
    Counts are aggregated in wide format and then unpivoted, so the input rows are never exploded.
    For pre-aggregated input, ``copies`` is a SQL expression for the number of rows each row represents.
    """
    masks = masks or {"cases": INDICATOR_MASK_COL}

    def build_counts_sql(output_col: str) -> str:
        sums = ", ".join(
            f"sum(_copies * ({INDICATORS.at(output_col).bit_sql(name)}))"
            for name in INDICATORS.names
        )
        return f"array({sums}) AS {output_col}"

    coalesced_masks = [
        f"coalesce({mask}, 0L) AS {output_col}" for output_col, mask in masks.items()
    ]
    return (
        rows.selectExpr(*by, f"{copies} AS _copies", *coalesced_masks)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(_copies), 0L) AS stays"),
            *[expr(build_counts_sql(output_col)) for output_col in masks],
        )
        .selectExpr("*", _EXPLODE_INDICATORS_SQL)
        .selectExpr(
            *by,
            "stays",
            INDICATOR_COL,
            *[
                f"coalesce({output_col}[_position], 0L) AS {output_col}"
                for output_col in masks
            ],
        )
    )


def count_cooccurrences(rows: DataFrame, **masks: str) -> DataFrame:
    """Apply ``count_indicators`` to the rows with each ``given`` indicator; a null ``given`` covers all rows.

    Produces the full co-occurrence table, at most 31 by 30 rows, without generating indicator pairs.
    """
    given_indicator = explode(array_append(INDICATORS.members(), lit(None)))
    return count_indicators(
        rows.withColumn("given", given_indicator), ["given"], **masks
    )


def cross_tabulate(rows: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """For each indicator, count the rows where it is set in both mask columns, in only one and in neither."""
    counts = count_indicators(
        rows,
        in_both=f"`{first_col}` & `{second_col}`",
        in_first=f"`{first_col}`",
        in_second=f"`{second_col}`",
    )
    return counts.selectExpr(
        INDICATOR_COL,
        "in_both",
        f"in_first - in_both AS {first_col}_only",
        f"in_second - in_both AS {second_col}_only",
        "stays - in_first - in_second + in_both AS in_neither",
    )
