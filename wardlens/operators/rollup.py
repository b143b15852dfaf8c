"""Aggregate diagnosis-level data to unit stays, stays, persons or hospitals."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, max_by, when

from wardlens.columns import (
    CODE_COL,
    FLAG_MASK_COL,
    INDICATOR_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions.literals import typed_literal
from wardlens.operators.classify import (
    CodeReader,
    cut_codes,
    extract_flagged_codes,
    with_flag_mask,
)
from wardlens.rules import INDICATORS, STANDARD, RuleSet
from wardlens.sources.schemas import select_required_columns


def build_agg_exprs(agg_funcs: Mapping[str, Callable[[str], Column]]) -> list[Column]:
    """Build one aggregate expression per column, aliased to the column's name."""
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def roll_up(
    rows: DataFrame,
    patient: DataFrame,
    *,
    to: str = STAY_ID_COL,
    by: Sequence[str] = (),
    keep_null: bool = False,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Aggregate rows keyed by unit stay, grouping by the ``patient`` column ``to`` and the ``by`` columns.

    ``agg_funcs`` maps each column to a function that can re-aggregate its own partial results, such
    as ``F.min``, ``F.sum`` or ``F.bit_or``. Rows are pre-aggregated per unit stay before the join to
    ``patient``, so a unit stay with a large share of all diagnoses is reduced on the map side. If it
    remains skewed because it has many distinct ``by`` values, adaptive query execution splits the join.
    Rows with an unknown unit stay are dropped, as are rows with a null ``to`` unless ``keep_null`` is set.
    """

    def aggregate_by(df: DataFrame, key: str) -> DataFrame:
        if not agg_funcs:
            return df.select(key, *by).distinct()
        return df.groupBy(key, *by).agg(*build_agg_exprs(agg_funcs))

    unit_stays = select_required_columns(patient, "patient", UNIT_STAY_ID_COL, to)
    if not keep_null:
        unit_stays = unit_stays.filter(col(to).isNotNull())
    return aggregate_by(
        aggregate_by(rows, UNIT_STAY_ID_COL).join(unit_stays, UNIT_STAY_ID_COL), to
    )


def distinct_stay_ids(patient: DataFrame) -> DataFrame:
    """Return the distinct non-null stay ids."""
    return (
        select_required_columns(patient, "patient", STAY_ID_COL)
        .filter(col(STAY_ID_COL).isNotNull())
        .distinct()
    )


def distinct_stay_codes(
    patient: DataFrame, diagnosis: DataFrame, read: CodeReader
) -> DataFrame:
    """Return one row per non-null stay id and charted code."""
    return roll_up(read(diagnosis, UNIT_STAY_ID_COL), patient, by=[CODE_COL])


def merge_flag_masks() -> Column:
    """Return an aggregate that combines flag masks with bitwise OR, or gives 0 if the group has none."""
    return expr(f"coalesce(bit_or({FLAG_MASK_COL}), 0L) AS {FLAG_MASK_COL}")


def units_with_flags(
    patient: DataFrame,
    diagnosis: DataFrame,
    *extra_cols: str,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """Return each patient row's unit stay id, ``extra_cols`` and unit-level flag mask (null if it has no flags)."""
    unit_masks = (
        extract_flagged_codes(diagnosis, read=read, rules=rules)
        .groupBy(UNIT_STAY_ID_COL)
        .agg(merge_flag_masks())
    )
    return select_required_columns(
        patient, "patient", UNIT_STAY_ID_COL, *extra_cols
    ).join(unit_masks, UNIT_STAY_ID_COL, "left")


def stays_with_flags(
    patient: DataFrame,
    diagnosis: DataFrame,
    read: CodeReader = cut_codes,
    rules: RuleSet = STANDARD,
) -> DataFrame:
    """Return each non-null stay id with the combined flag mask of its unit stays."""
    unit_stays = units_with_flags(
        patient, diagnosis, STAY_ID_COL, read=read, rules=rules
    )
    return (
        unit_stays.filter(col(STAY_ID_COL).isNotNull())
        .groupBy(STAY_ID_COL)
        .agg(merge_flag_masks())
    )


def roll_up_indicator_masks(
    codes: DataFrame, patient: DataFrame, *subset_cols: str
) -> DataFrame:
    """Return each non-null stay id with one indicator mask per subset of codes, using a single roll-up.

    ``codes`` holds rows of unit stay id and code. Each of ``subset_cols`` is a boolean column of
    ``codes`` that selects the rows contributing to the mask of the same name.
    """
    flagged_codes = with_flag_mask(codes).filter(col(FLAG_MASK_COL) != 0)
    unit_masks = flagged_codes.groupBy(UNIT_STAY_ID_COL).agg(
        *[
            bit_or(when(col(name), col(FLAG_MASK_COL))).alias(name)
            for name in subset_cols
        ]
    )
    unit_stays = select_required_columns(
        patient, "patient", UNIT_STAY_ID_COL, STAY_ID_COL
    ).filter(col(STAY_ID_COL).isNotNull())
    stays = (
        unit_stays.join(unit_masks, UNIT_STAY_ID_COL, "left")
        .groupBy(STAY_ID_COL)
        .agg(*build_agg_exprs(dict.fromkeys(subset_cols, bit_or)))
    )
    for name in subset_cols:
        stays = stays.withColumn(FLAG_MASK_COL, col(name)).withColumn(
            name, STANDARD.resolve()
        )
    return stays.drop(FLAG_MASK_COL)


def aggregate_by_stay_indicator(rows: DataFrame, *agg_exprs: Column) -> DataFrame:
    """For each stay and each indicator present in it, aggregate the rows whose flags set that indicator.

    ``rows`` must include all flags of each stay, since they also determine which indicators are suppressed.
    """
    indicator_bits = typed_literal(
        {name: INDICATORS.bits(name) for name in INDICATORS.names},
        "map<string, bigint>",
    )
    return (
        rows.withColumn("_sets", STANDARD.resolve(suppress=False))
        .withColumn(INDICATOR_COL, explode(INDICATORS.at("_sets").members()))
        .groupBy(STAY_ID_COL, INDICATOR_COL)
        .agg(*agg_exprs, merge_flag_masks())
        .withColumn(
            FLAG_MASK_COL, bit_or(FLAG_MASK_COL).over(Window.partitionBy(STAY_ID_COL))
        )
        .filter(STANDARD.resolve().bitwiseAND(indicator_bits[col(INDICATOR_COL)]) != 0)
        .drop(FLAG_MASK_COL)
    )


def get_final_claims(billing_claim: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the ``claimid`` and ``extra_cols`` of each stay's latest claim, preserving null values."""
    claims = select_required_columns(
        billing_claim, "billing_claim", STAY_ID_COL, "claimid", *extra_cols
    ).filter(col(STAY_ID_COL).isNotNull())
    latest_values = [max_by(name, "claimid").alias(name) for name in extra_cols]
    return claims.groupBy(STAY_ID_COL).agg(
        F.max("claimid").alias("claimid"), *latest_values
    )
