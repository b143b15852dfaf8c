"""Track changes to profiles and problem lists over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
)

from wardlens.columns import (
    CHARTED_TIME_COL,
    DIAGNOSIS_ID_COL,
    FLAG_MASK_COL,
    INDICATOR_MASK_COL,
    LOADED_TIME_COL,
    PRIORITY_COL,
    RAW_CODE_COL,
    STAY_ID_COL,
    UNIT_STAY_ID_COL,
)
from wardlens.functions.codes import is_non_empty
from wardlens.operators.classify import extract_flagged_codes, with_indicator_mask
from wardlens.operators.rollup import roll_up, merge_flag_masks
from wardlens.rules import INDICATORS
from wardlens.sources.schemas import select_required_columns


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the stays whose indicators differ between two profiles, with the indicators gained and lost.

    A profile may contain duplicate stays. A stay missing from a profile is treated as having no indicators in it.
    """

    def aggregate_masks(profile: DataFrame, output_col: str) -> DataFrame:
        return (
            profile.filter(col(STAY_ID_COL).isNotNull())
            .groupBy(STAY_ID_COL)
            .agg(bit_or(INDICATORS.packed()).alias(output_col))
        )

    return diff_masks(
        aggregate_masks(old, "was")
        .join(aggregate_masks(new, "now"), STAY_ID_COL, "full")
        .fillna(0, ["was", "now"])
    )


def diff_masks(stay_masks: DataFrame) -> DataFrame:
    """Return the same diff as ``diff_snapshots`` from precomputed old (``was``) and new (``now``) indicator masks."""
    return stay_masks.filter("was <> now").select(
        STAY_ID_COL,
        INDICATORS.at("now & ~was").members().alias("gained"),
        INDICATORS.at("was & ~now").members().alias("lost"),
        bit_count("was").alias("old_burden"),
        bit_count("now").alias("new_burden"),
    )


def build_version_history(patient: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each stay's indicators by diagnosis load date, with one row per version.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for
    the current version. Only the first load of each flag matters, so a stay's window partition has
    no more rows than there are flags, however often the stay is charted.
    """
    stay_window = Window.partitionBy(STAY_ID_COL).orderBy("valid_from")
    flagged_codes = extract_flagged_codes(diagnosis, LOADED_TIME_COL).withColumn(
        "valid_from", to_date(LOADED_TIME_COL)
    )
    cumulative_flags = (
        roll_up(flagged_codes, patient, by=[FLAG_MASK_COL], valid_from=F.min)
        .repartition(STAY_ID_COL)
        .groupBy(STAY_ID_COL, "valid_from")
        .agg(merge_flag_masks())
        .withColumn(FLAG_MASK_COL, bit_or(FLAG_MASK_COL).over(stay_window))
    )
    return (
        with_indicator_mask(cumulative_flags)
        .withColumn("previous", lag(INDICATOR_MASK_COL, default=0).over(stay_window))
        .filter(col(INDICATOR_MASK_COL) != col("previous"))
        .select(
            STAY_ID_COL,
            row_number().over(stay_window).alias("version"),
            "valid_from",
            lead("valid_from").over(stay_window).alias("valid_to"),
            INDICATORS.members().alias("indicators"),
        )
    )


def get_versions_as_of(versions: DataFrame, day: str) -> DataFrame:
    """Return each stay's version as of ``day`` ('YYYY-MM-DD'), omitting stays with no indicators on that date."""
    as_of_date = lit(day).cast("date")
    return versions.filter(
        (col("valid_from") <= as_of_date)
        & (col("valid_to").isNull() | (as_of_date < col("valid_to")))
    )


def build_profile_as_of(
    patient: DataFrame, diagnosis: DataFrame, day: str
) -> DataFrame:
    """Build each stay's version as of the end of ``day`` ('YYYY-MM-DD'). Later loads are not read and cannot leak in."""
    next_day = date_add(lit(day).cast("date"), 1).cast("timestamp_ntz")
    loaded_diagnoses = select_required_columns(
        diagnosis, "diagnosis", UNIT_STAY_ID_COL, RAW_CODE_COL, LOADED_TIME_COL
    ).filter(col(LOADED_TIME_COL) < next_day)
    return get_versions_as_of(
        build_version_history(patient, loaded_diagnoses), day
    ).drop("valid_to")


def build_problem_list(diagnosis: DataFrame) -> DataFrame:
    """Deduplicate diagnoses to one row per unit stay and raw code field.

    Priority and discharge status come from the most recently charted record; null timestamps sort
    first. The result can be used in place of ``diagnosis`` in the standard profile.
    """
    status_cols = (PRIORITY_COL, "activeupondischarge")
    return (
        select_required_columns(
            diagnosis,
            "diagnosis",
            DIAGNOSIS_ID_COL,
            UNIT_STAY_ID_COL,
            RAW_CODE_COL,
            CHARTED_TIME_COL,
            *status_cols,
        )
        .filter(col(UNIT_STAY_ID_COL).isNotNull() & is_non_empty(col(RAW_CODE_COL)))
        .distinct()
        .groupBy(UNIT_STAY_ID_COL, RAW_CODE_COL)
        .agg(
            count("*").alias("entries"),
            F.min(CHARTED_TIME_COL).alias("first_charted"),
            F.max(CHARTED_TIME_COL).alias("last_charted"),
            F.max(struct(CHARTED_TIME_COL, DIAGNOSIS_ID_COL, *status_cols)).alias(
                "latest"
            ),
        )
        .select("*", *[f"latest.{name}" for name in status_cols])
        .drop("latest")
    )
