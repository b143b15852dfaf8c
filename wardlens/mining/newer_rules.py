"""Derive comorbidity rules for the newer code system from dual-coded diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wardlens.columns import CODE_COL, DIAGNOSIS_ID_COL, FLAG_MASK_COL, RAW_CODE_COL
from wardlens.functions import codes
from wardlens.operators.classify import with_flag_mask
from wardlens.rules import FLAGS
from wardlens.sources.schemas import select_required_columns


def _get_dual_coded_diagnoses(diagnosis: DataFrame) -> DataFrame:
    """Return the diagnoses with exactly one distinct full ``code`` and one ``newer_code``, evaluated per row."""
    tokens = transform(codes.pieces(col(RAW_CODE_COL)), lambda token: trim(token))
    full_codes = array_distinct(
        transform(F.filter("tokens", codes.is_full_code), codes.rule_spelling)
    )
    newer_codes = array_distinct(
        F.filter("tokens", lambda token: codes.detect_code_system(token) == "newer")
    )
    code_pair = struct(
        col("full")[0].alias(CODE_COL), col("newer")[0].alias("newer_code")
    )
    return (
        select_required_columns(diagnosis, "diagnosis", DIAGNOSIS_ID_COL, RAW_CODE_COL)
        .filter(col(RAW_CODE_COL).contains(","))
        .withColumn("tokens", tokens)
        .withColumns({"full": full_codes, "newer": newer_codes})
        .select(
            DIAGNOSIS_ID_COL,
            inline(when((size("full") == 1) & (size("newer") == 1), array(code_pair))),
        )
    )


def derive_candidate_rules(
    diagnosis: DataFrame, code_dictionary: DataFrame
) -> DataFrame:
    """Pair each newer code with every flag set by the ICD-9 codes on the same diagnoses.

    ``flagged`` counts how many of the newer code's ``diagnoses`` set the flag. A pair is ``adopted`` if that
    is more than half, and ``confirmed`` if the dictionary maps a code with that flag to the newer code.
    """
    dictionary_flags = (
        with_flag_mask(
            select_required_columns(
                code_dictionary, "code_dictionary", CODE_COL, "newcodes"
            )
        )
        .select(explode("newcodes").alias("newer_code"), FLAG_MASK_COL)
        .groupBy("newer_code")
        .agg(bit_or(FLAG_MASK_COL).alias("listed"))
    )
    return (
        with_flag_mask(_get_dual_coded_diagnoses(diagnosis))
        .groupBy("newer_code", FLAG_MASK_COL)
        .agg(count_distinct(DIAGNOSIS_ID_COL).alias("flagged"))
        .withColumn(
            "diagnoses", F.sum("flagged").over(Window.partitionBy("newer_code"))
        )
        .withColumn("flag", explode(FLAGS.members()))
        .groupBy("newer_code", "flag", "diagnoses")
        .agg(F.sum("flagged").alias("flagged"))
        .join(dictionary_flags, "newer_code", "left")
        .withColumn("adopted", expr("2 * flagged > diagnoses"))
        .withColumn(
            "confirmed", array_contains(FLAGS.at("listed").members(), col("flag"))
        )
        .drop("listed")
    )


def build_adopted_rules(
    candidates: DataFrame, ruleset: str = "newer_codes"
) -> DataFrame:
    """Convert the adopted candidates to exact-match rules with the ``code_rule`` table schema."""
    return candidates.filter("adopted").select(
        xxhash64("newer_code", "flag").alias("ruleid"),
        lit(ruleset).alias("ruleset"),
        "flag",
        lit("exact").alias("kind"),
        col("newer_code").alias("lowcode"),
        lit(None).cast("string").alias("highcode"),
        lit(None).cast("array<string>").alias("codelist"),
    )
