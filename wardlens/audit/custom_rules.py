"""User-defined rule sets stored in the ``code_rule`` and ``indicator_rule`` tables.

The rules stay in DataFrames, so there can be any number of rules and flags. They are matched
against the distinct codes in use, and only the matches are joined back to the stays.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    when,
)

from wardlens.columns import CODE_COL, INDICATOR_COL, STAY_ID_COL
from wardlens.operators.classify import cut_codes
from wardlens.operators.rollup import distinct_stay_codes, distinct_stay_ids
from wardlens.operators.skew import dimension_join
from wardlens.operators.spans import range_join
from wardlens.sources.schemas import select_required_columns
from wardlens.sources.tables import overwrite_table
from wardlens.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def _rule_defect_reason() -> Column:
    """Return the reason a rule can never match, or null for a valid rule."""
    kind = col("kind")
    low = col("lowcode")
    high = col("highcode")
    list_size = coalesce(array_size(array_compact("codelist")), lit(0))
    return (
        when(kind == "exact", when(low.isNull(), "missing_code"))
        .when(
            kind == "range",
            when(low.isNull() | high.isNull(), "missing_bound").when(
                low > high, "inverted_range"
            ),
        )
        .when(kind == "list", when(list_size == 0, "empty_list"))
        .otherwise("unknown_kind")
    )


def _validate_code_rules(code_rule: DataFrame) -> DataFrame:
    columns = ("ruleid", "ruleset", "flag", "kind", "lowcode", "highcode", "codelist")
    return select_required_columns(code_rule, "code_rule", *columns).withColumn(
        "defect", _rule_defect_reason()
    )


def _validate_indicator_rules(indicator_rule: DataFrame) -> DataFrame:
    return select_required_columns(
        indicator_rule, "indicator_rule", "ruleset", INDICATOR_COL, "flag", "effect"
    )


def _match_codes_to_rules(stay_codes: DataFrame, code_rule: DataFrame) -> DataFrame:
    """Join each distinct code to the id, rule set and flag of every matching rule."""
    ranges_df = (
        _validate_code_rules(code_rule)
        .filter(col("defect").isNull())
        .withColumn(
            "low",
            expr(
                "explode(if(kind = 'list', array_distinct(codelist), array(lowcode)))"
            ),
        )
        .selectExpr(
            "ruleid",
            "ruleset",
            "flag",
            "low",
            "if(kind = 'range', highcode, low) AS high",
        )
    )
    return range_join(stay_codes.select(CODE_COL).distinct(), ranges_df)


def find_rule_problems(code_rule: DataFrame, indicator_rule: DataFrame) -> DataFrame:
    """Find invalid rules, and flags that indicators reference but no valid rule sets."""
    rules_df = _validate_code_rules(code_rule)
    invalid_rules_df = rules_df.filter(col("defect").isNotNull()).selectExpr(
        "ruleset", "flag", "ruleid", "defect AS problem"
    )
    orphan_flags_df = (
        _validate_indicator_rules(indicator_rule)
        .join(rules_df.filter(col("defect").isNull()), ["ruleset", "flag"], "left_anti")
        .selectExpr("ruleset", "flag", "'flag_without_rule' AS problem")
        .distinct()
    )
    return invalid_rules_df.unionByName(orphan_flags_df, allowMissingColumns=True)


def report_rule_problems(
    code_rule: DataFrame, indicator_rule: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``find_rule_problems`` results to ``output_dir``. Problems log a warning but do not block profiling."""
    problems_df = overwrite_table(
        find_rule_problems(code_rule, indicator_rule), output_dir
    )
    if count := problems_df.count():
        log.warning(
            "%d rules or flags can never match; they are listed in %s",
            count,
            output_dir,
        )
    return problems_df


def _compute_stay_indicators(
    patient: DataFrame,
    diagnosis: DataFrame,
    code_rule: DataFrame,
    indicator_rule: DataFrame,
) -> DataFrame:
    """Compute each stay's sorted ``indicators`` for every rule set that matches one of its codes."""
    stay_codes = checkpoint(distinct_stay_codes(patient, diagnosis, cut_codes))

    def collect_indicators(effect: str) -> Column:
        return collect_set(when(col("effect") == effect, col(INDICATOR_COL)))

    code_effects_df = (
        _match_codes_to_rules(stay_codes, code_rule)
        .join(_validate_indicator_rules(indicator_rule), ["ruleset", "flag"])
        .groupBy(CODE_COL, "ruleset")
        .agg(
            collect_indicators("set").alias("sets"),
            collect_indicators("suppress").alias("suppresses"),
        )
    )
    active_indicators = array_except(
        flatten(collect_list("sets")), flatten(collect_list("suppresses"))
    )
    stay_effects_df = dimension_join(
        stay_codes, code_effects_df, CODE_COL, group=STAY_ID_COL
    )
    return stay_effects_df.groupBy(STAY_ID_COL, "ruleset").agg(
        sort_array(active_indicators).alias("indicators")
    )


def profile_with_rules(
    patient: DataFrame,
    diagnosis: DataFrame,
    code_rule: DataFrame,
    indicator_rule: DataFrame,
) -> DataFrame:
    """Return one row per stay and rule set with the names and count of its active indicators."""
    return (
        distinct_stay_ids(patient)
        .withColumn(
            "rule_sets",
            _validate_indicator_rules(indicator_rule)
            .agg(collect_set("ruleset"))
            .scalar(),
        )
        .select(explode("rule_sets").alias("ruleset"), STAY_ID_COL)
        .join(
            _compute_stay_indicators(patient, diagnosis, code_rule, indicator_rule),
            [STAY_ID_COL, "ruleset"],
            "left",
        )
        .select(
            "ruleset", STAY_ID_COL, coalesce("indicators", array()).alias("indicators")
        )
        .withColumn("burden", size("indicators"))
    )


def audit_rules(
    patient: DataFrame, diagnosis: DataFrame, code_rule: DataFrame
) -> DataFrame:
    """Report each rule's validity, how many stays it matches, and how many would lose the flag without it."""
    stay_codes = checkpoint(distinct_stay_codes(patient, diagnosis, cut_codes))
    # Use the lowest matching rule id as a compact surrogate key for (ruleset, flag).
    flag_id = (
        F.min("ruleid").over(Window.partitionBy("ruleset", "flag")).alias("flag_id")
    )
    match_counts_df = (
        dimension_join(
            stay_codes,
            _match_codes_to_rules(stay_codes, code_rule).select(
                CODE_COL, "ruleid", flag_id
            ),
            CODE_COL,
            group=STAY_ID_COL,
        )
        .select(STAY_ID_COL, "flag_id", "ruleid")
        .distinct()
        .withColumn(
            "is_sole",
            F.count("*").over(Window.partitionBy(STAY_ID_COL, "flag_id")) == 1,
        )
        .groupBy("ruleid")
        .agg(F.count("*").alias("stays"), count_if("is_sole").alias("sole_stays"))
    )
    rules_df = _validate_code_rules(code_rule).select(
        "ruleid", col("defect").isNull().alias("usable")
    )
    return rules_df.join(match_counts_df, "ruleid", "left").fillna(
        0, ["stays", "sole_stays"]
    )


def compare_rule_sets(
    patient: DataFrame,
    diagnosis: DataFrame,
    code_rule: DataFrame,
    indicator_rule: DataFrame,
    old_name: str,
    new_name: str,
) -> DataFrame:
    """For each indicator in either rule set, count the stays that keep, lose, gain or never have it."""
    selected_rules_df = _validate_indicator_rules(indicator_rule).filter(
        col("ruleset").isin(old_name, new_name)
    )
    transitions_df = (
        _compute_stay_indicators(patient, diagnosis, code_rule, selected_rules_df)
        .withColumn(INDICATOR_COL, explode("indicators"))
        .groupBy(STAY_ID_COL, INDICATOR_COL)
        .agg(
            bool_or(col("ruleset") == old_name).alias("was"),
            bool_or(col("ruleset") == new_name).alias("now"),
        )
        .groupBy(INDICATOR_COL)
        .agg(
            expr("count_if(was AND now) AS kept"),
            expr("count_if(NOT now) AS lost"),
            expr("count_if(NOT was) AS gained"),
        )
    )
    total_stays = distinct_stay_ids(patient).agg(F.count("*")).scalar()
    return (
        selected_rules_df.select(INDICATOR_COL)
        .distinct()
        .join(transitions_df, INDICATOR_COL, "left")
        .fillna(0)
        .withColumn("never_set", total_stays - expr("kept + lost + gained"))
    )
