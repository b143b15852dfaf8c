"""Verify that each job expressible in SQL matches its reference query on sample, edge-case and empty tables."""

import pytest

from tests.support.compare import assert_matches_sql
from wardlens.audit import jobs as audit
from wardlens.audit import sql as audit_sql
from wardlens.maintenance import jobs as maintenance
from wardlens.maintenance import sql as maintenance_sql
from wardlens.mining import jobs as mining
from wardlens.mining import sql as mining_sql
from wardlens.plans import jobs as plans
from wardlens.plans import sql as plans_sql
from wardlens.plans import steps
from wardlens.reports import jobs as reports
from wardlens.reports import sql as reports_sql
from wardlens.sources import jobs as sources
from wardlens.sources import sql as sources_sql
from wardlens.studies import jobs as studies
from wardlens.studies import sql as studies_sql

SQL_BY_JOB = {
    plans.comorbidity_profile: plans_sql.COMORBIDITY_PROFILE,
    plans.snapshot_stay_lookup: plans_sql.SNAPSHOT_STAY_LOOKUP,
    plans.stay_codes: plans_sql.STAY_CODES,
    plans.code_flags: plans_sql.CODE_FLAGS,
    plans.stay_flags: plans_sql.STAY_FLAGS,
    plans.full_code_flags: plans_sql.FULL_CODE_FLAGS,
    plans.diagnosis_code_tokens: plans_sql.DIAGNOSIS_CODE_TOKENS,
    plans.profile_full_code: plans_sql.PROFILE_FULL_CODE,
    plans.profile_per_stay: plans_sql.PROFILE_PER_STAY,
    plans.profile_per_unit_stay: plans_sql.PROFILE_PER_UNIT_STAY,
    plans.profile_per_person: plans_sql.PROFILE_PER_PERSON,
    plans.profile_without_primary: plans_sql.PROFILE_WITHOUT_PRIMARY,
    plans.profile_drg_screened: plans_sql.PROFILE_DRG_SCREENED,
    plans.profile_revised_indicators: plans_sql.PROFILE_REVISED_INDICATORS,
    plans.profile_first_day: plans_sql.PROFILE_FIRST_DAY,
    plans.late_onset_indicators: plans_sql.LATE_ONSET_INDICATORS,
    plans.profile_at_discharge: plans_sql.PROFILE_AT_DISCHARGE,
    plans.profile_with_lookback: plans_sql.PROFILE_WITH_LOOKBACK,
    plans.profile_from_claims: plans_sql.PROFILE_FROM_CLAIMS,
    plans.profile_via_crosswalk: plans_sql.PROFILE_VIA_CROSSWALK,
    steps.scan_patient: plans_sql.SCAN_PATIENT,
    steps.scan_diagnosis: plans_sql.SCAN_DIAGNOSIS,
    steps.filter_nonempty_code: plans_sql.FILTER_NONEMPTY_CODE,
    steps.str_truncate: plans_sql.STR_TRUNCATE,
    steps.str_trim_chars: plans_sql.STR_TRIM_CHARS,
    steps.join_diagnosis_stay: plans_sql.JOIN_DIAGNOSIS_STAY,
    steps.project_stages: plans_sql.PROJECT_STAGES,
    steps.match_exact: plans_sql.MATCH_EXACT,
    steps.match_range: plans_sql.MATCH_RANGE,
    steps.match_list: plans_sql.MATCH_LIST,
    steps.flag_sparse: plans_sql.FLAG_SPARSE,
    steps.agg_flag_max: plans_sql.AGG_FLAG_MAX,
    steps.join_patient_spine: plans_sql.JOIN_PATIENT_SPINE,
    steps.flag_zero_fill: plans_sql.FLAG_ZERO_FILL,
    steps.flag_any_of: plans_sql.FLAG_ANY_OF,
    steps.flag_hierarchy: plans_sql.FLAG_HIERARCHY,
    steps.sort_by_stay: plans_sql.SORT_BY_STAY,
    steps.sink_materialize: plans_sql.STAY_FLAGS,
    sources.diagnosis_export_import: sources_sql.DIAGNOSIS_EXPORT_IMPORT,
    audit.profile_custom_rules: audit_sql.PROFILE_CUSTOM_RULES,
    audit.custom_rule_audit: audit_sql.CUSTOM_RULE_AUDIT,
    audit.rule_set_comparison: audit_sql.RULE_SET_COMPARISON,
    audit.rule_hit_counts: audit_sql.RULE_HIT_COUNTS,
    audit.indicator_evidence: audit_sql.INDICATOR_EVIDENCE,
    audit.unmatched_code_ranking: audit_sql.UNMATCHED_CODE_RANKING,
    audit.truncation_loss_report: audit_sql.TRUNCATION_LOSS_REPORT,
    audit.chart_claim_agreement: audit_sql.CHART_CLAIM_AGREEMENT,
    audit.code_validity_audit: audit_sql.CODE_VALIDITY_AUDIT,
    audit.input_validation_report: audit_sql.INPUT_VALIDATION_REPORT,
    audit.diagnosis_attrition: audit_sql.DIAGNOSIS_ATTRITION,
    audit.hospital_coding_depth: audit_sql.HOSPITAL_CODING_DEPTH,
    audit.chronic_coding_gaps: audit_sql.CHRONIC_CODING_GAPS,
    maintenance.diagnosis_change_merge: maintenance_sql.DIAGNOSIS_CHANGE_MERGE,
    maintenance.profile_incremental_refresh: maintenance_sql.PROFILE_INCREMENTAL_REFRESH,
    maintenance.profile_snapshot_diff: maintenance_sql.PROFILE_SNAPSHOT_DIFF,
    maintenance.profile_version_history: maintenance_sql.PROFILE_VERSION_HISTORY,
    maintenance.profile_as_loaded_on: maintenance_sql.PROFILE_AS_LOADED_ON,
    maintenance.profile_monthly_backfill: maintenance_sql.PROFILE_MONTHLY_BACKFILL,
    maintenance.problem_list_compaction: maintenance_sql.PROBLEM_LIST_COMPACTION,
    reports.comorbidity_prevalence: reports_sql.COMORBIDITY_PREVALENCE,
    reports.prevalence_by_strata: reports_sql.PREVALENCE_BY_STRATA,
    reports.standardized_prevalence: reports_sql.STANDARDIZED_PREVALENCE,
    reports.prevalence_monthly_trend: reports_sql.PREVALENCE_MONTHLY_TREND,
    reports.comorbidity_index_score: reports_sql.COMORBIDITY_INDEX_SCORE,
    reports.comorbidity_pairs: reports_sql.COMORBIDITY_PAIRS,
    reports.top_comorbidity_patterns: reports_sql.TOP_COMORBIDITY_PATTERNS,
    reports.comorbidity_onset_order: reports_sql.COMORBIDITY_ONSET_ORDER,
    reports.hospital_census_burden: reports_sql.HOSPITAL_CENSUS_BURDEN,
    studies.heart_failure_cohort: studies_sql.HEART_FAILURE_COHORT,
    studies.cohort_baseline_table: studies_sql.COHORT_BASELINE_TABLE,
    studies.care_episode_profile: studies_sql.CARE_EPISODE_PROFILE,
    studies.readmission_30_day: studies_sql.READMISSION_30_DAY,
    studies.outcomes_by_burden: studies_sql.OUTCOMES_BY_BURDEN,
    studies.mortality_by_comorbidity: studies_sql.MORTALITY_BY_COMORBIDITY,
    studies.hospital_standardized_mortality: studies_sql.HOSPITAL_STANDARDIZED_MORTALITY,
    studies.survival_by_burden: studies_sql.SURVIVAL_BY_BURDEN,
    studies.index_score_validation: studies_sql.INDEX_SCORE_VALIDATION,
    mining.linked_person_profile: mining_sql.LINKED_PERSON_PROFILE,
    mining.code_hierarchy_rollup: mining_sql.CODE_HIERARCHY_ROLLUP,
    mining.frequent_comorbidity_sets: mining_sql.FREQUENT_COMORBIDITY_SETS,
    mining.approx_frequent_code_pairs: mining_sql.APPROX_FREQUENT_CODE_PAIRS,
    mining.similar_stay_pairs: mining_sql.SIMILAR_STAY_PAIRS,
    mining.identical_stay_groups: mining_sql.IDENTICAL_STAY_GROUPS,
    mining.newer_code_rule_derivation: mining_sql.NEWER_CODE_RULE_DERIVATION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
