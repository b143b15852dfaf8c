"""Invariant tests for sampling, matching and sketches, whose exact output rows are unspecified."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import rand

from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.stays import known_stays
from wardlens.audit.charting import sample_for_review
from wardlens.audit.jobs import chart_review_sample
from wardlens.plans.stays import read_stay_table
from wardlens.reports import sql
from wardlens.reports.jobs import (
    approx_persons_by_indicator,
    approx_stay_length_quantiles,
)
from wardlens.rules import INDICATORS
from wardlens.studies import cohorts
from wardlens.studies.jobs import matched_controls


def shuffled_stays(spark, data_dir):
    return read_stay_table(spark, data_dir).repartition(5).sortWithinPartitions(rand(2))


def test_review_sample_covers_every_stratum(spark, data_dir):
    strata = defaultdict(set)
    for stay in known_stays(data_dir).values():
        for name in INDICATORS.names:
            strata[name, int(name in stay.indicators)].add(stay.stay_id)
    sample = chart_review_sample(spark, data_dir).collect()

    assert {row[:2] for row in sample} == set(strata)
    for stratum, stay_ids in strata.items():
        sampled_rows, sample_size = [row for row in sample if row[:2] == stratum], min(
            25, len(stay_ids)
        )
        assert sorted(row.draw for row in sampled_rows) == list(
            range(1, sample_size + 1)
        )
        assert (
            len({row.patienthealthsystemstayid for row in sampled_rows} & stay_ids)
            == sample_size
        )
        assert {(row.stratum_size, row.weight) for row in sampled_rows} == {
            (len(stay_ids), len(stay_ids) / sample_size)
        }
    assert_same_rows(sample_for_review(shuffled_stays(spark, data_dir)), sample)


def test_review_sample_varies_by_seed_and_is_uniform_over_ids(spark, sample_dir):
    stay_ids = sorted(known_stays(sample_dir))
    first_sample, second_sample = (
        [
            row[3]
            for row in chart_review_sample(spark, sample_dir, seed=seed)
            .filter("indicator_value = 0")
            .collect()
        ]
        for seed in (1, 2)
    )
    assert (
        len(set(first_sample)) > 600
        and len(set(first_sample) & set(second_sample)) < 200
    )
    quartile_counts = Counter(
        4 * bisect_left(stay_ids, stay_id) // len(stay_ids)
        for stay_id in first_sample + second_sample
    )
    assert all(0.2 < count / 1500 < 0.3 for count in quartile_counts.values())


def test_controls_are_matched_within_strata_without_replacement(spark, data_dir):
    strata = {}
    for stay in known_stays(data_dir).values():
        if stay.age_years is not None and stay.gender is not None:
            exposed = "renal_failure" in stay.indicators
            strata[stay.stay_id] = (
                stay.gender,
                stay.age_band,
                stay.burden - exposed,
            ), exposed
    group_sizes = Counter(strata.values())
    rows = matched_controls(spark, data_dir).collect()

    assert sorted(row.case_stay for row in rows) == sorted(
        stay for stay, (_, exposed) in strata.items() if exposed
    )
    matched_rows = [row for row in rows if row.control_stay is not None]
    assert len({row.control_stay for row in matched_rows}) == len(matched_rows)
    assert all(strata[row.control_stay] == (row[1:4], False) for row in matched_rows)
    pair_counts = Counter(row[1:4] for row in matched_rows)
    for row in rows:
        assert strata[row.case_stay][0] == row[1:4]
        assert (
            row.stratum_pairs
            == pair_counts[row[1:4]]
            == min(group_sizes[row[1:4], True], group_sizes[row[1:4], False])
        )
    assert_same_rows(cohorts.match_controls(shuffled_stays(spark, data_dir)), rows)


def test_approx_person_counts_are_within_tolerance(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(sql.EXACT_PERSONS_BY_INDICATOR, data_dir)
    }
    rows = approx_persons_by_indicator(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        stay_count, person_count = exact_counts[row[:2]]
        assert row.stays == stay_count and abs(row.persons - person_count) <= max(
            0.05 * person_count, 2
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    lengths_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(sql.SORTED_STAY_LENGTHS, data_dir)
    }
    rows = approx_stay_length_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(lengths_by_group.keys())
    for row in rows:
        lengths = lengths_by_group[row[:2]]
        assert (
            row.stays == len(lengths)
            and lengths[0]
            <= row.p50_days
            <= row.p90_days
            <= row.p99_days
            <= lengths[-1]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert bisect_left(lengths, estimate) / len(lengths) <= quantile + 0.005
            assert bisect_right(lengths, estimate) / len(lengths) >= quantile - 0.005
