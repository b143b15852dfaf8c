"""Model tests: valid output on any input, accuracy on held-out rows, and no leakage of held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.stays import known_stays
from tests.support.tables import at, make_diagnosis, make_unit_stay, write_tables
from wardlens.models import embeddings, jobs, mortality
from wardlens.models.stay_length import predict_stay_lengths
from wardlens.models.undercoding import suggest_missed_indicators
from wardlens.plans.stays import read_stay_table, with_indicator_columns
from wardlens.rules import INDICATORS
from wardlens.rules.sql import COMMON_CTES
from wardlens.sources.folder import read_inputs
from wardlens.sources.tables import read_stored_table

TEST_SPLIT_START = datetime(2015, 1, 1)
TRAIN_SPLIT_FILTER = "hospitaladmittime < TIMESTAMP_NTZ '2015-01-01'"


@pytest.fixture(scope="module")
def large_dir(test_data):
    return str(test_data / "sf0.1")


def expected_split(label, timestamp) -> str:
    if label is None:
        return "unlabelled"
    return "train" if timestamp is not None and timestamp < TEST_SPLIT_START else "test"


def build_feature_matrix(stays) -> np.ndarray:
    return np.array(
        [[name in stay.indicators for name in INDICATORS.names] for stay in stays],
        float,
    ).reshape(-1, 30)


def auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    died = np.array(labels) == 1
    return (ranks[died].mean() - (died.sum() + 1) / 2) / (~died).sum()


def assert_consistent_predictions(pairs) -> None:
    assert len(set(pairs)) == len({features for features, _ in pairs})


def get_admission_features(stay):
    return tuple(stay.indicators), stay.age_years, stay.gender, stay.hospitaladmitsource


def test_mortality_model_scores_every_stay(spark, data_dir):
    stays = known_stays(data_dir)
    rows = jobs.mortality_risk_model(spark, data_dir).collect()
    splits = sorted(
        (s.stay_id, expected_split(s.died, s.hospitaladmittime)) for s in stays.values()
    )
    assert sorted(row[:2] for row in rows) == splits
    assert all(0 <= row.risk <= 1 for row in rows)
    assert_consistent_predictions(
        [(get_admission_features(stays[row[0]]), row.risk) for row in rows]
    )


def test_mortality_model_beats_burden_baseline_and_reports_correct_metrics(
    spark, large_dir, tmp_path
):
    stays = known_stays(large_dir)
    rows = jobs.mortality_risk_model(spark, large_dir, str(tmp_path)).collect()
    reports = read_stored_table(spark, tmp_path / "evaluation").collect()
    assert {report.split for report in reports} == {"train", "test"}
    for report in reports:
        scored = [
            (row.risk, stays[row[0]]) for row in rows if row.split == report.split
        ]
        risk, died, burden = np.array(
            [(score, stay.died, stay.burden) for score, stay in scored]
        ).T
        assert auc(risk, died) > auc(burden, died) + 0.05
        assert abs(risk.mean() - died.mean()) < 0.01
        assert report.auc == pytest.approx(auc(risk, died), abs=1e-3)
        assert (report.stays, report.mean_risk) == pytest.approx(
            (len(risk), risk.mean())
        )
        assert report.brier_score == pytest.approx(((risk - died) ** 2).mean())


def test_saved_model_scores_new_stays(spark, sample_dir, awkward_dir, tmp_path):
    jobs.mortality_risk_model(spark, sample_dir, str(tmp_path))
    scored_df = with_indicator_columns(
        mortality.with_risk(
            read_stay_table(spark, awkward_dir), str(tmp_path / "model")
        )
    )
    assert scored_df.where("risk BETWEEN 0 AND 1").count() == len(
        known_stays(awkward_dir)
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    stays_df = read_stay_table(spark, sample_dir)
    perturbed_df = stays_df.withColumns(
        {
            "died": expr(f"if({TRAIN_SPLIT_FILTER}, died, 1 - died)"),
            "stay_days": expr(f"if({TRAIN_SPLIT_FILTER}, 1, 9) * stay_days"),
        }
    )
    risks = mortality.train_and_score(stays_df, str(tmp_path / "a")).collect()
    assert_same_rows(
        mortality.train_and_score(perturbed_df, str(tmp_path / "b")), risks
    )
    assert_same_rows(
        predict_stay_lengths(perturbed_df), predict_stay_lengths(stays_df).collect()
    )


def test_index_weights_minimise_penalised_log_loss(spark, data_dir):
    stays = [stay for stay in known_stays(data_dir).values() if stay.died is not None]
    result_df = jobs.learned_index_weights(spark, data_dir)
    if not stays:
        return assert_same_rows(
            result_df, [(name, 0, None, None) for name in INDICATORS.names]
        )

    x = np.c_[np.ones(len(stays)), build_feature_matrix(stays)]
    y = np.array([stay.died for stay in stays])
    ridge = np.diag([0] + [0.001] * 30)
    beta = np.zeros(31)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ beta,
        )
    rows = {row[0]: row[1:] for row in result_df.collect()}
    for name, count, coefficient in zip(
        INDICATORS.names, x.sum(0)[1:], beta[1:], strict=True
    ):
        assert rows[name] == pytest.approx(
            (count, math.exp(coefficient), round(10 * coefficient)), rel=1e-6
        )


def test_index_weights_require_both_outcome_classes(spark, tmp_path):
    survivor = make_unit_stay(1, 1, hospitaldischargestatus="Alive")
    data_dir = write_tables(
        tmp_path, patient=[survivor], diagnosis=[make_diagnosis(1, 1, "042")]
    )
    expected = [(name, int(name == "aids"), None, None) for name in INDICATORS.names]
    assert_same_rows(jobs.learned_index_weights(spark, data_dir), expected)


def test_stay_length_model_beats_mean_baseline(spark, data_dir):
    stays = known_stays(data_dir)
    rows = jobs.stay_length_model(spark, data_dir).collect()
    splits = sorted(
        (s.stay_id, expected_split(s.stay_days, s.hospitaladmittime))
        for s in stays.values()
    )
    assert sorted(row[:2] for row in rows) == splits
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    assert_consistent_predictions(
        [(get_admission_features(stays[row[0]]), row.predicted_days) for row in rows]
    )

    train, test = (
        np.log1p(
            [
                (stays[row[0]].stay_days, row.predicted_days)
                for row in rows
                if row.split == split
            ]
        )
        for split in ("train", "test")
    )
    if len(test) >= 500:
        assert ((test[:, 0] - test[:, 1]) ** 2).mean() <= 0.95 * (
            (test[:, 0] - train[:, 0].mean()) ** 2
        ).mean()


def test_models_learn_effects_of_all_thirty_admission_sources(spark, tmp_path):
    def make_stay(stay_id, source):
        status = "Expired" if stay_id // 30 < 2 + 3 * source else "Alive"
        times = {"hospitaladmittime": at(), "hospitaldischargetime": at(source + 1)}
        return make_unit_stay(
            stay_id,
            stay_id,
            hospitaladmitsource=f"source {source}",
            hospitaldischargestatus=status,
            **times,
        )

    data_dir = write_tables(
        tmp_path, patient=[make_stay(stay_id, stay_id % 30) for stay_id in range(3000)]
    )
    stay_lengths = sorted(jobs.stay_length_model(spark, data_dir).collect())[:30]
    risks = sorted(jobs.mortality_risk_model(spark, data_dir).collect())[:30]
    assert [row.predicted_days for row in stay_lengths] == pytest.approx(
        range(1, 31), rel=0.05
    )
    assert [row.risk for row in risks] == pytest.approx(
        [(2 + 3 * source) / 100 for source in range(30)], abs=0.03
    )


def test_overlap_weights_balance_covariates(spark, data_dir):
    stays = known_stays(data_dir)
    rows = jobs.propensity_weights(spark, data_dir).collect()
    expected = [
        (s.stay_id, int("renal_failure" in s.indicators))
        for s in stays.values()
        if s.age_years is not None
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(
        0 < row.propensity < 1 and row.weight == abs(row.exposed - row.propensity)
        for row in rows
    )

    exposed = np.array([row.exposed == 1 for row in rows], bool)
    weights = np.array([row.weight for row in rows])
    if min(exposed.sum(), (~exposed).sum()) >= 200:
        subjects = [stays[row[0]] for row in rows]
        other_indicators = np.delete(
            build_feature_matrix(subjects),
            INDICATORS.names.index("renal_failure"),
            axis=1,
        )
        covariates = np.c_[other_indicators, [stay.age_years / 25 for stay in subjects]]
        means = [
            np.average(covariates[group], 0, weights[group])
            for group in (exposed, ~exposed)
        ]
        assert np.abs(means[0] - means[1]).max() < 0.002
        assert np.mean([row.propensity for row in rows]) == pytest.approx(
            exposed.mean(), abs=0.001
        )


def test_clusters_are_compact_and_match_stored_summary(spark, data_dir, tmp_path):
    stays = known_stays(data_dir)
    rows = jobs.comorbidity_clusters(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (s.stay_id, s.burden) for s in stays.values() if s.burden
    )
    assert_consistent_predictions(
        [(tuple(stays[row[0]].indicators), row.cluster_id) for row in rows]
    )

    x = build_feature_matrix([stays[row[0]] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    centroids = {label: x[labels == label].mean(0) for label in set(labels.tolist())}
    assigned_distances = np.array(
        [((point - centroids[label]) ** 2).sum() for point, label in zip(x, labels)]
    )
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    expected = [
        (label, int((labels == label).sum()), name, share)
        for label, centroid in centroids.items()
        for name, share in zip(INDICATORS.names, centroid.tolist())
    ]
    assert_same_rows(
        read_stored_table(spark, tmp_path).select(
            "cluster_id", "stays", "indicatorname", "share"
        ),
        expected,
    )
    if len(rows) >= 1000:
        min_distances = np.min(
            [((x - centroid) ** 2).sum(1) for centroid in centroids.values()], axis=0
        )
        assert (
            set(centroids) == set(range(6))
            and np.mean(assigned_distances <= min_distances + 1e-9) >= 0.95
        )
        assert assigned_distances.sum() <= 0.85 * ((x - x.mean(0)) ** 2).sum()


@pytest.mark.parametrize("codes", [["042"], ["042", "042", "311"]])
def test_one_cluster_per_pattern_when_fewer_than_k_patterns(spark, tmp_path, codes):
    data_dir = write_tables(
        tmp_path,
        patient=[make_unit_stay(i, i) for i in range(len(codes))],
        diagnosis=[make_diagnosis(i, i, code) for i, code in enumerate(codes)],
    )
    expected = [(i, 1, int(code == "311"), 0.0) for i, code in enumerate(codes)]
    assert_same_rows(jobs.comorbidity_clusters(spark, data_dir), expected)


def assert_valid_suggestions(stays, rows) -> dict[int, list[str]]:
    by_stay = defaultdict(list)
    for row in sorted(rows):
        by_stay[row[0]].append(row)
    assert by_stay.keys() == stays.keys()
    for stay_id, suggestions in by_stay.items():
        assert [row.place for row in suggestions] == [1, 2, 3]
        assert (
            math.inf
            > suggestions[0].score
            >= suggestions[1].score
            >= suggestions[2].score
        )
        assert (
            len(
                {row.indicatorname for row in suggestions}
                & set(INDICATORS.names) - set(stays[stay_id].indicators)
            )
            == 3
        )
    assert_consistent_predictions(
        [((*stays[row[0]].indicators, row.place), row[2:]) for row in rows]
    )
    return {
        stay_id: [row.indicatorname for row in suggestions]
        for stay_id, suggestions in by_stay.items()
    }


def test_every_stay_gets_three_suggestions(spark, data_dir):
    assert_valid_suggestions(
        known_stays(data_dir),
        jobs.undercoded_condition_suggestions(spark, data_dir).collect(),
    )


def test_suggestions_are_generated_without_billing_claims(spark, awkward_dir):
    patient, diagnosis, claims = read_inputs(spark, awkward_dir, "billing_claim")
    assert_valid_suggestions(
        known_stays(awkward_dir),
        suggest_missed_indicators(patient, diagnosis, claims.limit(0)).collect(),
    )


def test_suggestions_beat_most_frequently_missed_baseline(spark, large_dir):
    stays = known_stays(large_dir)
    suggestions = assert_valid_suggestions(
        stays, jobs.undercoded_condition_suggestions(spark, large_dir).collect()
    )
    train, test = (
        [
            stay
            for stay in stays.values()
            if expected_split(stay.billed, stay.hospitaladmittime) == split
        ]
        for split in ("train", "test")
    )
    miss_counts = Counter(
        name for stay in train for name in set(stay.billed) - set(stay.indicators)
    )
    most_missed = sorted(INDICATORS.names, key=lambda name: (-miss_counts[name], name))
    baseline = sum(
        len(
            set([name for name in most_missed if name not in s.indicators][:3])
            & set(s.billed)
        )
        for s in test
    )
    assert (
        sum(len(set(suggestions[s.stay_id]) & set(s.billed)) for s in test)
        >= 1.05 * baseline
    )


def test_category_is_predicted_for_every_diagnosis_text(spark, data_dir):
    query = """
    SELECT DISTINCT diagnosisid, icd9code, diagnosisstring, loadedtime FROM diagnosis WHERE diagnosisstring <> ''
    """
    expected, text_by_id = [], {}
    for diagnosis_id, code, text, loaded_time in fetch_sql_rows(query, data_dir):
        category = code[:3] if re.match("[0-9V][0-9][0-9]", code or "") else None
        expected.append((diagnosis_id, expected_split(category, loaded_time), category))
        text_by_id[diagnosis_id] = text.encode().lower()
    rows = jobs.missing_code_imputation(spark, data_dir).collect()

    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.predicted_category for row in rows} <= {
        row.category for row in rows if row.split == "train"
    }
    assert_consistent_predictions(
        [(text_by_id[row.diagnosisid], row.predicted_category) for row in rows]
    )
    if sum(row.split == "train" for row in rows) >= 30_000:
        assert (
            np.mean(
                [
                    row.predicted_category == row.category
                    for row in rows
                    if row.split == "test"
                ]
            )
            > 0.85
        )


def test_predictions_for_unseen_text_use_only_training_rows(spark, tmp_path):
    # Synthetic diagnosis text. In the last row, the only in-vocabulary tokens follow thousands of unknown ones.
    train = [
        ("428.0", "heart|failure"),
        ("428.1", "left heart failure"),
        ("486", "lung|infection"),
    ]
    held_out = [
        ("999", "acute HEART failure"),
        ("999", "???"),
        (None, "filler " * 5000 + "lung infection"),
    ]
    diagnosis = [
        make_diagnosis(
            i,
            1,
            code,
            diagnosisstring=text,
            loadedtime=at(0 if i < len(train) else 365),
        )
        for i, (code, text) in enumerate(train + held_out)
    ]
    predictions_df = jobs.missing_code_imputation(
        spark, write_tables(tmp_path / "a", diagnosis=diagnosis)
    )
    assert [row.predicted_category for row in sorted(predictions_df.collect())] == [
        "428",
        "428",
        "486",
        "428",
        "428",
        "486",
    ]
    untrained_df = jobs.missing_code_imputation(
        spark, write_tables(tmp_path / "b", diagnosis=diagnosis[len(train) :])
    )
    assert [row.predicted_category for row in untrained_df.collect()] == [None] * len(
        held_out
    )


def test_ambiguous_text_is_assigned_one_of_its_training_categories(spark, tmp_path):
    # Synthetic diagnosis text.
    entries = [(str(800 + i % 25), "broken bone") for i in range(250)] + [
        ("428", "heart failure")
    ] * 300
    diagnosis = [
        make_diagnosis(i, 1, code, diagnosisstring=text)
        for i, (code, text) in enumerate(entries)
    ]
    rows = jobs.missing_code_imputation(
        spark, write_tables(tmp_path, diagnosis=diagnosis)
    ).collect()
    assert all(row.predicted_category[0] == row.category[0] for row in rows)


def test_every_code_gets_an_embedding(spark, data_dir):
    rows = jobs.code_embeddings(spark, data_dir).collect()
    counts = fetch_sql_rows(
        f"{COMMON_CTES} SELECT code, count(*) FROM stay_full_code GROUP BY 1", data_dir
    )
    assert sorted(row[:2] for row in rows) == sorted(counts)
    for row in rows:
        assert len(row.vector) == 32 and np.linalg.norm(row.vector) == pytest.approx(
            int(row.similarity is not None)
        )


@pytest.fixture(scope="module")
def large_embeddings(spark, large_dir):
    return jobs.code_embeddings(spark, large_dir).collect()


def test_cooccurring_codes_have_nonzero_embeddings(large_dir, large_embeddings):
    query = f"{COMMON_CTES} SELECT DISTINCT code FROM stay_full_code QUALIFY count(*) OVER (PARTITION BY stay_id) > 1"
    assert {(row.code,) for row in large_embeddings if any(row.vector)} == set(
        fetch_sql_rows(query, large_dir)
    )


def test_leave_one_out_nearest_indicator_accuracy_is_well_above_chance(
    large_embeddings,
):
    mapped_codes = [row for row in large_embeddings if row.indicators]
    vectors = np.array([row.vector for row in mapped_codes])
    weights = build_feature_matrix(mapped_codes) * np.sqrt(
        [[row.stays] for row in mapped_codes]
    )
    indicator_vectors = weights.T @ vectors

    hits = []
    for row, vector, weight in zip(mapped_codes, vectors, weights):
        if row.stays >= 20:
            leave_one_out = indicator_vectors - np.outer(weight, vector)
            nearest = np.argmax(
                leave_one_out @ vector / np.linalg.norm(leave_one_out, axis=1)
            )
            hits.append(INDICATORS.names[nearest] in row.indicators)
    assert len(hits) > 300 and np.mean(hits) > 0.35


def test_unmapped_code_is_embedded_near_codes_with_same_context(spark):
    rng = random.Random(8)
    conditions = {
        "congestive_heart_failure": (
            ["428.0", "428.1", "429.9"],
            ["786.0", "786.1", "782.3", "511.9"],
        ),
        "liver_disease": (
            ["571.2", "571.5", "573.9"],
            ["789.1", "782.4", "572.2", "578.0"],
        ),
        "depression": (["311", "300.4", "308.0"], ["780.5", "307.4", "783.0", "784.0"]),
    }
    baskets = [
        [rng.choice(codes), *rng.sample(symptoms, 2), "518.81"]
        for codes, symptoms in conditions.values()
        for _ in range(150)
    ]
    rows = [
        (stay_id, code)
        for stay_id, basket in enumerate([*baskets, ["999"]])
        for code in basket
    ]
    vectors_df = embeddings.compute_code_embeddings(
        spark.createDataFrame(rows, "patienthealthsystemstayid bigint, code string")
    )
    by_code = {
        row.code: row for row in embeddings.with_nearest_indicator(vectors_df).collect()
    }

    for indicator, (codes, _) in conditions.items():
        unmapped = by_code[codes[-1]]
        assert (unmapped.indicators, unmapped.nearest_indicator) == (
            [],
            indicator,
        ) and unmapped.similarity > 0.9
    assert by_code["999"].nearest_indicator is None
