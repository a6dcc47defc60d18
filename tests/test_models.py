"""Tests for model quality on the holdout period and for data leakage from that period."""

import math
from datetime import date

import numpy as np
import pytest

from funnelwright.plans import models
from funnelwright.sources.csv_files import read_csv_inferred
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.datasets import generate_edge_case_tables, day

APRIL = date(2024, 4, 1)


def area_under_curve(labels, scores):
    positives = np.sort(scores[labels])
    negatives = np.sort(scores[~labels])
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def collect_scores(result):
    return {row[0]: row[-1] for row in collect_sorted_rows(result)}


@pytest.mark.parametrize(
    ("job", "calibration"),
    [
        (models.offer_acceptance_model, {"abs": 0.1}),
        (models.withdrawal_risk_model, {"rel": 0.3}),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, large_dir, tmp_path, job, calibration
):
    labeled = [
        row[-2:]
        for row in collect_sorted_rows(job(spark, large_dir, str(tmp_path)))
        if row[-2] is not None
    ]
    labels, scores = map(np.array, zip(*labeled))
    auc = area_under_curve(labels, scores)
    assert auc >= 0.62 and scores.mean() == pytest.approx(labels.mean(), **calibration)
    metrics = read_csv_inferred(spark, f"{tmp_path}/quality").first()
    assert (metrics.decided, metrics.auc) == (
        len(labeled),
        pytest.approx(auc, abs=1e-3),
    )


def test_time_to_hire_model_beats_median_baseline(spark, large_dir, tmp_path):
    hires = np.array(
        collect_sorted_rows(
            models.time_to_hire_model(spark, large_dir, str(tmp_path)).dropna()
        )
    )
    (baseline_median,) = connect_duckdb(large_dir).execute("""
        SELECT median(days) FROM (
            SELECT min(offer_date - applied) AS days
            FROM (SELECT candidate_id, min(application_date) AS applied FROM candidates GROUP BY ALL)
            JOIN offers USING (candidate_id)
            WHERE accepted AND offer_date >= applied AND offer_date < DATE '2024-01-01'
              AND (join_date < offer_date) IS NOT TRUE
            GROUP BY candidate_id)
        """).fetchall()[0]
    mean_abs_errors = (
        np.abs(hires[:, 1] - hires[:, 2]).mean(),
        np.abs(hires[:, 1] - baseline_median).mean(),
    )
    assert mean_abs_errors[0] <= 0.9 * mean_abs_errors[1]
    assert read_csv_inferred(spark, f"{tmp_path}/quality").first() == pytest.approx(
        (len(hires), *mean_abs_errors)
    )


def test_holdout_labels_do_not_leak_into_acceptance_scores(spark, dataset):
    tables = generate_edge_case_tables(seed=4)
    holdout = [offer for offer in tables["offers"] if offer[2] and offer[2] >= APRIL]
    result = models.offer_acceptance_model(spark, dataset(**tables))
    assert_rows_equal(
        result.select("offer_id", "accepted"),
        [(offer[0], offer[4]) for offer in holdout],
    )
    assert all(0 <= score <= 1 for score in collect_scores(result).values())
    tables["offers"] = [
        (*row[:3], None, not row[4], None, row[6]) if row in holdout else row
        for row in tables["offers"]
    ]
    assert collect_scores(
        models.offer_acceptance_model(spark, dataset(**tables))
    ) == pytest.approx(collect_scores(result))


def test_event_outcome_does_not_leak_into_its_withdrawal_score(
    spark, dataset, hot_keys_everywhere
):
    tables = generate_edge_case_tables(seed=4)
    valid_events = [
        row for row in set(tables["stage_events"]) if row[1] is not None and row[3]
    ]
    valid_events.sort(key=lambda row: (row[3], row[0]))
    holdout = [
        row
        for row in valid_events
        if row[3] >= APRIL and row[5] in ("pass", "fail", "withdrawn")
    ]
    result = models.withdrawal_risk_model(spark, dataset(**tables))
    assert_rows_equal(
        result.drop("withdraw_probability"),
        [(row[0], row[1], row[5] == "withdrawn") for row in holdout],
    )
    last_events = set({row[1]: row for row in valid_events}.values()) & set(holdout)
    tables["stage_events"] = [
        (*row[:5], "withdrawn", "Other offer", row[7]) if row in last_events else row
        for row in tables["stage_events"]
    ]
    assert collect_scores(
        models.withdrawal_risk_model(spark, dataset(**tables))
    ) == pytest.approx(collect_scores(result))


def test_holdout_offers_do_not_leak_into_predicted_days(spark, dataset):
    tables = generate_edge_case_tables(seed=4)
    data_dir = dataset(**tables)
    result = models.time_to_hire_model(spark, data_dir)
    actual_days = connect_duckdb(data_dir).sql("""
        SELECT candidate_id, min(offer_date - applied)
                   FILTER (accepted AND offer_date >= applied AND (join_date < offer_date) IS NOT TRUE)
        FROM (SELECT candidate_id, min(application_date) AS applied FROM candidates GROUP BY ALL)
        LEFT JOIN offers USING (candidate_id) WHERE applied >= DATE '2024-01-01' GROUP BY ALL
        """)
    assert_rows_equal(result.drop("predicted_days"), actual_days.fetchall())
    assert all(0 <= days < math.inf for days in collect_scores(result).values())
    tables["offers"] = [
        offer for offer in tables["offers"] if offer[2] and offer[2] < day(0)
    ]
    assert collect_scores(
        models.time_to_hire_model(spark, dataset(**tables))
    ) == pytest.approx(collect_scores(result))


def test_models_handle_minimal_training_data(spark, dataset):
    candidates = [(1, "Kim", None, day(-30)), (2, "Lee", None, day(5))]
    data_dir = dataset(
        candidates=candidates,
        offers=[(1, 1, day(-10), None, True), (2, None, APRIL, None, None)],
    )
    assert_rows_equal(
        models.offer_acceptance_model(spark, data_dir), [(2, None, 2 / 3)]
    )
    assert_rows_equal(models.time_to_hire_model(spark, data_dir), [(2, None, 20.0)])


@pytest.mark.parametrize("source", ["awkward_dir", "medium_dir"])
def test_recruiter_features_match_sql(spark, request, source):
    data_dir = request.getfixturevalue(source)
    expected_features = connect_duckdb(data_dir).sql("""
        SELECT recruiter_id, median(gap), count(*) FILTER (outcome = 'pass') / count(*),
               avg((reject_reason IS NULL)::INT) FILTER (outcome = 'fail')
        FROM (SELECT *,
                     lead(event_date) OVER (PARTITION BY candidate_id ORDER BY event_date, event_id) - event_date AS gap
              FROM (SELECT DISTINCT * FROM stage_events WHERE candidate_id IS NOT NULL AND event_date IS NOT NULL))
        JOIN recruiters USING (recruiter_id)
        GROUP BY ALL HAVING count(gap) >= 10 AND count(*) FILTER (outcome = 'fail') >= 10
        """)
    segments = models.recruiter_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 3"
    )
    assert_rows_equal(segments.drop("segment"), expected_features.fetchall())


def test_segments_are_compact_and_ordered_by_median_wait(spark, medium_dir):
    rows = np.array(collect_sorted_rows(models.recruiter_segments(spark, medium_dir)))
    points = (rows[:, 1:4] - rows[:, 1:4].mean(axis=0)) / rows[:, 1:4].std(axis=0)
    segments = rows[:, 4].astype(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.6 * (points**2).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
