"""Check that injected faults are reproducible, occur at the requested rates, and match what cleaning detects."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import pytest

from funnelwright.analysis import cleaning
from funnelwright.operators.perturb import sample_keys
from funnelwright.plans import faults
from funnelwright.sources.tables import Tables
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.datasets import generate_edge_case_tables, day

JOBS = [
    faults.assign_seeded_columns,
    faults.inject_duplicates,
    faults.inject_orphans,
    faults.inject_missing_reasons,
    faults.inject_date_swaps,
]


def is_within_binomial_tolerance(successes, trials, probability):
    return (
        abs(successes - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


@pytest.mark.parametrize("job", JOBS)
def test_output_depends_on_seed_but_not_row_order(spark, dataset, job):
    tables = generate_edge_case_tables(seed=3, people=400)
    data_dir = dataset(**tables)
    reversed_dir = dataset(**{name: rows[::-1] for name, rows in tables.items()})
    result = collect_sorted_rows(job(spark, data_dir))
    assert collect_sorted_rows(job(spark, reversed_dir)) == result
    assert collect_sorted_rows(job(spark, data_dir, seed=7)) != result


def test_seeded_columns_match_distributions_and_are_pairwise_independent(
    spark, medium_dir
):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(547)]
    distributions = [
        dict(zip("ABCDEFG", [0.15, 0.2, 0.1, 0.1, 0.08, 0.07, 0.3])),
        {f"Band {band}": 0.2 for band in range(1, 6)},
        {delay: 1 / 3 for delay in (1, 2, 3)},
        {
            month: n / len(days)
            for month, n in Counter(d.replace(day=1) for d in days).items()
        },
        {True: 0.68, False: 0.32},
    ]
    rows = collect_sorted_rows(faults.assign_seeded_columns(spark, medium_dir))
    assert {row[4] for row in rows} == set(days)
    samples = [(*row[1:4], row[4].replace(day=1), row[5]) for row in rows]
    for i, j in combinations(range(5), 2):
        joint_counts = Counter((row[i], row[j]) for row in samples)
        for a, b in product(distributions[i], distributions[j]):
            assert is_within_binomial_tolerance(
                joint_counts.pop((a, b), 0),
                len(samples),
                distributions[i][a] * distributions[j][b],
            )
        assert not joint_counts


def test_cleaning_removes_all_injected_duplicates(spark, awkward_dir, tmp_path):
    report = faults.inject_duplicates(spark, awkward_dir, str(tmp_path)).collect()
    duplicated_rows = [row for row in report if row.copy_date]
    assert len(duplicated_rows) == 40 and {
        (row.copy_date - row.earliest_date).days for row in duplicated_rows
    } == {1, 2, 3}
    assert all(
        row.rows_after - row.rows_before == bool(row.copy_date) for row in report
    )
    original_df, injected_df = (
        Tables.from_parquet(spark, folder).candidates
        for folder in (awkward_dir, str(tmp_path))
    )
    assert (
        injected_df.count()
        == original_df.count() + 40
        == sum(row.rows_after for row in report)
    )
    assert_rows_equal(
        cleaning.applicants(injected_df),
        collect_sorted_rows(cleaning.applicants(original_df)),
    )


def test_small_input_duplicates_every_candidate_with_a_date(spark, dataset):
    report_df = faults.inject_duplicates(
        spark, dataset(candidates=[(1, "Kim", None, day(0)), (2, "Lee", None, None)])
    )
    assert_rows_equal(
        report_df.select("candidate_id", "rows_before", "rows_after"),
        [(1, 1, 2), (2, 1, 1)],
    )


def test_cleaning_flags_all_injected_orphans(spark, awkward_dir, tmp_path):
    report = faults.inject_orphans(spark, awkward_dir, str(tmp_path)).collect()
    sampled_ids = {row.candidate_id for row in report if row.picked}
    assert len(sampled_ids) == 3 and all(
        row.events_after == (0 if row.picked else row.events_before) for row in report
    )
    raw_tables = Tables.from_parquet(spark, awkward_dir)
    remaining_events_df = Tables.from_parquet(spark, str(tmp_path)).stage_events
    assert_rows_equal(
        remaining_events_df,
        [
            row
            for row in collect_sorted_rows(raw_tables.stage_events)
            if row[1] not in sampled_ids
        ],
    )
    orphans_df = (
        cleaning.clean_candidates(raw_tables.candidates, remaining_events_df)
        .where("NOT has_events")
        .select("candidate_id")
    )
    assert_rows_equal(
        orphans_df, [(row.candidate_id,) for row in report if row.events_after == 0]
    )


def test_reasons_are_nulled_only_for_failed_events_and_their_duplicates(
    spark, medium_dir, tmp_path
):
    report = faults.inject_missing_reasons(spark, medium_dir, str(tmp_path)).collect()
    eligible_rows = [
        row
        for row in report
        if row.outcome == "fail" and row.original_reason is not None
    ]
    nulled_ids = {row.event_id for row in report if row.blanked}
    assert nulled_ids <= {
        row.event_id for row in eligible_rows
    } and is_within_binomial_tolerance(len(nulled_ids), len(eligible_rows), 0.3)
    assert all(
        row.reject_reason == (None if row.blanked else row.original_reason)
        for row in report
    )
    original_rows = collect_sorted_rows(
        Tables.from_parquet(spark, medium_dir).stage_events
    )
    assert len(report) == len({row[0] for row in original_rows})
    expected = [
        (*row[:6], None, row[7]) if row[0] in nulled_ids else row
        for row in original_rows
    ]
    assert_rows_equal(Tables.from_parquet(spark, str(tmp_path)).stage_events, expected)


def test_cleaning_flags_all_injected_date_swaps(spark, medium_dir, tmp_path):
    swapped_rows = (
        faults.inject_date_swaps(spark, medium_dir, str(tmp_path))
        .where("swapped")
        .collect()
    )
    assert all(
        (row.offer_date, row.join_date)
        == (row.original_join_date, row.original_offer_date)
        for row in swapped_rows
    )
    original_df, injected_df = (
        Tables.from_parquet(spark, folder).offers
        for folder in (medium_dir, str(tmp_path))
    )
    assert is_within_binomial_tolerance(
        len(swapped_rows),
        original_df.where("accepted AND join_date > offer_date").count(),
        0.06,
    )

    def get_flagged_ids(offers_df):
        return (
            cleaning.clean_offers(offers_df)
            .where("date_inversion_flag")
            .select("offer_id")
        )

    assert_rows_equal(
        get_flagged_ids(injected_df),
        collect_sorted_rows(get_flagged_ids(original_df))
        + [(row.offer_id,) for row in swapped_rows],
    )
    assert_rows_equal(
        injected_df.drop("offer_date", "join_date"),
        collect_sorted_rows(original_df.drop("offer_date", "join_date")),
    )


@pytest.mark.parametrize(("keys", "n"), [(10, 0), (10, 11), (1_200_000, 1_000_001)])
def test_sample_keys_returns_exact_sample_size(spark, keys, n):
    sampled_df = sample_keys(spark.range(keys), "id", n, "test", seed=1)
    assert (
        sampled_df.selectExpr("count(*)", "count(DISTINCT id)").first()
        == (min(keys, n),) * 2
    )
