"""Tests for the business rules of the funnel reports, using minimal datasets."""

from datetime import date

import pytest

from funnelwright.analysis import forecasts, recruiters, waits
from funnelwright.plans import reports
from funnelwright.plans.funnel import approx_distinct_candidates, sla_time_saved
from funnelwright.plans.significance import recruiter_conversion_tests
from funnelwright.sources.tables import Tables
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows
from tests.datasets import day, make_events


def test_fail_followed_by_pass_counts_as_passed(spark, dataset):
    events = make_events(
        [
            (1, "Screen", 0, 7, "fail"),
            (1, "Screen", 2, 7, "pass"),
            (2, "Screen", 0, 99, "pass"),
        ]
    )
    data_dir = dataset(stage_events=events, recruiters=[(7, "Kim")])
    assert_rows_equal(
        reports.stage_conversion(spark, data_dir), [(7, "Kim", "Screen", 1, 1, 100.0)]
    )


def test_conversion_groups_by_recruiter_id_and_cycle_time_by_name(spark, dataset):
    events = make_events(
        [
            (1, "Screen", 0, 7, "pass"),
            (1, "Screen", 3, 7, "pass"),
            (1, "Screen", 9, 8, "fail"),
        ]
    )
    data_dir = dataset(stage_events=events, recruiters=[(7, "Kim"), (8, "Kim")])
    assert_rows_equal(
        reports.stage_conversion(spark, data_dir).select("recruiter_id", "passed"),
        [(7, 1), (8, 0)],
    )
    assert_rows_equal(
        reports.recruiter_cycle_time(spark, data_dir), [("Kim", 1, 1.5, 1.5)]
    )
    raw = Tables.from_parquet(spark, data_dir)
    assert_rows_equal(
        recruiters.recruiter_median_span(raw.stage_events, raw.recruiters),
        [("Kim", 9.0)],
    )


def test_time_in_stage_interpolates_percentiles_and_excludes_last_event(spark, dataset):
    events = make_events(
        [(1, "Screen", offset) for offset in (0, 1, 3, 6, 16)] + [(2, "Panel", 0)]
    )
    assert_rows_equal(
        reports.time_in_stage(spark, dataset(stage_events=events)),
        [("Screen", 2.5, 7.9, 4)],
    )


def test_time_in_stage_supports_custom_percentiles(spark, dataset):
    events = make_events([(1, "Screen", offset) for offset in (0, 1, 3, 6, 16, 36)])
    result = waits.time_in_stage(
        Tables.from_parquet(spark, dataset(stage_events=events)).stage_events, [25, 75]
    )
    assert_rows_equal(
        result.select("p25_days", "median_days", "p75_days"), [(2.0, 3.0, 10.0)]
    )


def test_sla_time_saved_counts_only_days_between_application_and_offer(spark, dataset):
    events = make_events(
        [(1, "Technical Assessment", offset) for offset in (-20, 0, 5, 13, 40)]
    )
    candidates = [
        (candidate_id, "Kim", None, day(0), None, "Sales") for candidate_id in (1, 2, 3)
    ]
    offers = [
        (1, 1, day(20), None, True),
        (2, 1, day(50), None, True),
        (3, 2, day(10), None, True),
    ]
    result = sla_time_saved(
        spark, dataset(candidates=candidates, stage_events=events, offers=offers)
    )
    assert_rows_equal(result, [("Sales", 2, 1, 15.0, 13.5)])


def test_low_pass_rate_verdict_requires_sufficient_sample_size(spark, dataset):
    counts = {1: (200, 160), 2: (200, 160), 3: (60, 24), 4: (10, 6), 5: (9, 0)}
    events = make_events(
        (
            candidate_id,
            "Screen",
            0,
            recruiter_id,
            "pass" if candidate_id < passed else "fail",
        )
        for recruiter_id, (total, passed) in counts.items()
        for candidate_id in range(total)
    )
    result = recruiter_conversion_tests(
        spark, dataset(stage_events=events, recruiters=[(key,) for key in counts])
    )
    assert_rows_equal(
        result.select("recruiter_id", "verdict"),
        [(1, "high"), (2, "high"), (3, "low"), (4, "usual")],
    )


def test_source_quality_requires_ten_applicants_per_channel(spark, dataset):
    candidates = [(i, "Kim", "Fair" if i < 9 else "Board") for i in range(19)]
    assert_rows_equal(
        reports.source_quality(spark, dataset(candidates=candidates)),
        [("Board", 10, 0, 0, 0.0, None, 0.0)],
    )


def test_pending_offer_counts_as_extended_but_not_accepted(spark, dataset):
    offers = [
        (offer_id, 1, day(3), None, accepted)
        for offer_id, accepted in enumerate([True, False, None])
    ]
    assert_rows_equal(
        reports.acceptance_trend(spark, dataset(offers=offers)), [(day(0), 3, 1, 33.3)]
    )


def test_time_to_hire_rounds_half_away_from_zero(spark, dataset):
    candidates = [
        (1, "Kim", None, day(0), None, "Late"),
        (2, "Lee", None, day(5), None, "Early"),
    ]
    offers = [
        (10 * candidate + offset, candidate, day(offset), None, True)
        for candidate in (1, 2)
        for offset in (2, 3)
    ]
    result = reports.time_to_hire(spark, dataset(candidates=candidates, offers=offers))
    assert_rows_equal(result, [("Late", 2, 3.0, 3.0), ("Early", 2, -3.0, -3.0)])


def test_rejection_mix_excludes_missing_reasons(spark, dataset):
    events = make_events(
        [
            (1, "Screen", 0, 7, "fail", reason)
            for reason in ("A", "A", "B", "Not Provided", None)
        ]
    )
    result = reports.rejection_mix(
        spark, dataset(stage_events=events, recruiters=[(7, "Kim")])
    )
    assert_rows_equal(result, [("Kim", "A", 2, 66.7), ("Kim", "B", 1, 33.3)])


def test_acceptance_rate_is_weighted_by_events_or_by_offers(spark, dataset):
    events = make_events(
        [(candidate_id, "Screen", None, 7) for candidate_id in (1, 1, 1, 2, 3)]
    )
    offers = [
        (candidate, candidate, None, None, accepted)
        for candidate, accepted in [(1, True), (2, False), (3, None)]
    ]
    raw = Tables.from_parquet(
        spark, dataset(stage_events=events, offers=offers, recruiters=[(7, "Kim")])
    )
    inputs = raw.stage_events, raw.recruiters, raw.offers
    assert_rows_equal(
        recruiters.recruiter_acceptance_rate(*inputs), [("Kim", 0.75, 0.5)]
    )
    assert_rows_equal(recruiters.recruiter_scorecard(*inputs), [])


def test_observed_spine_skips_missing_months_and_calendar_spine_fills_them(
    spark, dataset
):
    january, february, march, april = (date(2024, month, 1) for month in range(1, 5))
    candidates = [
        (1, "Kim", None, january),
        (2, "Lee", None, april),
        (3, "Max", None, april),
    ]
    raw = Tables.from_parquet(
        spark, dataset(candidates=candidates, offers=[(1, 1, february, None, True)])
    )
    observed = forecasts.monthly_velocity(raw.candidates, raw.offers)
    assert_rows_equal(observed, [(january, 1, 0, 0), (april, 2, 0, 1)])
    assert_rows_equal(
        forecasts.leading_indicator_trend(observed).select("fitted", "slope"),
        [(1.0, 1.0), (2.0, 1.0)],
    )
    calendar = forecasts.monthly_velocity(raw.candidates, raw.offers, "calendar")
    assert_rows_equal(
        calendar,
        [(january, 1, 0, 0), (february, 0, 1, 1), (march, 0, 0, 2), (april, 2, 0, 3)],
    )


@pytest.mark.parametrize("source", ["awkward_dir", "large_dir"])
def test_sketches_estimate_distinct_candidates(spark, request, tmp_path, source):
    data_dir = request.getfixturevalue(source)
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT team, grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, event_date)::DATE END,
               count(*), count(DISTINCT candidate_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'all']) AS grain FROM stage_events)
        JOIN recruiters USING (recruiter_id)
        WHERE candidate_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
        """)
    expected = {row[:4]: row[4] for row in exact_counts.fetchall()}
    estimated = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            approx_distinct_candidates(spark, data_dir, str(tmp_path))
        )
    }
    assert estimated == pytest.approx(expected, rel=0.03, abs=1)
    stats = (
        spark.read.parquet(f"{tmp_path}/monthly_sketches")
        .selectExpr("count(*)", "max(length(sketch))")
        .first()
    )
    assert stats[0] == sum(key[1] == "month" for key in expected) and stats[1] < 33_000


def test_dashboard_extracts_reconcile_with_source_totals(spark, awkward_dir, tmp_path):
    written = dict(
        collect_sorted_rows(
            reports.dashboard_page_extracts(spark, awkward_dir, str(tmp_path))
        )
    )
    assert set(written) == {"summary", "channels", "funnel", "recruiters"}
    connection = connect_duckdb(awkward_dir)

    def run_sql(statement):
        return set(connection.sql(statement).fetchall())

    expected_totals = run_sql("""
        SELECT recruiter_id, count(DISTINCT candidate_id), count(DISTINCT candidate_id) FILTER (accepted),
               coalesce(sum(offer_date - applied) FILTER (accepted), 0)
        FROM (SELECT candidate_id, min(application_date) AS applied FROM candidates GROUP BY ALL)
        LEFT JOIN (SELECT candidate_id, first(recruiter_id ORDER BY event_date DESC, event_id DESC) AS recruiter_id
                   FROM stage_events WHERE recruiter_id IS NOT NULL GROUP BY candidate_id) USING (candidate_id)
        LEFT JOIN offers USING (candidate_id) GROUP BY ALL
        """)
    for page in ("summary", "channels"):
        sums = "sum(applications), sum(hired), sum(days_to_hire)"
        assert (
            run_sql(
                f"SELECT recruiter_id, {sums} FROM '{tmp_path}/{page}/*.parquet' GROUP BY ALL"
            )
            == expected_totals
        )
    assert run_sql(
        f"SELECT recruiter_id, stage_name, events, passed FROM '{tmp_path}/funnel/*.parquet'"
    ) == run_sql(
        """
        SELECT recruiter_id, stage_name, count(DISTINCT event_id), count(DISTINCT event_id) FILTER (outcome = 'pass')
        FROM stage_events WHERE candidate_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
        """
    )
    handled = run_sql(
        f"SELECT recruiter_id, recruiter_name, candidates_handled FROM '{tmp_path}/recruiters/*.parquet'"
    )
    assert handled == run_sql("""
        SELECT recruiter_id, name, count(DISTINCT candidate_id) FROM stage_events
        LEFT JOIN recruiters USING (recruiter_id) WHERE recruiter_id IS NOT NULL GROUP BY ALL
        """)
