"""Query tests on small datasets, with expected results calculated by hand independently of the SQL."""

import math
from datetime import date

from funnelwright.plans import (
    forecasts,
    funnel,
    incremental,
    ingestion,
    outcomes,
    quality,
    significance,
)
from tests.compare import assert_rows_equal
from tests.datasets import day, make_events, timestamp_at_day

STAGES = [("Screen", 1), ("Panel", 2), ("Final", 3)]
WINTER = date(2024, 1, 1)
SPRING = date(2024, 4, 1)


def people(*ids, applied=day(0), level="Mid", department="Sales"):
    return [(cid, "Kim", None, applied, level, department) for cid in ids]


def make_monthly_history(hire_counts):
    """Build one Sales candidate per month from January, with the given number of accepted offers in each month."""
    months = [date(2024, month_num, 1) for month_num in range(1, len(hire_counts) + 1)]
    candidates = [
        row for cid, month in enumerate(months) for row in people(cid, applied=month)
    ]
    accepted = [
        (cid, months[cid], None, True)
        for cid, count in enumerate(hire_counts)
        for _ in range(count)
    ]
    return {
        "candidates": candidates,
        "offers": [(offer_id, *offer) for offer_id, offer in enumerate(accepted)],
    }


def test_event_log_anomalies_flags_each_anomaly_type(spark, dataset):
    log = [
        ("Screen", -1, "pass"),
        ("Final", 2, "fail"),
        ("Panel", 3, "pass"),
        ("Lunch", 4, "pass"),
    ]
    events = make_events(
        [(1, stage, offset, 7, outcome) for stage, offset, outcome in log]
        + [(2, "Screen", 0)]
    )
    data_dir = dataset(candidates=people(1), stage_events=events, funnel_stages=STAGES)
    result = quality.event_log_anomalies(spark, data_dir)
    flags_by_event = {
        row.event_id: [name for name in result.columns[2:] if row[name]]
        for row in result.collect()
    }
    assert flags_by_event == {
        1: ["before_application"],
        2: ["skipped_stage"],
        3: ["after_exit", "went_back"],
        4: ["after_exit", "unknown_stage"],
    }


def test_repeat_applicants_groups_applications_with_gaps_up_to_three_days(
    spark, dataset
):
    rows = [
        (5, "Ana Bel", 0),
        (2, " ana  BEL", 3),
        (3, "ANA BEL", 6),
        (4, "Ana Bel", 10),
        (1, "Ána Bel", 0),
    ]
    data_dir = dataset(
        candidates=[(cid, name, None, day(offset)) for cid, name, offset in rows]
    )
    assert_rows_equal(
        quality.repeat_applicants(spark, data_dir),
        [(5, 5, 3, 0), (2, 5, 3, 3), (3, 5, 3, 6)],
    )


def test_decline_survey_includes_only_candidates_who_declined_all_offers(
    spark, dataset
):
    offers = [(1, 1, day(5), None, False), (2, 1, day(12), None, False, None, "Band 2")]
    offers += [(3, 2, day(5), None, False), (4, 2, day(6), None, None)]
    events = make_events(
        [
            (1, "Screen", 1, 7),
            (1, "Panel", 8, 8),
            (1, "Final", 10, None),
            (1, "Final", 40, 9),
        ]
    )
    result = outcomes.decline_survey_list(
        spark, dataset(candidates=people(1, 2), offers=offers, stage_events=events)
    )
    assert_rows_equal(result, [(1, 2, "Band 2", 12, 8, 7)])


def test_stage_losses_count_skipped_stages_as_reached_and_use_furthest_outcome(
    spark, dataset
):
    log = [
        (1, "Screen", "fail"),
        (2, "Screen", "fail"),
        (2, "Final", "withdrawn"),
        (3, "Panel", "pass"),
    ]
    events = make_events([(cid, stage, 0, 7, outcome) for cid, stage, outcome in log])
    data_dir = dataset(
        candidates=people(1, 2, 3, 4), stage_events=events, funnel_stages=STAGES
    )
    expected = [
        ("Screen", 1, 3, 1, 0, 33.3),
        ("Panel", 2, 2, 0, 0, 0.0),
        ("Final", 3, 1, 0, 1, 100.0),
    ]
    assert_rows_equal(
        funnel.funnel_stage_losses(spark, data_dir),
        [("Sales", *row) for row in expected],
    )


def test_expected_hires_applies_historical_hire_rate_to_open_candidates(spark, dataset):
    log = [
        (1, "Screen", "pass"),
        (2, "Screen", "fail"),
        (3, "Screen", "pass"),
        (4, "Screen", "pass"),
    ]
    log += [(5, "Screen", "pending"), (6, "Panel", "pass")]
    events = make_events([(cid, stage, 0, 7, outcome) for cid, stage, outcome in log])
    offers = [(1, 1, day(9), None, True), (2, 3, day(9), None, False)]
    data_dir = dataset(
        candidates=people(*range(1, 7)), stage_events=events, offers=offers
    )
    expected = [("Sales", "Screen", 2, 3, 1, 2 / 3), ("Sales", "Panel", 1, 0, 0, None)]
    assert_rows_equal(forecasts.expected_hires_in_flight(spark, data_dir), expected)


def test_acceptance_change_decomposes_into_rate_and_mix_effects(spark, dataset):
    # Acceptance goes from 2/2 to 1/1 in band 1 and from 1/2 to 0/3 in band 2, so from 75% to 25% overall.
    decisions = [(WINTER, 1, True)] * 2 + [
        (WINTER, 2, True),
        (WINTER, 2, False),
        (SPRING, 1, True),
    ]
    decisions += [(SPRING, 2, False)] * 3
    offers = [
        (i, 1, qtr, None, accepted, None, f"Band {band}")
        for i, (qtr, band, accepted) in enumerate(decisions)
    ]
    result = outcomes.acceptance_change_breakdown(
        spark, dataset(candidates=people(1), offers=offers)
    )
    assert_rows_equal(
        result,
        [
            (SPRING, "Mid", "Band 1", 0.0, -25.0),
            (SPRING, "Mid", "Band 2", -31.25, 6.25),
        ],
    )


def test_backtest_does_not_leak_future_data(spark, dataset):
    # With a July cutoff, the fit to 1, 2, 3, 4, 5, 6, 0 has slope 1/4 and passes through the mean of 3 in April.
    result = forecasts.forecast_backtest(
        spark, dataset(**make_monthly_history([1, 2, 3, 4, 5, 6, 0, 1]))
    )
    june, july = date(2024, 6, 1), date(2024, 7, 1)
    expected = [(june, 1, 7.0, 0, 7.0), (june, 2, 8.0, 1, 7.0), (july, 1, 4.0, 1, 3.0)]
    assert_rows_equal(result, [("Sales", *row) for row in expected])


def test_headcount_gap_clamps_forecast_at_zero_and_reports_shortfall(spark, dataset):
    roles = [
        (1, "A", "Sales", "Mid", 5),
        (2, "B", "Sales", "Mid", None),
        (3, "C", "Legal", "Mid", 3),
    ]
    roles += [(4, "D", "Sales", "Mid", 9, day(0), day(9))]
    result = forecasts.open_headcount_gap(
        spark, dataset(job_roles=roles, **make_monthly_history([7, 5, 3]))
    )
    assert_rows_equal(
        result,
        [("Sales", 2, 6, 1.0, 5.0, True, 2.0), ("Legal", 1, 3, None, None, None, 1.0)],
    )


def test_offer_version_history_ignores_duplicate_and_no_op_changes(spark, dataset):
    pending = (1, 1, day(0), None, None)
    accepted = (1, 1, day(0), None, True)
    changes = [
        (1, timestamp_at_day(9), True, 1),
        (2, timestamp_at_day(3), False, *pending),
        (3, timestamp_at_day(5), False, *accepted),
    ]
    history = incremental.offer_version_history(
        spark, dataset(offers=[pending], offer_changes=changes + changes)
    )
    expected = [
        (1, None, timestamp_at_day(5), False, None),
        (2, timestamp_at_day(5), timestamp_at_day(9), False, True),
    ]
    expected += [(3, timestamp_at_day(9), None, True, None)]
    assert_rows_equal(
        history.select(
            "version_no", "valid_from", "valid_to", "is_deleted", "accepted"
        ),
        expected,
    )


def test_weekly_workload_counts_active_candidates_in_weeks_without_events(
    spark, dataset
):
    events = make_events(
        [
            (1, "Screen", 6, 7),
            (1, "Panel", 14, 7),
            (2, "Screen", 0, 7),
            (3, "Screen", 0, 99),
        ]
    )
    result = funnel.recruiter_weekly_workload(
        spark, dataset(stage_events=events, recruiters=[(7, "Kim")])
    )
    assert_rows_equal(
        result, [(7, day(0), 2, 2, 1), (7, day(7), 1, 0, 0), (7, day(14), 1, 0, 1)]
    )


def test_stage_time_is_attributed_to_starting_quarter_and_recruiter(spark, dataset):
    events = make_events(
        [
            (1, "Screen", 88, 7),
            (1, "Panel", 98, 8),
            (2, "Screen", 0, None),
            (2, "Panel", 3, 8),
        ]
    )
    result = funnel.stage_time_by_quarter(spark, dataset(stage_events=events))
    assert_rows_equal(
        result, [(WINTER, "Screen", None, 2, 6.5), (WINTER, "Screen", 7, 1, 10.0)]
    )


def test_caseload_outlier_does_not_skew_team_baseline(spark, dataset):
    cases = [(1, 4), (1, 4), (2, 4), (2, 4), (3, 8), (3, 8), *[(9, 4)] * 40]
    log = [
        (cid, "Screen", offset, recruiter)
        for cid, (recruiter, days) in enumerate(cases)
        for offset in (0, days)
    ]
    data_dir = dataset(
        stage_events=make_events(log),
        recruiters=[(rid, "Kim", "Campus") for rid in (1, 2, 3, 9)],
    )
    result = funnel.recruiter_vs_team(spark, data_dir).select(
        "recruiter_id", "slowness_ratio", "caseload_ratio"
    )
    assert_rows_equal(
        result, [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 2.0, 1.0), (9, 1.0, 20.0)]
    )


def test_time_to_hire_breakdown_allocates_days_to_phases(spark, dataset):
    log = [
        (1, "Panel", 2),
        (1, "Screen", 2),
        (1, "Lunch", 7),
        (1, "Final", 12),
        (2, "Screen", 90),
    ]
    data_dir = dataset(
        candidates=people(1) + people(2, applied=day(100)),
        offers=[(1, 1, day(10), None, True), (2, 2, day(120), None, True)],
        stage_events=make_events(log),
        funnel_stages=STAGES,
    )
    phase_days = {
        "before_contact": (2.0, 0.0),
        "Screen": (5.0, 20.0),
        "Panel": (0.0, 0.0),
        "Final": (0.0, 0.0),
    }
    expected = []
    for phase, (q1, q2) in {**phase_days, "other": (3.0, 0.0)}.items():
        expected += [
            ("Sales", WINTER, phase, 1, q1, None),
            ("Sales", SPRING, phase, 1, q2, q2 - q1),
        ]
    assert_rows_equal(outcomes.time_to_hire_breakdown(spark, data_dir), expected)


def test_cleaning_audit_reports_counts_per_rule(spark, dataset):
    candidates = [
        (1, "Kim", " li ", day(0)),
        (1, "Kim", "Fairs", day(2)),
        (2, "Lee", "LinkedIn"),
        (3, "Max", None),
    ]
    events = make_events(
        [
            (1, "Screen", 1, 7, "pass"),
            (1, "Panel", 2, 7, "fail", "Pay"),
            (9, "Screen", 1, 7, "fail"),
        ]
    )
    offers = [
        (1, 1, day(9), None, True, day(8)),
        (2, 1, day(9), None, True, day(9)),
        (3, 2, None, None, True, day(1)),
    ]
    audit = quality.cleaning_audit(
        spark, dataset(candidates=candidates, stage_events=events * 2, offers=offers)
    )
    expected = [(1, "duplicates_removed", 1), (1, "candidates_remaining", 3)]
    expected += [
        (2, "channels_before", 2),
        (2, "channels_after", 2),
        (2, "linkedin_candidates", 2),
    ]
    expected += [
        (3, "orphaned_candidates", 2),
        (4, "reasons_labelled", 4),
        (5, "date_inversions", 1),
    ]
    assert_rows_equal(audit, expected)


def test_csv_schema_inference_picks_narrowest_type_from_valid_records(spark, dataset):
    # The malformed line is synthetic test data.
    csv_lines = [
        "a,b,c,d",
        '1,TRUE,2,"x,y"',
        "a,b,c,d",
        "-2,,2.5,",
        'no,"no,no,no',
        "",
        '"3",false,4,2024-01-05',
    ]
    rows = [
        (line_no, "offers", "f.csv", line_no, line)
        for line_no, line in enumerate(csv_lines, 1)
    ]
    schema = ingestion.infer_csv_schema(
        spark, dataset(export_lines=[*rows, (99, "offers", "headless.csv", 2, "1")])
    )
    expected = [
        (1, "a", "bigint", 3, 0),
        (2, "b", "boolean", 2, 1),
        (3, "c", "double", 3, 0),
        (4, "d", "string", 2, 1),
    ]
    assert_rows_equal(schema, [("f.csv", *column) for column in expected])


def test_offer_reconciliation_reports_each_mismatch_type(spark, dataset):
    events = make_events([(cid, "Offer Extended", 10, 7, "pass") for cid in (1, 3, 4)])
    offers = [
        (1, 2, day(5)),
        (2, 3, day(9), None, True),
        (3, 3, None, None, True),
        (4, 4, day(10), None, True),
    ]
    expected = [
        (1, "pass_without_offer", day(10), None, 0),
        (2, "offer_without_pass", None, day(5), 1),
    ]
    expected += [
        (3, finding, day(10), day(9), 2)
        for finding in ("offer_before_pass", "accepted_twice")
    ]
    assert_rows_equal(
        quality.offer_reconciliation(
            spark, dataset(stage_events=events, offers=offers)
        ),
        expected,
    )


def test_cohort_hire_curve_counts_distinct_hires_cumulatively(spark, dataset):
    hires = [(1, 30), (1, 31), (2, -1), (2, 61), (3, 121)]
    offers = [
        (offer_id, cid, day(offset), None, True)
        for offer_id, (cid, offset) in enumerate(hires)
    ]
    curve = outcomes.cohort_hire_curve(
        spark, dataset(candidates=people(1, 2, 3), offers=offers)
    )
    expected = [
        (30, 1, 33.33),
        (45, 1, 33.33),
        (60, 1, 33.33),
        (90, 2, 66.67),
        (120, 2, 66.67),
    ]
    assert_rows_equal(
        curve,
        [(WINTER, days, 3, hired, hired_pct) for days, hired, hired_pct in expected],
    )


def test_kpi_cube_distinguishes_null_group_from_rollup(spark, dataset):
    offers = [
        (1, 1, day(10), None, True),
        (2, 1, day(20), None, True),
        (3, 3, day(60), None, True),
        (4, 2, day(5)),
    ]
    data_dir = dataset(
        candidates=people(1, 2, 4) + people(3, department=None), offers=offers
    )
    cube = outcomes.executive_kpi_cube(spark, data_dir)
    expected = [("all", None, 4, 3, 2, 20.0), ("department", "Sales", 3, 2, 1, 15.0)]
    expected += [("department", None, 1, 1, 1, 60.0)]
    assert_rows_equal(
        cube.where("role_level IS NULL AND quarter IS NULL").drop(
            "role_level", "quarter"
        ),
        expected,
    )
    assert cube.count() == 12


def test_quarterly_change_compares_only_consecutive_quarters(spark, dataset):
    offers = [
        (1, 1, day(50), None, True),
        (2, 1, day(60)),
        (3, 1, day(100), None, True),
        (4, 1, day(300), None, False),
    ]
    q4 = date(2024, 10, 1)
    rate = "acceptance_pct"
    tth = "median_tth_days"
    expected = [
        (rate, WINTER, 50.0, None, None),
        (rate, SPRING, 100.0, 50.0, 100.0),
        (rate, q4, 0.0, None, None),
    ]
    expected += [
        (tth, WINTER, 50.0, None, None),
        (tth, SPRING, 100.0, 50.0, 100.0),
        (tth, q4, None, None, None),
    ]
    changes = outcomes.quarterly_change(
        spark, dataset(candidates=people(1), offers=offers)
    )
    assert_rows_equal(changes, [("Sales", *row) for row in expected])


def test_rolling_acceptance_rate_uses_90_day_window(spark, dataset):
    decisions = [(0, True), (0, None), (89, False), (90, True)]
    offers = [
        (offer_id, None, day(offset), None, accepted)
        for offer_id, (offset, accepted) in enumerate(decisions)
    ]
    expected = [
        (None, day(0), 2, 1, 50.0),
        (None, day(89), 3, 1, 33.3),
        (None, day(90), 2, 1, 50.0),
    ]
    assert_rows_equal(
        outcomes.rolling_acceptance_rate(spark, dataset(offers=offers)), expected
    )


def test_channel_lift_is_two_for_double_the_hire_rate(spark, dataset):
    candidates = [
        (cid, "Kim", "Fairs" if cid < 30 else "Ads", day(0)) for cid in range(60)
    ]
    offers = [(cid, cid, day(9), None, True) for cid in range(10, 40)]
    lifts = significance.channel_hire_lift(
        spark, dataset(candidates=candidates, offers=offers)
    )
    # Each cell is 5 away from its expected count of 15, so Yates-corrected chi-square is 4 * 4.5 ** 2 / 15 = 5.4.
    expected = [("Fairs", 20, 2.0, 5.4, True), ("Ads", 10, 0.5, 5.4, True)]
    assert_rows_equal(
        lifts.select("source_channel", "hired", "lift", "chi_square", "significant"),
        expected,
    )


def test_acceptance_drop_flags_only_significant_decreases(spark, dataset):
    quarters = [(0, 20), (100, 10), (200, 20)]
    offers = [
        (offset + i, 1, day(offset), None, i < n_accepted)
        for offset, n_accepted in quarters
        for i in range(30)
    ]
    drops = significance.acceptance_drop_test(
        spark, dataset(candidates=people(1), offers=offers)
    )
    expected = [
        (SPRING, 30, 10, 30, 20, 5.4, 0.020137, True),
        (date(2024, 7, 1), 30, 20, 30, 10, 5.4, 0.020137, False),
    ]
    assert_rows_equal(drops, [("Mid", *row) for row in expected])


def test_monthly_trend_fits_linear_regression_to_three_months(spark, dataset):
    fit = forecasts.monthly_trend_fit(
        spark, dataset(**make_monthly_history([1, 3, 2]))
    ).drop("month")
    expected = [
        ("applications", month_index, 1, 1.0, 0.0, 1.0, 0.0, 1.0, 1.0)
        for month_index in range(3)
    ]
    points = [(0, 1, 1.5, -0.5), (1, 3, 2.0, 1.0), (2, 2, 2.5, -0.5)]
    assert_rows_equal(
        fit, expected + [("hires", *point, 2.0, 0.5, 1.5, 0.25) for point in points]
    )


def test_segment_forecast_clamps_declining_trend_at_zero(spark, dataset):
    forecast = forecasts.segment_forecasts(
        spark, dataset(**make_monthly_history([3, 1, 2]))
    )
    # The fitted line is 2.5 - 0.5 * month, and the residuals are 0.5, -1 and 0.5.
    points = zip(
        range(4, 10), [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], [1.0, 1.5, 1.5, 1.5, 1.5, 1.5]
    )
    expected = [
        (date(2024, month, 1), hires, cumulative, math.sqrt(0.75))
        for month, hires, cumulative in points
    ]
    assert_rows_equal(forecast, [("Unknown", "Sales", "Mid", *row) for row in expected])


def test_lead_correlation_detects_one_week_lag_between_applications_and_hires(
    spark, dataset
):
    weeks = [0, 1, 1, 1, 2, 2, 3]
    candidates = [
        row
        for cid, week in enumerate(weeks)
        for row in people(cid, applied=day(7 * week))
    ]
    offers = [
        (cid, cid, day(7 * week + 7), None, True) for cid, week in enumerate(weeks)
    ]
    correlations = forecasts.application_lead_correlation(
        spark, dataset(candidates=candidates, offers=offers)
    )
    # Weekly counts are 1, 3, 2, 1 for applications and 0, 1, 3, 2 for hires.
    expected = [
        (0, 4, 0.5 / math.sqrt(2.75 * 5)),
        (1, 3, 1.0),
        (2, 2, -1.0),
        (3, 1, None),
    ]
    assert_rows_equal(
        correlations,
        [
            ("Sales", *row)
            for row in expected + [(lag, 0, None) for lag in range(4, 13)]
        ],
    )
