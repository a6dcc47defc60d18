"""Statistical significance tests for the differences shown in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.acceptance import acceptance_by_segment
from funnelwright.analysis.events import recruiter_engagements, stage_gaps
from funnelwright.analysis.funnel import (
    MIN_APPLICATIONS,
    source_quality,
    stage_conversion,
)
from funnelwright.analysis.offers import applicant_hires
from funnelwright.analysis.vocabulary import LINKEDIN
from funnelwright.functions.distributions import chi_square_p_value
from funnelwright.functions.numbers import percent
from funnelwright.functions.periods import explode_current_and_next_period
from funnelwright.operators import statistics
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.operators.skew import lookup
from funnelwright.operators.trends import previous_period_value
from funnelwright.workspace import materialize


def channel_ttest(
    applicants: DataFrame, offers: DataFrame, *by: str, channel: str = LINKEDIN
) -> DataFrame:
    """Run a two-sample t-test of time to hire for `channel` against all other channels."""
    hires = applicant_hires(applicants, offers)
    results = statistics.two_sample_ttest(
        hires, "days", F.col("source_channel") == channel, by, "hires"
    )
    return statistics.classify_results(results)


def channel_hire_lift(
    applicants: DataFrame, offers: DataFrame, min_applications: int = MIN_APPLICATIONS
) -> DataFrame:
    """Return each channel's lift in hires per applicant over all other channels, with a chi-square significance test."""
    counts = alias_columns(applications="applications", hired="offers_accepted")
    channels = materialize(
        source_quality(applicants, offers, 1).select("source_channel", *counts),
        "channel-hires",
    )
    totals = channels.select(
        F.struct(
            *alias_columns(applications=F.sum("applications"), hired=F.sum("hired"))
        )
    ).scalar()
    applications = F.col("applications")
    hired = F.col("hired")
    rest_applications = F.col("overall.applications") - applications
    rest_hired = F.col("overall.hired") - hired
    eligible_channels = channels.where(applications >= min_applications).withColumn(
        "overall", totals
    )
    results = eligible_channels.select(
        *channels.columns,
        F.try_divide(
            hired / applications, F.try_divide(rest_hired, rest_applications)
        ).alias("lift"),
        statistics.two_proportion_chi_square(
            hired, applications, rest_hired, rest_applications
        ).alias("chi_square"),
    )
    return statistics.classify_results(
        results.withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.lit(1)))
    )


def department_vs_rest_ttest(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Run a t-test of each department's time to hire against all other departments."""
    results = statistics.segment_vs_rest_ttest(
        applicant_hires(applicants, offers), "days", "department", "hires"
    )
    renames = {
        "n": "hires",
        "mean": "mean_days",
        "rest_n": "rest_hires",
        "rest_mean": "rest_mean_days",
    }
    return statistics.classify_results(results).withColumnsRenamed(renames).drop("dof")


def rejection_contingency(rejections: DataFrame) -> DataFrame:
    """Return observed and expected counts per recruiter name and reason, from `events.count_rejections_with_reason`."""
    return statistics.expected_frequencies(
        rejections, "recruiter_name", "reject_reason", weight="rejections"
    )


def rejection_chi_square(rejections: DataFrame, *by: str) -> DataFrame:
    """Run a chi-square test of independence between recruiter and reason on `events.count_rejections_with_reason`."""
    results = statistics.chi_square_test(
        rejections, "recruiter_name", "reject_reason", by, "rejections"
    )
    return statistics.classify_results(results).withColumnRenamed("n", "rejections")


def speed_acceptance_test(scorecard: DataFrame, *by: str) -> DataFrame:
    """Test the Pearson correlation between median span and acceptance rate. Each scorecard row is one observation."""
    results = statistics.pearson_test(scorecard, "median_tth", "acceptance_rate", by)
    return statistics.classify_results(results).withColumnRenamed("n", "points")


def summarise_tests(
    ttest: DataFrame, chi_square: DataFrame, pearson: DataFrame
) -> DataFrame:
    """Combine the three company-wide tests into one row each. An undefined test has nulls in its numeric columns."""
    tests = {
        "ttest": (ttest, "t_statistic"),
        "chi_square": (chi_square, "chi_square"),
        "pearson": (pearson, "r"),
    }
    summary = union_by_name(
        result.select(
            *alias_columns(test=F.lit(name), statistic=statistic),
            "dof",
            "p_value",
            "significant",
        )
        for name, (result, statistic) in tests.items()
    )
    return summary.withColumn(
        "dof", F.when(F.col("statistic").isNotNull(), F.col("dof"))
    )


def slow_recruiter_tests(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Test each recruiter's engagement spans against all other recruiters', controlling the false discovery rate at 5%."""
    span_counts = (
        recruiter_engagements(events.where(F.col("event_date").isNotNull()))
        .groupBy("recruiter_id", "span")
        .count()
    )
    matched_spans = span_counts.join(recruiters.select("recruiter_id"), "recruiter_id")
    results = statistics.segment_vs_rest_ttest(
        matched_spans, "span", "recruiter_id", "count"
    ).where(F.col("n") >= 2)
    return statistics.with_q_values(results).select(
        "recruiter_id",
        *alias_columns(spans="n", mean_days="mean"),
        "t_statistic",
        *alias_columns(p_value=F.round("p_value", 6), q_value=F.round("q_value", 6)),
        (statistics.is_significant("q_value") & (F.col("t_statistic") > 0)).alias(
            "is_slow"
        ),
    )


def recruiter_conversion_tests(
    events: DataFrame, recruiters: DataFrame, min_candidates: int = 10
) -> DataFrame:
    """Test each recruiter's pass rate at a stage against that of all other recruiters at the same stage.

    Ranking by raw rate would put the recruiters with the smallest samples at both extremes. The `verdict` is `low` or
    `high` only if the difference is significant at a 5% false discovery rate, and `usual` otherwise.
    """
    rates = materialize(
        stage_conversion(events.where(F.col("stage_name").isNotNull()), recruiters),
        "pass-rates",
    )
    candidates = F.col("total_candidates")
    passed = F.col("passed")
    stage_totals = rates.groupBy("stage_name").agg(
        *alias_columns(all_seen=F.sum(candidates), all_passed=F.sum(passed))
    )
    peer_candidates = F.col("all_seen") - candidates
    peer_passed = F.col("all_passed") - passed
    comparison_cols = {
        "peer_conversion_pct": percent(peer_passed, peer_candidates),
        "side": F.when(
            passed / candidates < F.try_divide(peer_passed, peer_candidates), "low"
        ).otherwise("high"),
        "chi_square": statistics.two_proportion_chi_square(
            passed, candidates, peer_passed, peer_candidates
        ),
    }
    compared = lookup(
        rates.where(candidates >= max(min_candidates, 1)), stage_totals, "stage_name"
    ).withColumns(comparison_cols)
    results = statistics.with_q_values(
        compared.withColumn(
            "p_value", chi_square_p_value(F.col("chi_square"), F.lit(1))
        )
    )
    verdict = F.when(statistics.is_significant("q_value"), F.col("side")).otherwise(
        "usual"
    )
    return results.select(
        *rates.columns,
        "peer_conversion_pct",
        *alias_columns(q_value=F.round("q_value", 6), verdict=verdict),
    )


def stage_slowdown_test(events: DataFrame, grain: str = "quarter") -> DataFrame:
    """Test the wait times after each stage against those of the previous period.

    The rank-sum test is robust to outliers, such as a few dates entered in the wrong month. Only completed waits are
    counted, so right-censoring makes the latest period look faster than it really is.
    """
    wait_counts = (
        stage_gaps(events, "stage_name")
        .groupBy("stage_name", "event_date", "days")
        .count()
    )
    exploded = wait_counts.select(
        "*", explode_current_and_next_period("event_date", grain).alias("is_own", grain)
    )
    results = statistics.rank_sum_test(
        exploded, "days", F.col("is_own"), ["stage_name", grain], "count"
    )
    return results.where(F.col("chance_larger").isNotNull()).select(
        "stage_name",
        grain,
        *alias_columns(gaps="cohort_n", median_days="cohort_median"),
        *alias_columns(previous_gaps="rest_n", previous_median_days="rest_median"),
        *alias_columns(chance_longer="chance_larger", p_value=F.round("p_value", 6)),
        (statistics.is_significant("p_value") & (F.col("z_score") > 0)).alias("slowed"),
    )


def acceptance_drop_test(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Test each role level's acceptance rate against that of the previous quarter."""
    quarterly_counts = acceptance_by_segment(
        applicants, offers.where(F.col("offer_date").isNotNull())
    ).drop("acceptance_pct")
    previous_cols = {
        "previous_offers": previous_period_value("offers", "quarter", ["role_level"]),
        "previous_accepted": previous_period_value(
            "accepted", "quarter", ["role_level"]
        ),
    }
    counts = map(F.col, ("accepted", "offers", "previous_accepted", "previous_offers"))
    rate_decreased = F.col("accepted") / F.col("offers") < F.col(
        "previous_accepted"
    ) / F.col("previous_offers")
    return (
        quarterly_counts.withColumns(previous_cols)
        .where(F.col("previous_offers").isNotNull())
        .withColumn("chi_square", statistics.two_proportion_chi_square(*counts))
        .withColumn("p_value", chi_square_p_value(F.col("chi_square"), F.lit(1)))
        .withColumns(
            {
                "dropped": rate_decreased & statistics.is_significant("p_value"),
                "p_value": F.round("p_value", 6),
            }
        )
    )
