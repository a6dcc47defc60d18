"""Hypothesis tests and confidence intervals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis import hires, significance
from funnelwright.analysis.cleaning import applicants, clean_for_analyses
from funnelwright.analysis.events import count_rejections_with_reason
from funnelwright.analysis.recruiters import recruiter_scorecard, rejections_by_name
from funnelwright.analysis.vocabulary import SEED
from funnelwright.operators.reshape import alias_columns, row_counts
from funnelwright.session import run_concurrently
from funnelwright.sources.csv_files import write_csv
from funnelwright.sources.tables import Tables
from funnelwright.workspace import materialize, resolve_output_folder


def write_test_report(
    spark: SparkSession,
    clean: Tables,
    output: str,
    table_row_counts: Mapping[str, int] | None = None,
    rejection_counts: DataFrame | None = None,
) -> DataFrame:
    """Run the three company-wide tests on the clean tables, and write the results and supporting data as CSV folders.

    Returns the `tests` summary. Also writes `row_counts`, `channel_groups`, `rejection_table`, `rejection_test`,
    `recruiter_summary` and `speed_correlation`. The rejection table is sparse, listing only observed (recruiter,
    reason) pairs: with free-text reasons, the zero cells could outnumber the events.

    To avoid rescanning the tables, callers can pass counts already computed from them: `table_row_counts`, keyed by
    table name, and `rejection_counts`, the result of `rejections_by_name`.
    """
    events = clean.stage_events
    recruiters = clean.recruiters
    offers = clean.offers

    def export(name: str, df: DataFrame) -> DataFrame:
        return write_csv(df, f"{output}/{name}")

    def materialize_and_export(name: str, df: DataFrame) -> DataFrame:
        """Export data that scales with the recruiter count, and return a splittable Parquet copy for downstream use."""
        materialized_df = materialize(df, name)
        export(name, materialized_df)
        return materialized_df

    def count_input_rows() -> DataFrame:
        table_names = ("candidates", "stage_events", "offers", "recruiters")
        if table_row_counts is None:
            return row_counts({name: clean[name] for name in table_names}, "table_name")
        counts = [
            alias_columns(
                table_name=F.lit(name),
                row_count=F.lit(table_row_counts[name]).cast("long"),
            )
            for name in table_names
        ]
        return spark.tvf.inline(F.array(*map(F.struct, counts)))

    def run_ttest() -> DataFrame:
        export("row_counts", count_input_rows())
        return export(
            "channel_groups", significance.channel_ttest(clean.candidates, offers)
        )

    def run_chi_square() -> DataFrame:
        counts = (
            rejections_by_name(events, recruiters)
            if rejection_counts is None
            else rejection_counts
        )
        contingency_df = counts.dropna(subset=["recruiter_name"])
        return export(
            "rejection_test",
            significance.rejection_chi_square(
                materialize_and_export("rejection_table", contingency_df)
            ),
        )

    def run_pearson() -> DataFrame:
        scorecard = materialize_and_export(
            "recruiter_summary", recruiter_scorecard(events, recruiters, offers)
        )
        return export(
            "speed_correlation", significance.speed_acceptance_test(scorecard)
        )

    results = run_concurrently(
        spark,
        {"ttest": run_ttest, "chi_square": run_chi_square, "pearson": run_pearson},
    )
    return export("tests", significance.summarise_tests(**results))


def hypothesis_test_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full statistics job: channel vs. time to hire, recruiter vs. rejection reason, speed vs. acceptance."""
    clean = clean_for_analyses(Tables.from_parquet(spark, data_dir))
    return write_test_report(
        spark, clean, resolve_output_folder(spark, output, "tests")
    )


def channel_ttest_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on time to hire for the largest channel vs. all others, within each seniority level."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.channel_ttest(
        applicants(raw.candidates), raw.offers, "role_level"
    ).drop("dof")


def channel_hire_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each channel's hire rate to that of all other channels, to guide budget allocation."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.channel_hire_lift(applicants(raw.candidates), raw.offers)


def department_vs_rest_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on time to hire for each department vs. the rest, to separate local from company-wide issues."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.department_vs_rest_ttest(applicants(raw.candidates), raw.offers)


def bootstrap_time_to_hire(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute each department's mean time to hire with a 95% bootstrap confidence interval."""
    raw = Tables.from_parquet(spark, data_dir)
    return hires.time_to_hire_interval(
        applicants(raw.candidates), raw.offers, seed=seed
    )


def rejection_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full recruiter-by-reason contingency table of observed and expected rejections."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.rejection_contingency(
        count_rejections_with_reason(raw.stage_events, raw.recruiters)
    )


def rejection_chi_square_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between recruiter and rejection reason for each stage."""
    raw = Tables.from_parquet(spark, data_dir)
    rejection_counts = count_rejections_with_reason(
        raw.stage_events, raw.recruiters, "stage_name"
    )
    return significance.rejection_chi_square(rejection_counts, "stage_name")


def speed_acceptance_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between recruiter speed and offer acceptance in each region."""
    raw = Tables.from_parquet(spark, data_dir)
    scorecard = recruiter_scorecard(
        raw.stage_events, raw.recruiters, raw.offers, "region"
    )
    return significance.speed_acceptance_test(scorecard, "region").drop("dof")


def slow_recruiter_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify recruiters who are significantly slower than their peers, correcting for multiple comparisons."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.slow_recruiter_tests(raw.stage_events, raw.recruiters)


def recruiter_conversion_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify recruiters whose pass rate at a stage differs significantly from their peers'."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.recruiter_conversion_tests(raw.stage_events, raw.recruiters)


def stage_slowdown_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a significant quarter-over-quarter increase in wait time after each stage."""
    return significance.stage_slowdown_test(
        Tables.from_parquet(spark, data_dir).stage_events
    )


def acceptance_drop_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a significant quarter-over-quarter drop in acceptance rate at each seniority level."""
    raw = Tables.from_parquet(spark, data_dir)
    return significance.acceptance_drop_test(applicants(raw.candidates), raw.offers)
