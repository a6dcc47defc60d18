"""Offer and hire analysis queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelwright.analysis import acceptance, hires
from funnelwright.analysis.cleaning import applicants, clean_for_analyses, clean_offers
from funnelwright.analysis.offers import conversion_durations
from funnelwright.sources.tables import Tables


def hire_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted offer with its days to hire."""
    raw = Tables.from_parquet(spark, data_dir)
    return conversion_durations(
        applicants(raw.candidates), clean_offers(raw.offers)
    ).select(
        "offer_id",
        "candidate_id",
        "source_channel",
        "department",
        "days_to_hire",
        "date_inversion_flag",
    )


def time_to_hire_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's mean time to hire and its quarterly change by stage."""
    clean = clean_for_analyses(Tables.from_parquet(spark, data_dir), "department")
    return hires.time_to_hire_breakdown(
        clean.candidates, clean.stage_events, clean.offers, clean.funnel_stages
    )


def cohort_hire_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly applicant cohort hired within 30, 45, 60, 90 and 120 days."""
    raw = Tables.from_parquet(spark, data_dir)
    return hires.cohort_hire_curve(raw.candidates, raw.offers)


def executive_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over department, level and application quarter."""
    raw = Tables.from_parquet(spark, data_dir)
    return hires.kpi_cube(applicants(raw.candidates), raw.offers)


def quarterly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter change in acceptance rate and time to hire per department."""
    raw = Tables.from_parquet(spark, data_dir)
    return acceptance.quarterly_change(applicants(raw.candidates), raw.offers)


def rolling_acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 90-day acceptance rate per salary band, to date a drop more precisely than monthly rates."""
    return acceptance.rolling_acceptance_rate(
        Tables.from_parquet(spark, data_dir).offers
    )


def acceptance_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each quarter's change in acceptance into rate and mix effects."""
    raw = Tables.from_parquet(spark, data_dir)
    return acceptance.acceptance_change_breakdown(
        applicants(raw.candidates), raw.offers
    )


def decline_survey_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidates to survey about a declined offer, with their hiring timeline."""
    raw = Tables.from_parquet(spark, data_dir)
    return acceptance.decline_survey_list(raw.candidates, raw.offers, raw.stage_events)
