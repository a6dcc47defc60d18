"""Funnel analysis queries: candidate paths, drop-off, wait times and recruiter performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelwright.analysis import funnel, reach, recruiters, waits
from funnelwright.analysis.cleaning import applicants
from funnelwright.analysis.vocabulary import AS_OF
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.tables import Tables
from funnelwright.workspace import resolve_output_folder


def funnel_stage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates who reach and drop out of each stage, per department."""
    raw = Tables.from_parquet(spark, data_dir)
    return funnel.stage_losses(
        applicants(raw.candidates), raw.stage_events, raw.funnel_stages
    )


def stage_completers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates who passed the final stage and are due an offer."""
    return funnel.stage_completers(Tables.from_parquet(spark, data_dir).stage_events)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize observed stage transitions, including loops, skipped stages and handovers."""
    return funnel.stage_transitions(Tables.from_parquet(spark, data_dir).stage_events)


def stage_completion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a candidate eventually passes the final stage, per recruiter and stage."""
    return funnel.stage_completion_probability(
        Tables.from_parquet(spark, data_dir).stage_events
    )


def candidate_journeys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Parquet table with one row per candidate: stage path, last recruiter and status."""
    raw = Tables.from_parquet(spark, data_dir)
    journeys = funnel.candidate_journeys(
        raw.candidates, raw.stage_events, raw.offers, raw.recruiters
    )
    return write_parquet(
        journeys,
        f"{resolve_output_folder(spark, output, 'journeys')}/candidate_journeys",
    )


def time_in_funnel_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each department's survival curve: the share of candidates still in process by days elapsed."""
    raw = Tables.from_parquet(spark, data_dir)
    return funnel.time_in_funnel_survival(
        applicants(raw.candidates), raw.stage_events, as_of
    )


def stage_time_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median wait time per quarter and stage, overall and per recruiter, to locate slowdowns."""
    return waits.stage_time_by_period(Tables.from_parquet(spark, data_dir).stage_events)


def approx_time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait time percentiles in whole days per stage, by month and overall, for dashboards."""
    return waits.wait_percentiles(Tables.from_parquet(spark, data_dir).stage_events)


def stage_sla_flags(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag wait times after the technical stage against the 3-day warning threshold and the 5-day SLA."""
    return waits.stage_sla_flags(
        Tables.from_parquet(spark, data_dir).stage_events, as_of=as_of
    )


def sla_time_saved(
    spark: SparkSession, data_dir: str, sla_days: int = waits.SLA_DAYS
) -> DataFrame:
    """Estimate each department's reduction in time to hire if the technical stage had always met its SLA."""
    raw = Tables.from_parquet(spark, data_dir)
    return waits.sla_time_saved(
        applicants(raw.candidates), raw.stage_events, raw.offers, sla_days=sla_days
    )


def stage_bottleneck_recruiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest recruiters at each stage, with the stage's baseline wait time."""
    raw = Tables.from_parquet(spark, data_dir)
    return waits.stage_bottleneck_recruiters(raw.stage_events, raw.recruiters)


def recruiter_stage_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recruiter's mean wait time, adjusted for stage and quarter effects."""
    return waits.recruiter_stage_effects(
        Tables.from_parquet(spark, data_dir).stage_events
    )


def recruiter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recruiter's speed and offer acceptance rate."""
    raw = Tables.from_parquet(spark, data_dir)
    return recruiters.recruiter_scorecard(raw.stage_events, raw.recruiters, raw.offers)


def recruiter_vs_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each recruiter's speed and caseload with their team's, to find who is slower at equal workload."""
    raw = Tables.from_parquet(spark, data_dir)
    return recruiters.recruiter_vs_team(raw.stage_events, raw.recruiters)


def recruiter_weekly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active candidates per recruiter and week, to distinguish overload from slow processing."""
    raw = Tables.from_parquet(spark, data_dir)
    return recruiters.recruiter_weekly_workload(raw.stage_events, raw.recruiters)


def approx_distinct_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct candidates per recruiting team by month, quarter and overall from stored monthly sketches."""
    raw = Tables.from_parquet(spark, data_dir)
    sketches = reach.monthly_sketches(raw.stage_events, raw.recruiters)
    output = resolve_output_folder(spark, output, "reach")
    return reach.candidates_reached(
        write_parquet(sketches, f"{output}/monthly_sketches")
    )
