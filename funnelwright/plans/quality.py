"""Data quality queries. They read the raw tables, since cleaning would mask the issues they detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis import quality
from funnelwright.analysis.cleaning import applicants
from funnelwright.operators.constraints import check_constraints
from funnelwright.operators.profiling import profile_columns
from funnelwright.operators.reshape import union_by_name
from funnelwright.sources.tables import Tables


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five raw tables, to find missing values and variants no cleaning rule covers yet."""
    tables = Tables.from_parquet(spark, data_dir).core()
    return union_by_name(
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each of the five cleaning rules changes."""
    return quality.cleaning_audit(Tables.from_parquet(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, not-null and length constraint."""
    return check_constraints(
        Tables.from_parquet(spark, data_dir).core(), quality.CONSTRAINTS
    )


def channel_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each free-text channel spelling with its canonical name and its candidates."""
    return quality.channel_spelling_map(Tables.from_parquet(spark, data_dir).candidates)


def channel_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled channel names that the normalization rule misses, and suggest a spelling for each cluster."""
    return quality.channel_spelling_clusters(
        Tables.from_parquet(spark, data_dir).candidates
    )


def duplicate_candidate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate ids that were imported more than once, with the conflicts between their rows."""
    return quality.duplicate_candidate_log(
        Tables.from_parquet(spark, data_dir).candidates
    )


def repeat_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants who were re-entered under a new id within days."""
    return quality.repeat_applicants(
        applicants(Tables.from_parquet(spark, data_dir).candidates)
    )


def missing_reason_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rejections without a reason: overall, per month and per recruiter."""
    return quality.missing_reason_rate(
        Tables.from_parquet(spark, data_dir).stage_events
    )


def event_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are inconsistent with the hiring process, for correction in the source system."""
    raw = Tables.from_parquet(spark, data_dir)
    return quality.event_log_anomalies(
        raw.stage_events, raw.candidates, raw.funnel_stages
    )


def offer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates whose offers don't reconcile with their final-stage passes."""
    raw = Tables.from_parquet(spark, data_dir)
    return quality.offer_reconciliation(raw.stage_events, raw.offers)


def entry_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event entry lag percentiles, overall and per team, to show when a period's data is complete."""
    raw = Tables.from_parquet(spark, data_dir)
    return quality.entry_delay_percentiles(raw.stage_events, raw.recruiters)
