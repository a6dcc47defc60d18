"""The eight funnel reports, individually and as a report pack, and the dashboard extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis import acceptance, funnel, hires, recruiters, waits
from funnelwright.analysis.cleaning import applicants, clean_for_analyses
from funnelwright.analysis.dashboard import build_dashboard_extracts
from funnelwright.operators.reshape import row_counts
from funnelwright.sources.csv_files import write_csv
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.tables import Tables, write_all
from funnelwright.workspace import resolve_output_folder


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate per recruiter and stage, to locate candidate drop-off."""
    raw = Tables.from_parquet(spark, data_dir)
    return funnel.stage_conversion(raw.stage_events, raw.recruiters)


def time_in_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile wait time after each stage, to locate bottlenecks."""
    return waits.time_in_stage(Tables.from_parquet(spark, data_dir).stage_events)


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, offers and acceptances per channel, to compare channels on hires as well as volume."""
    raw = Tables.from_parquet(spark, data_dir)
    return funnel.source_quality(applicants(raw.candidates), raw.offers)


def acceptance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly offer acceptance rate."""
    return acceptance.acceptance_trend(Tables.from_parquet(spark, data_dir).offers)


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean days from application to accepted offer per department."""
    raw = Tables.from_parquet(spark, data_dir)
    return hires.time_to_hire(applicants(raw.candidates), raw.offers)


def recruiter_cycle_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the median and mean days a candidate spends with each recruiter to CSV, slowest first."""
    raw = Tables.from_parquet(spark, data_dir)
    report = recruiters.recruiter_cycle_time(raw.stage_events, raw.recruiters)
    (written_df,) = _write_sorted_reports(
        {"recruiter_cycle_time": report},
        resolve_output_folder(spark, output, "reports"),
    ).values()
    return written_df


def acceptance_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offer acceptance per seniority level and quarter, to show whether a drop is limited to one level."""
    raw = Tables.from_parquet(spark, data_dir)
    return acceptance.acceptance_by_segment(applicants(raw.candidates), raw.offers)


def rejection_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recruiter's distribution of rejection reasons, excluding rejections without a reason."""
    raw = Tables.from_parquet(spark, data_dir)
    return recruiters.rejection_mix(raw.stage_events, raw.recruiters)


def write_reports(clean: Tables, output: str) -> DataFrame:
    """Build the eight reports from the clean tables, write them as sorted CSV folders, and return their row counts."""
    reports = {
        "stage_conversion": funnel.stage_conversion(
            clean.stage_events, clean.recruiters
        ),
        "time_in_stage": waits.time_in_stage(clean.stage_events),
        "source_quality": funnel.source_quality(clean.candidates, clean.offers),
        "acceptance_trend": acceptance.acceptance_trend(clean.offers),
        "time_to_hire": hires.time_to_hire(clean.candidates, clean.offers),
        "recruiter_cycle_time": recruiters.recruiter_cycle_time(
            clean.stage_events, clean.recruiters
        ),
        "acceptance_by_level": acceptance.acceptance_by_segment(
            clean.candidates, clean.offers
        ),
        "rejection_mix": recruiters.rejection_mix(clean.stage_events, clean.recruiters),
    }
    return row_counts(_write_sorted_reports(reports, output), "report")


def _write_sorted_reports(
    reports: dict[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    """Write each report as sorted CSV. Nulls sort as the largest value; tiebreaker keys keep reruns deterministic."""
    asc, desc = F.asc_nulls_last, F.desc_nulls_first
    sort_keys = {
        "stage_conversion": [
            asc("recruiter_name"),
            asc("stage_name"),
            asc("recruiter_id"),
        ],
        "time_in_stage": [desc("median_days"), asc("stage_name")],
        "source_quality": [desc("source_quality_index"), asc("source_channel")],
        "acceptance_trend": [asc("month")],
        "time_to_hire": [desc("median_tth_days"), asc("department")],
        "recruiter_cycle_time": [desc("median_tth_days"), asc("recruiter_name")],
        "acceptance_by_level": [asc("quarter"), asc("role_level")],
        "rejection_mix": [
            asc("recruiter_name"),
            desc("rejections"),
            asc("reject_reason"),
        ],
    }
    return write_all(
        {name: df.orderBy(sort_keys[name]) for name, df in reports.items()},
        output,
        write_csv,
    )


def funnel_report_pack(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis job, exporting all eight reports from the same snapshot of the clean tables."""
    clean = clean_for_analyses(
        Tables.from_parquet(spark, data_dir), "department", "role_level"
    )
    return write_reports(clean, resolve_output_folder(spark, output, "reports"))


def dashboard_page_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the extracts for the four dashboard pages, each filterable by recruiter, and return their row counts."""
    raw = Tables.from_parquet(spark, data_dir)
    extracts = build_dashboard_extracts(
        applicants(raw.candidates), raw.stage_events, raw.offers, raw.recruiters
    )
    sorted_extracts = {
        page: df.sortWithinPartitions("recruiter_id") for page, df in extracts.items()
    }
    return row_counts(
        write_all(
            sorted_extracts,
            resolve_output_folder(spark, output, "dashboard"),
            write_parquet,
        ),
        "page",
    )
