"""Run the streaming jobs until they catch up with the stored tables. To run a job continuously, call its `start`.

Rerunning with the same `output` processes only new data. Most jobs accept out-of-order input and stream the table files
in place. The two that depend on time order are backfilled in `recorded_at` order, split into `deliveries` batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelwright.sources.tables import Tables
from funnelwright.streaming.backfill import backfill
from funnelwright.streaming.candidates import CandidateIngestionJob
from funnelwright.streaming.events import (
    CandidateStatusJob,
    CleanEventsJob,
    MissingReasonRateJob,
    UncontactedAlertsJob,
    WeeklyStageCountsJob,
)
from funnelwright.streaming.offers import AcceptanceTrendJob, TimeToHireJob
from funnelwright.workspace import resolve_output_folder

FILES_PER_BATCH = 1_000
DELIVERIES = 2


def stream_candidate_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Cast and standardise incoming candidate files, and append them to a table."""
    job = CandidateIngestionJob(
        spark, resolve_output_folder(spark, output, "candidate-files")
    )
    return job.catch_up(
        Tables.as_streams(spark, data_dir, files_per_batch).export_lines
    )


def stream_clean_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming events, label missing reasons and add the recruiter's name."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    job = CleanEventsJob(
        spark,
        resolve_output_folder(spark, output, "clean-events"),
        raw_tables.recruiters,
        raw_tables.stage_events,
    )
    return job.catch_up(
        Tables.as_streams(spark, data_dir, files_per_batch).stage_events
    )


def stream_weekly_stage_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain weekly outcome counts per stage, excluding events recorded more than a week late."""
    job = WeeklyStageCountsJob(
        spark, resolve_output_folder(spark, output, "weekly-counts")
    )
    return job.catch_up(
        Tables.as_streams(spark, data_dir, files_per_batch).stage_events
    )


def stream_candidate_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each candidate's current stage and outcome from out-of-order events."""
    job = CandidateStatusJob(
        spark, resolve_output_folder(spark, output, "candidate-status")
    )
    return job.catch_up(
        Tables.as_streams(spark, data_dir, files_per_batch).stage_events
    )


def stream_acceptance_trend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the monthly acceptance report as offers are decided, corrected or withdrawn."""
    offers = Tables.from_parquet(spark, data_dir).offers
    job = AcceptanceTrendJob(
        spark, resolve_output_folder(spark, output, "acceptance-trend"), offers
    )
    return job.catch_up(
        Tables.as_streams(spark, data_dir, files_per_batch).offer_changes
    )


def stream_time_to_hire(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain mean time to hire per department and month from separate application and offer streams."""
    streams = Tables.as_streams(spark, data_dir, files_per_batch)
    job = TimeToHireJob(spark, resolve_output_folder(spark, output, "time-to-hire"))
    return job.catch_up(streams.candidates, streams.offers)


def stream_uncontacted_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Emit an alert for each candidate who has not been contacted within three days of applying."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    job = UncontactedAlertsJob(
        spark, resolve_output_folder(spark, output, "alerts"), raw_tables.candidates
    )
    return backfill(
        job,
        raw_tables.stage_events.select("recorded_at", "candidate_id"),
        "recorded_at",
        deliveries,
    )


def stream_missing_reason_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain the daily rate of rejections recorded without a reason, so data entry gaps surface immediately."""
    events = Tables.from_parquet(spark, data_dir).stage_events
    job = MissingReasonRateJob(
        spark, resolve_output_folder(spark, output, "missing-reasons")
    )
    return backfill(
        job,
        events.select("recorded_at", "outcome", "reject_reason"),
        "recorded_at",
        deliveries,
    )
