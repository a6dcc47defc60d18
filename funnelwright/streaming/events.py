"""Streaming jobs for stage events. Jobs that deduplicate events track the ids they have seen in Spark's state store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from funnelwright.analysis.cleaning import application_dates, clean_stage_events
from funnelwright.analysis.events import join_recruiters, recruiter_names
from funnelwright.analysis.vocabulary import FAIL, OUTCOME_COUNTS
from funnelwright.functions.numbers import percent
from funnelwright.functions.periods import period_start
from funnelwright.operators.reshape import sum_by_key, alias_columns, create_empty_df
from funnelwright.sources.batch_output import AppendOnlyTable, SnapshotTable
from funnelwright.sources.merged_table import UpsertTable
from funnelwright.sources.parquet import read_parquet
from funnelwright.sources.paths import exists
from funnelwright.sources.schemas import RAW_SCHEMAS
from funnelwright.streaming.job import ForeachBatchJob, StreamJob
from funnelwright.streaming.state import deduplicate_stream
from funnelwright.workspace import cached


class CleanEventsJob(StreamJob):
    """Deduplicate events, label missing reject reasons, add the recruiter's name and append the result to a table.

    The table is written by Spark's file sink, so its files are never rewritten. Pass a sample of `past_events` to
    mitigate join skew from the recruiters with the most events in it, such as an intake desk.
    """

    _SCHEMA = (
        "event_id bigint, candidate_id bigint, stage_name string, event_date date, recruiter_id bigint,"
        " recruiter_name string, outcome string, reject_reason string"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        recruiters: DataFrame,
        past_events: DataFrame | None = None,
    ):
        super().__init__(spark, output)
        self._names = recruiter_names(recruiters)
        self._past_events = (
            create_empty_df(spark, RAW_SCHEMAS["stage_events"])
            if past_events is None
            else past_events
        )
        self._folder, self._schema = f"{output}/events", StructType.fromDDL(
            self._SCHEMA
        )

    def result(self) -> DataFrame:
        if not exists(self.spark, self._folder):
            return create_empty_df(self.spark, self._schema)
        return read_parquet(self.spark, self._folder, self._schema)

    def _prepare(self, events: DataFrame) -> DataFrame:
        cleaned_df = clean_stage_events(
            deduplicate_stream(events.drop("recorded_at"), "event_id")
        )
        return join_recruiters(
            cleaned_df, self._names, self._past_events, "left"
        ).select(self._schema.names)

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.outputMode("append").format("parquet").option("path", self._folder)
        )


class WeeklyStageCountsJob(ForeachBatchJob):
    """Count outcomes per week and stage. Events recorded more than `late_days` after their date go to a side output.

    Lateness is based on each event's `recorded_at` and `event_date`, not a watermark, so it is independent of batching.
    """

    _KEYS = ("week_start", "stage_name")

    def __init__(self, spark: SparkSession, output: str, late_days: int = 7):
        super().__init__(spark, output)
        self._late_days = late_days
        self._late = AppendOnlyTable(
            spark, f"{output}/late_events", RAW_SCHEMAS["stage_events"]
        )
        schema = "week_start date, stage_name string, events bigint, passed bigint, failed bigint, withdrawn bigint"
        self._counts = SnapshotTable(spark, f"{output}/weekly_counts", schema)

    def result(self) -> DataFrame:
        return self._counts.read()

    def late_events(self) -> DataFrame:
        """Return the late events that were excluded from the counts."""
        return self._late.read()

    def _prepare(self, events: DataFrame) -> DataFrame:
        is_late = (
            F.datediff(F.col("recorded_at").cast("date"), "event_date")
            > self._late_days
        )
        valid_df = events.where(F.col("event_date").isNotNull())
        return deduplicate_stream(valid_df, "event_id").withColumn("is_late", is_late)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        outcome_aggs = [
            F.count_if(F.col("outcome") == outcome).alias(name)
            for name, outcome in OUTCOME_COUNTS.items()
        ]
        with cached(batch_df):
            on_time_df = batch_df.where(~F.col("is_late")).withColumn(
                "week_start", period_start("event_date", "week")
            )
            batch_counts_df = on_time_df.groupBy(*self._KEYS).agg(
                F.count("*").alias("events"), *outcome_aggs
            )
            totals_df = sum_by_key(
                self._counts.read().unionByName(batch_counts_df), self._KEYS
            )
            self._commit_all(
                batch_number,
                {
                    self._counts: totals_df,
                    self._late: batch_df.where("is_late").hint("rebalance"),
                },
            )


class CandidateStatusJob(ForeachBatchJob):
    """Maintain each candidate's latest stage and outcome from events that may arrive out of order.

    A streaming aggregation emits the candidates updated by each batch, which are upserted into the status table.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = (
            "candidate_id bigint, stage_name string, outcome string, recruiter_id bigint,"
            " last_event_date date, events bigint, days_in_process int"
        )
        self._status = UpsertTable(
            spark, f"{output}/status", schema, "candidate_id", [F.desc("events")]
        )

    def result(self) -> DataFrame:
        return self._status.read()

    def _prepare(self, events: DataFrame) -> DataFrame:
        order_cols = "event_date", "event_id", "stage_name", "outcome", "recruiter_id"
        valid_df = events.select("candidate_id", *order_cols).dropna(
            subset=["candidate_id", "event_date"]
        )
        aggs = alias_columns(
            events=F.count("*"),
            first_date=F.min("event_date"),
            latest=F.max(F.struct(*order_cols)),
        )
        last_date = F.col("latest.event_date")
        date_cols = alias_columns(
            last_event_date=last_date,
            days_in_process=F.datediff(last_date, "first_date"),
        )
        status_df = (
            deduplicate_stream(valid_df, "event_id").groupBy("candidate_id").agg(*aggs)
        )
        return status_df.select("candidate_id", "latest.*", "events", *date_cols)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        with cached(batch_df):
            self._status.merge(batch_df)


class MissingReasonRateJob(ForeachBatchJob):
    """Monitor data quality by tracking the percentage of rejections recorded without a reason, per entry date.

    Events are not deduplicated. The counts are additive, so events may arrive out of order and arbitrarily late.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "entry_date date, failures bigint, failures_without_reason bigint"
        self._days = SnapshotTable(spark, f"{output}/daily_missing_reasons", schema)

    def result(self) -> DataFrame:
        return self._days.read().withColumn(
            "missing_pct", percent("failures_without_reason", "failures")
        )

    def _prepare(self, events: DataFrame) -> DataFrame:
        count_cols = alias_columns(
            failures=F.lit(1),
            failures_without_reason=F.col("reject_reason").isNull().cast("int"),
        )
        return events.where(F.col("outcome") == FAIL).select(
            F.to_date("recorded_at").alias("entry_date"), *count_cols
        )

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self._days.commit(
            batch_number,
            sum_by_key(self._days.read().unionByName(batch_df), ["entry_date"]),
        )


class UncontactedAlertsJob(ForeachBatchJob):
    """Alert on each candidate with no event recorded within `grace_days` of their application.

    The stream should be ordered by `recorded_at`; the latest date seen acts as a watermark. Each candidate is evaluated
    once, in the batch where the watermark passes their due date. An event recorded after the due date doesn't clear the
    alert. An event recorded on time but delivered out of order shows that the alert was a false positive, and voids it.
    """

    _DEADLINE = "candidate_id bigint, application_date date, due_date date"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        candidates: DataFrame,
        grace_days: int = 3,
    ):
        super().__init__(spark, output)
        self._deadlines = AppendOnlyTable(spark, f"{output}/deadlines", self._DEADLINE)
        self._contacted = AppendOnlyTable(
            spark, f"{output}/contacted", "candidate_id bigint, due_date date"
        )
        self._alerts = AppendOnlyTable(spark, f"{output}/alerts", self._DEADLINE)
        self._voided = AppendOnlyTable(spark, f"{output}/voided_alerts", self._DEADLINE)
        applications_df = application_dates(
            candidates.where(F.col("application_date").isNotNull())
        )
        # Sort the files by due date so that each batch can use data skipping to read only the dates it needs.
        deadlines_df = applications_df.withColumn(
            "due_date", F.date_add("application_date", grace_days)
        )
        self._deadlines.commit(0, deadlines_df.sortWithinPartitions("due_date"))

    def result(self) -> DataFrame:
        return self._alerts.read().join(
            self._voided.read(), "candidate_id", "left_anti"
        )

    def _prepare(self, events: DataFrame) -> DataFrame:
        return events.select(
            "candidate_id", F.col("recorded_at").cast("date").alias("entered")
        )

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        date_aggs = alias_columns(
            first_entry=F.min("entered"), last_entry=F.max("entered")
        )
        with cached(batch_df.groupBy("candidate_id").agg(*date_aggs)) as entry_dates_df:
            prev_watermark = (
                date.fromisoformat(self._alerts.notes(batch_number - 1)["clock"])
                if batch_number > 1
                else date.min
            )
            date_bounds = entry_dates_df.agg(
                F.min("first_entry"), F.max("last_entry")
            ).first()
            min_date, max_date = (day or prev_watermark for day in date_bounds)
            watermark = max(prev_watermark, max_date)
            due_date = F.col("due_date")
            deadlines_df = self._deadlines.read()
            on_time_df = deadlines_df.where(due_date >= min_date.isoformat()).join(
                entry_dates_df, "candidate_id"
            )
            on_time_df = on_time_df.where(F.col("first_entry") <= due_date)
            out_of_order_df = on_time_df.where(due_date < prev_watermark.isoformat())
            self._commit_all(
                batch_number,
                {self._contacted: on_time_df, self._voided: out_of_order_df},
            )
        is_newly_expired = (due_date >= prev_watermark.isoformat()) & (
            due_date < watermark.isoformat()
        )
        contacted_df = self._contacted.read().where(is_newly_expired)
        uncontacted_df = deadlines_df.where(is_newly_expired).join(
            contacted_df, "candidate_id", "left_anti"
        )
        self._alerts.commit(batch_number, uncontacted_df, clock=watermark.isoformat())
