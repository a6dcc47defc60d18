"""Streaming reports that handle corrections with retractions.

The state store holds the current row for each id. A correction retracts that row's contribution and adds its own, and
a streaming aggregation sums both. Each batch writes the state of the affected ids and the full report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis.acceptance import acceptance_trend
from funnelwright.analysis.changes import as_initial_changes
from funnelwright.analysis.cleaning import DEDUP_ORDER_COLUMNS
from funnelwright.analysis.offers import days_to_offer
from funnelwright.functions.numbers import percent, total
from funnelwright.functions.periods import microseconds_since, period_start
from funnelwright.operators.reshape import alias_columns
from funnelwright.sources.batch_output import AppendOnlyTable, SnapshotTable
from funnelwright.streaming.job import ForeachBatchJob
from funnelwright.streaming.state import WEIGHT_COL, changelog
from funnelwright.workspace import cached


class _SnapshotReportJob(ForeachBatchJob):
    """A job in complete output mode that writes a full snapshot of a small report after every batch."""

    _OUTPUT_MODE = "complete"

    def __init__(self, spark: SparkSession, output: str, name: str, schema: str):
        super().__init__(spark, output)
        self._report = SnapshotTable(spark, f"{output}/{name}", schema)

    def result(self) -> DataFrame:
        return self._report.read()

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        with cached(batch_df):
            self._report.commit(batch_number, batch_df.hint("rebalance"))


class AcceptanceTrendJob(_SnapshotReportJob):
    """Maintain the monthly acceptance report from an initial snapshot of `offers` and a CDC stream of offer changes."""

    _CHANGE = (
        "change_id bigint, changed_at timestamp_ntz, is_deleted boolean,"
        " offer_id bigint, offer_date date, accepted boolean"
    )

    def __init__(self, spark: SparkSession, output: str, offers: DataFrame):
        report_schema = "month date, offers_extended bigint, accepted bigint, acceptance_rate_pct double"
        super().__init__(spark, output, "monthly_acceptance", report_schema)
        self._start = AppendOnlyTable(spark, f"{output}/starting_offers", self._CHANGE)
        self._start.commit(0, as_initial_changes(offers))
        self._report.commit(0, acceptance_trend(self._start.read()))

    def _prepare(self, changes: DataFrame) -> DataFrame:
        initial_df = self.spark.readStream.schema(self._start.schema).parquet(
            self._start.folder_of(0)
        )
        changed_at_micros = microseconds_since(
            F.lit("1970-01-01").cast("date"), "changed_at"
        )
        latest_first = [F.bitwise_not(changed_at_micros), F.bitwise_not("change_id")]
        state_cols = (
            "is_deleted",
            period_start("offer_date", "month").alias("month"),
            "accepted",
        )
        changelog_df = changelog(
            initial_df.union(changes.select(initial_df.columns)),
            "offer_id",
            latest_first,
            state_cols,
        )
        aggs = alias_columns(
            offers_extended=total(WEIGHT_COL),
            accepted=total(F.when(F.col("accepted"), F.col(WEIGHT_COL))),
        )
        monthly_df = (
            changelog_df.where(~F.col("is_deleted"))
            .groupBy("month")
            .agg(*aggs)
            .where(F.col("offers_extended") > 0)
        )
        return monthly_df.withColumn(
            "acceptance_rate_pct", percent("accepted", "offers_extended")
        )


class TimeToHireJob(_SnapshotReportJob):
    """Maintain the mean time to hire per department and month by joining a candidate stream with an offer stream.

    Either side may arrive first, with unbounded delay, and an earlier application may later replace a candidate's row.
    """

    def __init__(self, spark: SparkSession, output: str):
        report_schema = (
            "department string, month date, hires bigint, mean_tth_days double"
        )
        super().__init__(spark, output, "time_to_hire", report_schema)

    def _prepare(self, candidates: DataFrame, offers: DataFrame) -> DataFrame:
        application_date_col, *tiebreaker_cols = DEDUP_ORDER_COLUMNS
        earliest_first = [
            F.unix_date(application_date_col),
            *map(F.col, tiebreaker_cols),
        ]
        accepted_df = (
            offers.where("accepted").select("candidate_id", "offer_date").dropna()
        )
        hires_df = changelog(
            candidates,
            "candidate_id",
            earliest_first,
            ["department", application_date_col],
            facts=accepted_df,
        )
        totals_df = (
            hires_df.where(F.col(application_date_col).isNotNull())
            .groupBy("department", period_start("offer_date", "month").alias("month"))
            .agg(
                *alias_columns(
                    hires=total(WEIGHT_COL),
                    days=total(F.col(WEIGHT_COL) * days_to_offer()),
                )
            )
        )
        return totals_df.where(F.col("hires") > 0).withColumn(
            "mean_tth_days", F.col("days") / F.col("hires")
        )
