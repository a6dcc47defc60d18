"""Streaming ingestion of candidate files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelwright.analysis.cleaning import standardize_channel
from funnelwright.sources.batch_output import AppendOnlyTable
from funnelwright.sources.feeds import (
    BAD_VALUE,
    OK,
    number_lines,
    parse_lines,
    scan_lines,
    typed_fields,
)
from funnelwright.sources.schemas import FEED_SCHEMAS
from funnelwright.streaming.job import ForeachBatchJob
from funnelwright.workspace import cached

_FEED = "candidates"


class CandidateIngestionJob(ForeachBatchJob):
    """Parse and standardize candidate files as they arrive. Malformed lines are quarantined.

    Use `watch` to read files from a folder, or `start` to process an existing stream of numbered lines.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._candidates = AppendOnlyTable(
            spark,
            f"{output}/candidates",
            f"file_name string, {FEED_SCHEMAS[_FEED].toDDL()}",
        )
        quarantine_schema = (
            "file_name string, line_no int, line_text string, reason string"
        )
        self._quarantine = AppendOnlyTable(
            spark, f"{output}/quarantine", quarantine_schema
        )

    def result(self) -> DataFrame:
        return self._candidates.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._quarantine.read()

    def watch(self, folder: str, **trigger: Any) -> StreamingQuery:
        """Start a streaming query on the CSV files that arrive in `folder`."""
        return self.start(scan_lines(self.spark.readStream, folder, _FEED), **trigger)

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return lines.where(F.col("feed") == _FEED)

    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        schema = FEED_SCHEMAS[_FEED]
        status = F.col("status")
        lines_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        parsed_df = (
            parse_lines(lines_df, {_FEED: schema})
            .select("file_name", "line_no", "line_text", status, *typed_fields(schema))
            .withColumn(
                "reason",
                F.when(
                    (status == OK) & F.col("candidate_id").isNull(), BAD_VALUE
                ).otherwise(status),
            )
        )
        valid_df = parsed_df.where(F.col("reason") == OK)
        invalid_df = parsed_df.where(F.col("reason") != OK)
        with cached(parsed_df):
            self._commit_all(
                batch_number,
                {
                    self._candidates: standardize_channel(valid_df),
                    self._quarantine: invalid_df,
                },
            )
