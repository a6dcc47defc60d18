"""Resumable full refresh pipeline, from raw CSV exports to the forecast."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.analysis.forecasts import QUARTER_TARGET
from funnelwright.plans.cleaning import clean_csv_folders, export_csv_folders
from funnelwright.plans.forecasts import write_forecast
from funnelwright.plans.loading import database_for, load_catalog
from funnelwright.plans.reports import write_reports
from funnelwright.plans.significance import write_test_report
from funnelwright.sources.catalog import register_tables
from funnelwright.sources.csv_files import read_csv_typed
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.sources.paths import exists
from funnelwright.sources.schemas import CLEAN_SCHEMAS, LOAD_ORDER
from funnelwright.sources.tables import Tables
from funnelwright.workspace import resolve_output_folder, scratch_scope

logger = logging.getLogger(__name__)

STEPS = ("clean", "load", "reports", "tests", "forecast")

_REJECTION_MIX_SCHEMA = "recruiter_name string, reject_reason string, rejections bigint, pct_of_recruiter_rejections double"


@dataclass(frozen=True)
class _RefreshSteps:
    """One method per pipeline step. Steps share only persisted data, and each returns its output row counts."""

    spark: SparkSession
    finished: JsonMetadataStore
    raw_folder: str
    files: Mapping[str, str] | None
    null_values: Sequence[str]
    output: str
    database: str
    target: float
    compressed: bool

    def clean(self) -> dict[str, int]:
        folders = self.raw_folder, f"{self.output}/clean"
        summary = clean_csv_folders(
            self.spark, *folders, self.files, self.null_values, self.compressed
        )
        return dict(summary.where(F.col("metric").isin(*LOAD_ORDER)).collect())

    def load(self) -> dict[str, int]:
        clean = Tables.from_csv(self.spark, f"{self.output}/clean")
        load_summary = load_catalog(
            self.spark, clean, self.database, f"{self.output}/tables"
        )
        return dict(load_summary.select("table_name", "row_count").collect())

    def reports(self) -> dict[str, int]:
        return dict(write_reports(self._loaded(), f"{self.output}/reports").collect())

    def tests(self) -> dict[str, int]:
        table_row_counts = self.finished.read("load").get("outputs")
        rejection_counts = self._reported_rejections()
        tests = write_test_report(
            self.spark,
            self._loaded(),
            f"{self.output}/tests",
            table_row_counts,
            rejection_counts,
        )
        return {"tests": tests.count()}

    def forecast(self) -> dict[str, int]:
        return {
            "forecast": write_forecast(
                self._loaded(), f"{self.output}/forecast", self.target
            ).count()
        }

    def _reported_rejections(self) -> DataFrame | None:
        """Read the counts from the rejection mix report, or return None if it has been moved since it was written."""
        report_path = f"{self.output}/reports/rejection_mix"
        if not exists(self.spark, report_path):
            return None
        rejection_mix_df = read_csv_typed(
            self.spark, report_path, StructType.fromDDL(_REJECTION_MIX_SCHEMA)
        )
        return rejection_mix_df.drop("pct_of_recruiter_rejections")

    def _loaded(self) -> Tables:
        register_tables(
            self.spark, CLEAN_SCHEMAS, self.database, f"{self.output}/tables"
        )
        return Tables.from_catalog(self.spark, self.database)


def full_refresh(
    spark: SparkSession,
    raw_folder: str,
    output: str,
    database: str | None = None,
    stop_after: str | None = None,
    files: Mapping[str, str] | None = None,
    target: float = QUARTER_TARGET,
    null_values: Sequence[str] = (),
    compressed: bool = False,
) -> DataFrame:
    """Run the steps not yet checkpointed in `output`, through `stop_after`, and return all completed steps.

    A step is checkpointed only after all its output is written, and rerunning an incomplete step overwrites any partial
    output. Each new set of exports needs its own output folder. `files`, `null_values` and `compressed` are passed to
    `clean_csv_folders`.
    """
    requested_steps = STEPS[: STEPS.index(stop_after) + 1] if stop_after else STEPS
    runs = JsonMetadataStore(spark, f"{output}/progress/runs")
    checkpoints = JsonMetadataStore(spark, f"{output}/progress/steps")
    run_id = len(runs.names()) + 1
    runs.record(str(run_id), application_id=spark.sparkContext.applicationId)

    database = database or database_for(spark, output)
    steps = _RefreshSteps(
        spark,
        checkpoints,
        raw_folder,
        files,
        null_values,
        output,
        database,
        target,
        compressed,
    )
    for name in requested_steps:
        if checkpoints.has(name):
            logger.info("Run %d: step %s is finished already", run_id, name)
        else:
            logger.info("Run %d: starting step %s", run_id, name)
            with scratch_scope(spark):
                row_counts = getattr(steps, name)()
                checkpoints.record(
                    name,
                    finished_in_run=run_id,
                    row_count=sum(row_counts.values()),
                    outputs=row_counts,
                )

    step_statuses = [
        _step_status_struct(name, checkpoints.read(name))
        for name in STEPS
        if checkpoints.has(name)
    ]
    return spark.tvf.inline(F.array(*step_statuses))


def _step_status_struct(step: str, checkpoint: Mapping[str, Any]) -> Column:
    return F.struct(
        F.lit(step).alias("step_name"),
        F.lit(STEPS.index(step) + 1).alias("step_no"),
        F.lit(checkpoint["finished_in_run"]).alias("finished_in_run"),
        F.lit(checkpoint["row_count"]).cast("long").alias("row_count"),
    )


def full_refresh_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full refresh in two runs: stop after the load step, then resume with the remaining steps."""
    output = resolve_output_folder(spark, output, "refresh")
    export_csv_folders(spark, data_dir, f"{output}/raw", compressed=True)
    full_refresh(spark, f"{output}/raw", output, stop_after="load", compressed=True)
    return full_refresh(spark, f"{output}/raw", output, compressed=True)
