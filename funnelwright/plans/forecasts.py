"""Queries and jobs for hiring velocity, hiring forecasts and headcount demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelwright.analysis import forecasts, funnel
from funnelwright.analysis.cleaning import applicants
from funnelwright.analysis.forecasts import QUARTER_TARGET
from funnelwright.sources.csv_files import write_csv
from funnelwright.sources.tables import Tables, write_all
from funnelwright.workspace import materialize, resolve_output_folder


def write_forecast(
    tables: Tables, output: str, target: float = QUARTER_TARGET
) -> DataFrame:
    """Write the `forecast` and `summary` reports and return the forecast.

    The summary contains the mean, the trend and the pace required to meet `target`. Raw and cleaned tables give the
    same result.
    """
    velocity_df = materialize(
        forecasts.monthly_velocity(tables.candidates, tables.offers), "monthly-velocity"
    )
    reports = {
        "forecast": forecasts.hiring_forecast(velocity_df, target).orderBy("month"),
        "summary": forecasts.forecast_summary(velocity_df, target),
    }
    return write_all(reports, output, write_csv)["forecast"]


def hiring_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: float = QUARTER_TARGET,
) -> DataFrame:
    """Run the full forecast job: count monthly hires, fit a trend, project six months and compare with `target`."""
    return write_forecast(
        Tables.from_parquet(spark, data_dir),
        resolve_output_folder(spark, output, "forecast"),
        target,
    )


def hiring_target_check(
    spark: SparkSession, data_dir: str, target: float = QUARTER_TARGET
) -> DataFrame:
    """Return a one-row summary: the mean and trend of monthly hires, and next quarter's projection versus `target`."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.forecast_summary(
        forecasts.monthly_velocity(raw_tables.candidates, raw_tables.offers), target
    )


def monthly_hiring_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and hires for every calendar month, including months excluded from the forecast history."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.monthly_velocity(
        raw_tables.candidates, raw_tables.offers, spine="calendar"
    )


def monthly_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly applications and hires with their linear trends, goodness of fit and residuals."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.monthly_trend_fit(
        forecasts.monthly_velocity(raw_tables.candidates, raw_tables.offers)
    )


def segment_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of hires for every combination of channel, department and level."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.segment_forecasts(
        applicants(raw_tables.candidates), raw_tables.offers
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each department's forecast from every past month to measure its accuracy."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.forecast_backtest(
        applicants(raw_tables.candidates), raw_tables.offers
    )


def application_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in weeks between application volume and hires for each department."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.application_lead_correlation(
        applicants(raw_tables.candidates), raw_tables.offers
    )


def open_headcount_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's open headcount with its projected hires for the next three months."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.open_headcount_gap(
        raw_tables.job_roles, applicants(raw_tables.candidates), raw_tables.offers
    )


def role_applicant_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching candidates who applied while each role was open, and how many of them were hired."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return forecasts.role_applicant_pool(
        raw_tables.job_roles, applicants(raw_tables.candidates), raw_tables.offers
    )


def expected_hires_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected hires from candidates still in process, by department and current stage."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    return funnel.expected_hires_in_flight(
        applicants(raw_tables.candidates), raw_tables.stage_events, raw_tables.offers
    )
