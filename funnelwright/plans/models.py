"""Model training and scoring. Each predictive job writes `predictions` and holdout metrics (`quality`)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from funnelwright.analysis.cleaning import applicants
from funnelwright.analysis.vocabulary import SEED
from funnelwright.models import offer_acceptance, time_to_hire, withdrawal_risk
from funnelwright.models.learning import evaluate_classifier
from funnelwright.models.recruiter_segments import (
    recruiter_profiles,
    segment_recruiters,
)
from funnelwright.sources.csv_files import write_csv
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.tables import Tables
from funnelwright.workspace import resolve_output_folder


def offer_acceptance_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = offer_acceptance.TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the acceptance probability of each recent offer, training on decisions before `cutoff`."""
    raw = Tables.from_parquet(spark, data_dir)
    output = resolve_output_folder(spark, output, "offer-acceptance")
    scored_df = offer_acceptance.predict_acceptance(
        raw.offers, applicants(raw.candidates), cutoff
    )
    predictions = write_parquet(scored_df, f"{output}/predictions")
    write_csv(
        evaluate_classifier(predictions, "accepted", "accept_probability"),
        f"{output}/quality",
    )
    return predictions


def withdrawal_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = withdrawal_risk.TRAINED_BEFORE,
) -> DataFrame:
    """Predict the candidate's withdrawal probability at each recent decision, training on those before `cutoff`."""
    raw = Tables.from_parquet(spark, data_dir)
    output = resolve_output_folder(spark, output, "withdrawal-risk")
    scored_df = withdrawal_risk.predict_withdrawal(
        raw.stage_events, applicants(raw.candidates), cutoff
    )
    predictions = write_parquet(scored_df, f"{output}/predictions")
    write_csv(
        evaluate_classifier(predictions, "withdrew", "withdraw_probability"),
        f"{output}/quality",
    )
    return predictions


def time_to_hire_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = time_to_hire.TRAINED_BEFORE,
) -> DataFrame:
    """Predict each recent applicant's days to an accepted offer, as of first contact."""
    raw = Tables.from_parquet(spark, data_dir)
    output = resolve_output_folder(spark, output, "time-to-hire")
    dataset = time_to_hire.hire_cases(
        applicants(raw.candidates), raw.offers, raw.stage_events, cutoff
    )
    predictions = write_parquet(
        time_to_hire.predict_days_to_hire(dataset, cutoff), f"{output}/predictions"
    )
    write_csv(
        time_to_hire.evaluate_predictions(predictions, dataset, cutoff),
        f"{output}/quality",
    )
    return predictions


def recruiter_segments(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Cluster recruiters into four segments by speed, strictness and data entry quality."""
    raw = Tables.from_parquet(spark, data_dir)
    return segment_recruiters(
        recruiter_profiles(raw.stage_events, raw.recruiters), seed=seed
    )
