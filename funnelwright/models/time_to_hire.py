"""Predict, at first contact, how many days a candidate would take to reach an accepted offer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import clean_offers
from funnelwright.analysis.hires import with_days_to_first_hire
from funnelwright.functions.numbers import clip_lower
from funnelwright.models.learning import fit_regressor
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import lookup
from funnelwright.workspace import materialize

TRAINED_BEFORE = date(2024, 1, 1)

# Smoothing prior: shrink each recruiter's pace towards the global mean by adding this many average steps.
_PRIOR_STEPS = 5
# Cap on the weight of a single candidate, in steps, regardless of the length of their event history.
_MAX_STEPS = 6

_FEATURES = ("recruiter_pace", "department", "role_level")


def hire_cases(
    applicants: DataFrame,
    offers: DataFrame,
    events: DataFrame,
    cutoff: date = TRAINED_BEFORE,
) -> DataFrame:
    """Build and materialize the modelling dataset, with one row per candidate who has an application date.

    Each row holds the candidate's attributes, first recruiter, `actual_days`, and event statistics before `cutoff`.
    """
    dated_applicants = applicants.where(F.col("application_date").isNotNull())
    candidates = with_days_to_first_hire(
        dated_applicants.select(
            "candidate_id", "application_date", "department", "role_level"
        ),
        clean_offers(offers).where(~F.col("date_inversion_flag")),
    )
    pre_cutoff_date = F.when(F.col("event_date") < cutoff, F.col("event_date"))
    event_stats = (
        events.where(F.col("event_date").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.min_by("recruiter_id", F.struct("event_date", "event_id")).alias(
                "recruiter_id"
            ),
            F.datediff(F.max(pre_cutoff_date), F.min(pre_cutoff_date)).alias(
                "known_span"
            ),
            (F.size(F.collect_set(pre_cutoff_date)) - 1).alias("known_steps"),
        )
    )
    dataset = candidates.withColumnRenamed("days_to_hire", "actual_days").join(
        event_stats, "candidate_id", "left"
    )
    return materialize(dataset, "hire-cases")


def predict_days_to_hire(
    dataset: DataFrame, cutoff: date = TRAINED_BEFORE
) -> DataFrame:
    """Train on hires before `cutoff`, and return `predicted_days` for candidates who applied on or after it.

    Delays are multiplicative, so the model is linear in log days and predicts a median rather than a mean.
    """
    paces = materialize(
        _recruiter_pace(dataset.where(F.col("application_date") < cutoff)),
        "recruiter-pace",
    )
    with_pace = lookup(dataset, paces, "recruiter_id")
    # Avoid leakage: a past hire whose events all fall on or after the cutoff had no recruiter yet at training time.
    masked = with_pace.withColumn(
        "recruiter_pace",
        F.when(F.col("known_span").isNotNull(), F.col("recruiter_pace")),
    )
    train_df = masked.where(_hired_before(cutoff)).select(
        *_FEATURES, F.log1p("actual_days").alias("log_days")
    )
    model = fit_regressor(
        materialize(train_df, "training-cases"), "log_days", _FEATURES
    )
    scored_df = model.score(
        with_pace.where(F.col("application_date") >= cutoff), "log_days"
    )
    return scored_df.select(
        "candidate_id",
        "actual_days",
        clip_lower(F.expm1("log_days"), 0).alias("predicted_days"),
    )


def evaluate_predictions(
    predictions: DataFrame, dataset: DataFrame, cutoff: date = TRAINED_BEFORE
) -> DataFrame:
    """Return one row with the mean absolute error on holdout hires, for the model and a training-median baseline."""
    train_median = (
        dataset.where(_hired_before(cutoff)).select(F.median("actual_days")).scalar()
    )
    actual = F.col("actual_days")
    return predictions.withColumn("past_median", train_median).agg(
        F.count(actual).alias("hires"),
        F.avg(F.abs(actual - F.col("predicted_days"))).alias("model_error_days"),
        F.avg(F.abs(actual - F.col("past_median"))).alias("median_error_days"),
    )


def _hired_before(cutoff: date) -> Column:
    return F.date_add("application_date", "actual_days") < cutoff


def _recruiter_pace(history_df: DataFrame) -> DataFrame:
    """Compute each first recruiter's smoothed mean log wait per step, relative to the global mean.

    Rejected candidates are included: they are as informative about pace as hires, and ten times as numerous.
    """
    weight = F.least("known_steps", F.lit(_MAX_STEPS))
    totals = (
        history_df.where(F.col("known_steps") > 0)
        .groupBy("recruiter_id")
        .agg(
            *alias_columns(
                steps=F.sum(weight),
                log_waits=F.sum(
                    weight * F.log(F.try_divide("known_span", "known_steps"))
                ),
            )
        )
    )
    global_mean = totals.select(F.sum("log_waits") / F.sum("steps")).scalar()
    pace = (F.col("log_waits") - F.col("steps") * global_mean) / (
        F.col("steps") + _PRIOR_STEPS
    )
    return totals.select("recruiter_id", pace.alias("recruiter_pace"))
