"""Predict the probability that a candidate withdraws at their next decision."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.events import build_timelines
from funnelwright.analysis.vocabulary import FAIL, PASS, WITHDRAWN
from funnelwright.functions.numbers import clip_lower
from funnelwright.models.learning import fit_classifier
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.sequences import lag_scan
from funnelwright.workspace import materialize

TRAINED_BEFORE = date(2024, 4, 1)

# Waits are capped at this value, because longer ones are more often caused by a mistyped month than by a real delay.
_LONG_WAIT_DAYS = 30

_FEATURES = (
    "wait_days",
    "is_long_wait",
    "stage_name",
    "previous_outcome",
    "role_level",
    "department",
)


def predict_withdrawal(
    events: DataFrame, applicants: DataFrame, cutoff: date = TRAINED_BEFORE
) -> DataFrame:
    """Train on decisions before `cutoff`, and predict `withdraw_probability` for the decisions from then on.

    To avoid leakage, the features use only information available before each decision.
    """
    steps = (
        build_timelines(events, "stage_name", "outcome")
        .scan(
            previous_date=lag_scan("event_date"), previous_outcome=lag_scan("outcome")
        )
        .lookup(
            applicants.select(
                "candidate_id", "application_date", "role_level", "department"
            )
        )
        .rows()
    )
    wait = clip_lower(
        F.datediff(
            "event_date", F.coalesce("previous_date", "application_date", "event_date")
        ),
        0,
    )
    decisions = steps.where(F.col("outcome").isin(PASS, FAIL, WITHDRAWN)).select(
        "*",
        *alias_columns(
            wait_days=F.least(wait, F.lit(_LONG_WAIT_DAYS)),
            is_long_wait=wait > _LONG_WAIT_DAYS,
        ),
    )
    label = (F.col("outcome") == WITHDRAWN).alias("withdrew")
    dataset = materialize(
        decisions.select("event_id", "candidate_id", "event_date", label, *_FEATURES),
        "decisions",
    )
    is_train = F.col("event_date") < cutoff
    model = fit_classifier(dataset.where(is_train), "withdrew", _FEATURES)
    scored_df = model.score(dataset.where(~is_train), "withdraw_probability")
    return scored_df.select(
        "event_id", "candidate_id", "withdrew", "withdraw_probability"
    )
