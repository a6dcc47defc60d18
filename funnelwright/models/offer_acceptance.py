"""Predict the probability that an offer is accepted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.models.learning import fit_classifier
from funnelwright.operators.skew import lookup
from funnelwright.workspace import materialize

TRAINING_CUTOFF = date(2024, 4, 1)

# All features are known at offer time. Salary band and role level together indicate how generous the offer is.
_FEATURES = ("salary_band", "role_level", "source_channel", "department")


def predict_acceptance(
    offers: DataFrame, applicants: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on decided offers made before `cutoff`, and predict `accept_probability` for the offers from then on."""
    dataset = lookup(
        offers.where(F.col("offer_date").isNotNull()), applicants, "candidate_id"
    )
    dataset = materialize(
        dataset.select("offer_id", "offer_date", "accepted", *_FEATURES), "offer-cases"
    )
    is_train = F.col("offer_date") < cutoff
    model = fit_classifier(
        dataset.where(is_train & F.col("accepted").isNotNull()), "accepted", _FEATURES
    )
    return model.score(dataset.where(~is_train), "accept_probability").select(
        "offer_id", "accepted", "accept_probability"
    )
