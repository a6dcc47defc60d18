"""Offer transformations shared by several analyses.

Offers are pre-aggregated per candidate and day before they are joined to candidates, so even a heavily skewed id
contributes at most one row per day to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import lookup


def days_to_offer() -> Column:
    """Return the days from application to offer. Time to hire ends at the offer date, not the start date."""
    return F.datediff("offer_date", "application_date")


def count_offers(
    offers: DataFrame, *by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate `offers`, `accepted` and `declined` counts and any `extra_aggs` per candidate and `by`.

    Offers that are neither accepted nor declined are pending.
    """
    counts = alias_columns(
        offers=F.count("*"),
        accepted=F.count_if("accepted"),
        declined=F.count_if(~F.col("accepted")),
    )
    return (
        offers.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id", *by)
        .agg(*counts, *alias_columns(**extra_aggs))
    )


def applicant_offers(applicants: DataFrame, offers: DataFrame, *by: str) -> DataFrame:
    """Inner-join applicants to their daily `count_offers` aggregates and add the `days` since application."""
    return applicants.join(
        count_offers(offers, "offer_date", *by), "candidate_id"
    ).withColumn("days", days_to_offer())


def applicant_hires(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Return `applicant_offers` for accepted offers only, with each row's offer count in `hires`."""
    return applicant_offers(applicants, offers.where("accepted")).withColumnRenamed(
        "offers", "hires"
    )


def conversion_durations(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Return one row per accepted offer of a known candidate, with the candidate's attributes and `days_to_hire`."""
    accepted_offers = offers.where(
        F.col("accepted") & F.col("candidate_id").isNotNull()
    )
    return lookup(accepted_offers, applicants, "candidate_id", "inner").withColumn(
        "days_to_hire", days_to_offer()
    )


def union_applications_and_hires(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Combine applications and hires into one long-format table, so both come from a single scan of the candidates.

    Each applicant has one row with the application date as `day` and 0/1 indicators in `applications`, `offered` and
    `hired`. Each day with accepted offers adds a row with their count in `hires` and the time to hire in `days`.
    """
    zero = F.lit(0).cast("long")
    hire_days = F.col("hire_days")
    hire = F.struct(
        *alias_columns(
            day="offer_date",
            applications=zero,
            offered=zero,
            hired=zero,
            hires="accepted",
        )
    )
    hires_per_candidate = (
        count_offers(offers, "offer_date")
        .groupBy("candidate_id")
        .agg(F.collect_list(F.when(F.col("accepted") > 0, hire)).alias("hire_days"))
    )
    flags = {
        "applications": F.lit(True),
        "offered": hire_days.isNotNull(),
        "hired": F.get(hire_days, 0).isNotNull(),
    }
    counts = {name: flag.cast("long") for name, flag in flags.items()}
    application = F.array(
        F.struct(*alias_columns(day="application_date", **counts, hires=zero))
    )
    return (
        applicants.join(hires_per_candidate, "candidate_id", "left")
        .select(
            *applicants.columns,
            F.inline(F.coalesce(F.concat(application, hire_days), application)),
        )
        .withColumn(
            "days", F.when(F.col("hires") > 0, F.datediff("day", "application_date"))
        )
    )
