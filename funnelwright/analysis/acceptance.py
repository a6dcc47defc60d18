"""Offer acceptance over time. A pending offer counts as extended and not accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import application_dates
from funnelwright.analysis.offers import applicant_offers, days_to_offer, count_offers
from funnelwright.functions.numbers import percent, snap_to_zero, total
from funnelwright.functions.periods import explode_current_and_next_period, period_start
from funnelwright.operators.quantiles import MEDIAN, describe
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import (
    deduplicate_hot_keys_with_counts,
    hot_keys,
    lookup,
)
from funnelwright.operators.trends import with_period_change


def acceptance_trend(offers: DataFrame, grain: str = "month") -> DataFrame:
    """Compute the acceptance rate per offer period. Offers with a null date are grouped under a null period."""
    counts = offers.groupBy(period_start("offer_date", grain).alias(grain)).agg(
        *alias_columns(offers_extended=F.count("*"), accepted=F.count_if("accepted"))
    )
    return counts.withColumn(
        "acceptance_rate_pct", percent("accepted", "offers_extended")
    )


def acceptance_by_segment(
    applicants: DataFrame,
    offers: DataFrame,
    segment: str = "role_level",
    grain: str = "quarter",
) -> DataFrame:
    """Compute the acceptance rate per candidate segment and offer period."""
    counts = (
        applicant_offers(applicants, offers)
        .groupBy(segment, period_start("offer_date", grain).alias(grain))
        .agg(*alias_columns(offers=F.sum("offers"), accepted=F.sum("accepted")))
    )
    return counts.withColumn("acceptance_pct", percent("accepted", "offers"))


def rolling_acceptance_rate(offers: DataFrame, days: int = 90) -> DataFrame:
    """Compute the acceptance rate over the trailing `days` calendar days for each salary band and offer date."""
    daily_counts = (
        offers.where(F.col("offer_date").isNotNull())
        .groupBy("salary_band", "offer_date")
        .agg(*alias_columns(offers=F.count("*"), accepted=F.count_if("accepted")))
    )
    window = (
        Window.partitionBy("salary_band")
        .orderBy(F.unix_date("offer_date"))
        .rangeBetween(1 - days, 0)
    )
    offers_col = f"offers_{days}d"
    accepted_col = f"accepted_{days}d"
    rolling_sums = [
        F.sum("offers").over(window).alias(offers_col),
        F.sum("accepted").over(window).alias(accepted_col),
    ]
    return daily_counts.select("salary_band", "offer_date", *rolling_sums).withColumn(
        "acceptance_pct", percent(accepted_col, offers_col)
    )


def quarterly_change(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each department's acceptance rate and median time to hire, with quarter-over-quarter changes."""
    dated_offers = applicant_offers(
        applicants, offers.where(F.col("offer_date").isNotNull())
    )
    group_cols = ["department", "quarter"]
    quarterly_stats = describe(
        dated_offers.withColumn("quarter", period_start("offer_date", "quarter")),
        group_cols,
        "days",
        weight="accepted",
        sums=["offers", "accepted"],
        median_tth_days=MEDIAN,
    )
    series = (
        quarterly_stats.withColumn(
            "acceptance_pct", 100 * F.col("accepted") / F.col("offers")
        )
        .unpivot(group_cols, ["acceptance_pct", "median_tth_days"], "metric", "value")
        .select("department", "metric", "quarter", "value")
    )
    return with_period_change(series, "quarter", "value", ["department", "metric"])


def acceptance_change_breakdown(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Decompose each quarter's change in acceptance into rate and mix effects by role level and salary band.

    Uses the Kitagawa (1955) decomposition, whose components sum exactly to the change in percentage points.
    """
    segment_cols = ["role_level", "salary_band"]
    dated_offers = applicant_offers(
        applicants, offers.where(F.col("offer_date").isNotNull()), "salary_band"
    )
    # An offer counts as "now" in its own quarter and as "before" in the next one.
    period_filters = {"now": F.col("is_own"), "before": ~F.col("is_own")}
    count_exprs = {
        f"{measure}_{period}": total(F.when(condition, F.col(measure)))
        for measure in ("offers", "accepted")
        for period, condition in period_filters.items()
    }
    exploded = dated_offers.select(
        "*",
        explode_current_and_next_period("offer_date", "quarter").alias(
            "is_own", "quarter"
        ),
    )
    segment_counts = exploded.groupBy("quarter", *segment_cols).agg(
        *alias_columns(**count_exprs)
    )

    ratio_exprs = {}
    for period in period_filters:
        total_offers = F.sum(f"offers_{period}").over(Window.partitionBy("quarter"))
        ratio_exprs[f"weight_{period}"] = F.try_divide(f"offers_{period}", total_offers)
        ratio_exprs[f"rate_{period}"] = F.try_divide(
            f"accepted_{period}", f"offers_{period}"
        )
    weight = F.col("weight_now")
    prev_weight = F.col("weight_before")
    rate = F.coalesce("rate_now", "rate_before")
    prev_rate = F.coalesce("rate_before", "rate_now")
    return (
        segment_counts.withColumns(ratio_exprs)
        .where(weight.isNotNull() & prev_weight.isNotNull())
        .select(
            "quarter",
            *segment_cols,
            snap_to_zero(100 * (rate - prev_rate) * (weight + prev_weight) / 2).alias(
                "rate_effect"
            ),
            snap_to_zero(100 * (weight - prev_weight) * (rate + prev_rate) / 2).alias(
                "mix_effect"
            ),
        )
    )


def decline_survey_list(
    candidates: DataFrame, offers: DataFrame, events: DataFrame
) -> DataFrame:
    """Return candidates who declined every offer, with candidate experience metrics up to their latest offer."""
    last_offer = F.max(F.struct("offer_date", "offer_id", "salary_band"))
    decliners = (
        count_offers(offers, last_offer=last_offer)
        .where(F.col("declined") == F.col("offers"))
        .select("candidate_id", "last_offer.*")
    )
    event_log = events.select(
        "candidate_id", "event_date", "event_id", "recruiter_id"
    ).dropna(subset=["candidate_id"])
    skewed_keys = hot_keys(event_log, "candidate_id")
    decliner_events = lookup(
        deduplicate_hot_keys_with_counts(event_log, "candidate_id", skewed_keys),
        decliners,
        "candidate_id",
        "inner",
        skewed_keys,
    )
    pre_offer_events = decliner_events.where(F.col("event_date") <= F.col("offer_date"))
    return (
        decliners.join(application_dates(candidates), "candidate_id")
        .join(_candidate_experience(pre_offer_events), "candidate_id", "left")
        .withColumn("days_to_offer", days_to_offer())
        .select(
            "candidate_id",
            "offer_id",
            "salary_band",
            "days_to_offer",
            "recruiter_id",
            "longest_wait_days",
        )
    )


def _candidate_experience(events: DataFrame) -> DataFrame:
    """Return each candidate's last recruiter and longest wait. Pre-aggregating by day bounds the window partition size."""

    def get_last_recruiter(order_col: str) -> Column:
        return F.max_by(
            "recruiter_id", F.when(F.col("recruiter_id").isNotNull(), F.col(order_col))
        )

    daily_events = events.groupBy("candidate_id", "event_date").agg(
        *alias_columns(
            recruiter_id=get_last_recruiter("event_id"),
            several_events=F.min("event_id") < F.max("event_id"),
        )
    )
    prev_date = F.lag("event_date").over(
        Window.partitionBy("candidate_id").orderBy("event_date")
    )
    wait_days = F.coalesce(
        F.datediff("event_date", prev_date), F.when(F.col("several_events"), 0)
    )
    return (
        daily_events.withColumn("wait", wait_days)
        .groupBy("candidate_id")
        .agg(
            *alias_columns(
                recruiter_id=get_last_recruiter("event_date"),
                longest_wait_days=F.max("wait"),
            )
        )
    )
