"""Recruiter cycle time, workload and decision metrics. Reports keyed by name merge recruiters with the same name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.analysis.events import (
    recruiter_engagements,
    count_rejections_with_reason,
    join_recruiters,
    recruiter_names,
)
from funnelwright.analysis.offers import count_offers
from funnelwright.functions.numbers import percent, rounded_ratio
from funnelwright.operators.intervals import count_active_intervals
from funnelwright.operators.quantiles import MEDIAN, describe
from funnelwright.operators.reshape import sum_by_key, alias_columns, union_by_name
from funnelwright.operators.skew import is_broadcastable
from funnelwright.workspace import materialize


def recruiter_cycle_time(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Return the median and mean days between a recruiter's first and last event with a candidate, hired or not."""
    names = recruiter_names(recruiters)
    engagements = recruiter_engagements(events)
    histogram = (
        engagements.groupBy("recruiter_id", "span").count().join(names, "recruiter_id")
    )
    histogram = histogram.withColumn("candidates_handled", F.col("count"))
    # Count a candidate once per name, even if several recruiters with that name handled them. The correction rows have
    # no weight in the median; they include a span only so that Spark can reuse the shuffle of the engagements.
    same_name_engagements = _join_duplicate_names(
        engagements, events, names, ["recruiter_name"], "inner"
    )
    correction_aggs = alias_columns(
        candidates_handled=1 - F.count("*"), span=F.min("span")
    )
    corrections = same_name_engagements.groupBy("recruiter_name", "candidate_id").agg(
        *correction_aggs
    )
    corrected = union_by_name(
        [histogram, corrections.where(F.col("candidates_handled") < 0)]
    )
    names = describe(
        corrected,
        ["recruiter_name"],
        "span",
        "count",
        sums=["candidates_handled"],
        median_tth_days=MEDIAN,
    )
    avg_days = rounded_ratio("total", "n", 1).alias("avg_tth_days")
    return names.select(
        "recruiter_name", "candidates_handled", "median_tth_days", avg_days
    )


def rejections_by_name(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Count the `rejections` that have a reason, per recruiter name and reason."""
    counts = count_rejections_with_reason(events, recruiters).drop("recruiter_id")
    return sum_by_key(counts, ["recruiter_name", "reject_reason"])


def rejection_mix(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Return each reason's percentage of a recruiter's rejections, excluding those without a reason."""
    rejection_pct = percent(
        "rejections", F.sum("rejections").over(Window.partitionBy("recruiter_name"))
    )
    return rejections_by_name(events, recruiters).withColumn(
        "pct_of_recruiter_rejections", rejection_pct
    )


def recruiter_median_span(
    events: DataFrame, recruiters: DataFrame, *by: str
) -> DataFrame:
    """Return the unrounded median engagement span as `median_tth`, per recruiter name and recruiter attributes `by`."""
    group_cols = [*by, "recruiter_name"]
    names = _named_recruiters(recruiters, by)
    histogram = (
        _merge_engagements_by_name(events, names, group_cols)
        .groupBy("recruiter_id", "span")
        .count()
        .join(names, "recruiter_id")
    )
    return (
        describe(histogram, group_cols, "span", "count", median_tth=MEDIAN)
        .where(F.col("n") > 0)
        .select(*group_cols, "median_tth")
    )


def recruiter_acceptance_rate(
    events: DataFrame, recruiters: DataFrame, offers: DataFrame, *by: str
) -> DataFrame:
    """Return the acceptance rate of their candidates' decided offers per recruiter name and recruiter attributes `by`.

    `acceptance_rate` weights each offer by the recruiter's number of events with the candidate; `offer_acceptance_rate`
    is unweighted.
    """
    return _speed_and_acceptance(events, recruiters, offers, by).drop("median_tth")


def recruiter_scorecard(
    events: DataFrame, recruiters: DataFrame, offers: DataFrame, *by: str
) -> DataFrame:
    """Compute `recruiter_median_span` and `recruiter_acceptance_rate` in a single pass, for names that have both."""
    return _speed_and_acceptance(events, recruiters, offers, by).where(
        F.col("median_tth").isNotNull()
    )


def _named_recruiters(recruiters: DataFrame, by: Sequence[str]) -> DataFrame:
    return recruiter_names(recruiters, *by).where(F.col("recruiter_name").isNotNull())


def _find_duplicate_names(names: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the recruiters with duplicate `group_cols` values, with the lowest id in each group as `first_id`."""
    keyed = names.withColumn("label", F.struct(*group_cols))
    key_counts = keyed.groupBy("label").agg(
        *alias_columns(first_id=F.min("recruiter_id"), sharers=F.count("*"))
    )
    return keyed.join(key_counts.where(F.col("sharers") > 1), "label").select(
        "recruiter_id", "first_id", *group_cols
    )


def _join_duplicate_names(
    df: DataFrame,
    events: DataFrame,
    names: DataFrame,
    group_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Join `df` to the recruiters with duplicate names.

    This subset is usually small enough to broadcast even when the full recruiter table is not. Otherwise the join is salted.
    """
    duplicate_names = _find_duplicate_names(names, group_cols)
    if is_broadcastable(names) or is_broadcastable(duplicate_names):
        return df.join(F.broadcast(duplicate_names), "recruiter_id", how)
    return join_recruiters(df, duplicate_names, events, how)


def _merge_engagements_by_name(
    events: DataFrame, names: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute engagements after mapping recruiters with the same `group_cols` values to their lowest id."""
    valid_events = events.select("recruiter_id", "candidate_id", "event_date").dropna(
        subset=["recruiter_id", "candidate_id"]
    )
    joined = _join_duplicate_names(valid_events, events, names, group_cols, "left")
    return recruiter_engagements(
        joined.withColumn("recruiter_id", F.coalesce("first_id", "recruiter_id"))
    )


def _speed_and_acceptance(
    events: DataFrame, recruiters: DataFrame, offers: DataFrame, by: Sequence[str]
) -> DataFrame:
    group_cols = [*by, "recruiter_name"]
    names = _named_recruiters(recruiters, by)
    decided_offers = count_offers(offers.where(F.col("accepted").isNotNull()))
    engagements = _merge_engagements_by_name(events, names, group_cols).join(
        decided_offers, "candidate_id", "left"
    )
    weight = F.col("events").cast("double")
    measures = alias_columns(
        pairs=weight * F.col("offers"),
        pairs_accepted=weight * F.col("accepted"),
        cases=F.lit(1),
    )
    histogram = sum_by_key(
        engagements.select("recruiter_id", "span", "offers", "accepted", *measures),
        ["recruiter_id", "span"],
    )
    sum_cols = ["offers", "accepted", "pairs", "pairs_accepted"]
    names = describe(
        histogram.join(names, "recruiter_id"),
        group_cols,
        "span",
        "cases",
        sums=sum_cols,
        median_tth=MEDIAN,
    )
    return names.where(F.col("offers") > 0).select(
        *group_cols,
        "median_tth",
        F.try_divide("pairs_accepted", "pairs").alias("acceptance_rate"),
        F.try_divide("accepted", "offers").alias("offer_acceptance_rate"),
    )


def recruiter_vs_team(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Return each recruiter's median span and caseload as ratios to the team medians, to tell slowness from high load."""
    span_counts = (
        recruiter_engagements(events.where(F.col("event_date").isNotNull()))
        .groupBy("recruiter_id", "span")
        .count()
    )
    histogram = materialize(
        span_counts.join(recruiter_names(recruiters, "team"), "recruiter_id"),
        "span-histograms",
    )
    recruiter_cols = ["recruiter_id", "recruiter_name", "team"]
    recruiter_stats = describe(
        histogram, recruiter_cols, "span", "count", median_days=MEDIAN
    ).withColumnRenamed("n", "candidates")
    team_spans = describe(
        histogram, ["team"], "span", "count", team_median_days=MEDIAN
    ).select("team", "team_median_days")
    team_caseloads = describe(
        recruiter_stats, ["team"], "candidates", team_caseload=MEDIAN
    ).select("team", "team_caseload")
    team_stats = materialize(
        sum_by_key(
            union_by_name([team_spans, team_caseloads]), ["team"]
        ).withColumnRenamed("team", "peers"),
        "teams",
    )
    return recruiter_stats.join(
        team_stats, F.col("team").eqNullSafe(F.col("peers"))
    ).select(
        *recruiter_cols,
        "candidates",
        "median_days",
        "team_median_days",
        F.try_divide("median_days", "team_median_days").alias("slowness_ratio"),
        (F.col("candidates") / F.col("team_caseload")).alias("caseload_ratio"),
    )


def recruiter_weekly_workload(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Count active candidates per recruiter and week. A candidate is active from the pair's first to its last event."""
    engagements = recruiter_engagements(events.where(F.col("event_date").isNotNull()))
    weekly_counts = count_active_intervals(
        engagements, "first_date", "last_date", ["recruiter_id"], "week"
    )
    return weekly_counts.join(
        recruiters.select("recruiter_id"), "recruiter_id"
    ).withColumnRenamed("week", "week_start")
