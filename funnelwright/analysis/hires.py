"""Time-to-hire metrics: days from application to an accepted offer. Flagged and negative durations are included."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import application_dates
from funnelwright.analysis.events import build_timelines
from funnelwright.analysis.offers import (
    union_applications_and_hires,
    applicant_hires,
    days_to_offer,
    count_offers,
)
from funnelwright.analysis.vocabulary import SEED
from funnelwright.functions.numbers import percent, rounded_ratio, total
from funnelwright.functions.periods import period_start
from funnelwright.operators.durations import bootstrap_mean
from funnelwright.operators.quantiles import MEDIAN, describe
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.operators.sequences import lead_scan
from funnelwright.operators.trends import previous_period_value
from funnelwright.workspace import materialize

BEFORE_CONTACT = "before_contact"
OTHER_STAGE = "other"


def time_to_hire(
    applicants: DataFrame, offers: DataFrame, by: str = "department"
) -> DataFrame:
    """Return the hire count and the median and mean time to hire per group, rounded to whole days."""
    stats = describe(
        applicant_hires(applicants, offers),
        [by],
        "days",
        "hires",
        sums=["hires"],
        median=MEDIAN,
    )
    averages = alias_columns(
        median_tth_days=F.round("median"), mean_tth_days=rounded_ratio("total", "n", 0)
    )
    return stats.select(by, "hires", *averages)


def time_to_hire_interval(
    applicants: DataFrame, offers: DataFrame, by: str = "department", seed: int = SEED
) -> DataFrame:
    """Return the mean time to hire per group, with a 95% bootstrap confidence interval."""
    intervals = bootstrap_mean(
        applicant_hires(applicants, offers), "days", [by], "hires", seed
    )
    return intervals.withColumnsRenamed({"n": "hires", "mean": "mean_days"})


def with_days_to_first_hire(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Add `days_to_hire`: the days to the first accepted offer on or after the application, or null if there is none."""
    daily_hires = count_offers(offers.where("accepted"), "offer_date")
    min_days_to_hire = F.min(F.when(days_to_offer() >= 0, days_to_offer())).alias(
        "days_to_hire"
    )
    return (
        applicants.join(daily_hires, "candidate_id", "left")
        .groupBy(applicants.columns)
        .agg(min_days_to_hire)
    )


def cohort_hire_curve(
    candidates: DataFrame,
    offers: DataFrame,
    horizons: Sequence[int] = (30, 45, 60, 90, 120),
) -> DataFrame:
    """Return the percentage of each monthly application cohort hired within each of `horizons`, in days."""
    dated_applicants = application_dates(
        candidates.where(F.col("application_date").isNotNull())
    )
    curve_points = [
        F.struct(
            *alias_columns(
                within_days=F.lit(days), hired=F.count_if(F.col("days_to_hire") <= days)
            )
        )
        for days in horizons
    ]
    return (
        with_days_to_first_hire(dated_applicants, offers)
        .groupBy(period_start("application_date", "month").alias("cohort_month"))
        .agg(*alias_columns(applicants=F.count("*"), curve=F.array(*curve_points)))
        .select("cohort_month", "applicants", F.inline("curve"))
        .select("cohort_month", "within_days", "applicants", "hired")
        .withColumn("hired_pct", percent("hired", "applicants", 2))
    )


def kpi_cube(applicants: DataFrame, offers: DataFrame) -> DataFrame:
    """Cube applications, offers, hires and median time to hire by department, level and application quarter.

    Rows are pre-aggregated into histograms at the finest grain, so only those are expanded into the eight grouping sets.
    """
    dimensions = ["department", "role_level", "quarter"]
    count_cols = ["applications", "offered", "hired"]
    sums = [F.sum(name).alias(name) for name in (*count_cols, "hires")]
    facts = union_applications_and_hires(applicants, offers).withColumn(
        "quarter", period_start("application_date", "quarter")
    )
    histograms = facts.groupBy(*dimensions, "days").agg(*sums)

    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouped_by = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    rolled_up = histograms.groupingSets(
        [[*subset, "days"] for subset in subsets], *dimensions, "days"
    ).agg(
        F.when(grouped_by == "", "all").otherwise(grouped_by).alias("grouped_by"), *sums
    )
    cube = describe(
        rolled_up,
        ["grouped_by", *dimensions],
        "days",
        "hires",
        sums=count_cols,
        median_tth_days=MEDIAN,
    )
    return cube.select("grouped_by", *dimensions, *count_cols, "median_tth_days")


def time_to_hire_breakdown(
    applicants: DataFrame, events: DataFrame, offers: DataFrame, stages: DataFrame
) -> DataFrame:
    """Break down the mean time to hire per department and quarter by hiring phase.

    Each day is attributed to the stage of the candidate's latest event as of that day, to `other` if that stage is not
    in `stages`, or to `before_contact` if there is no event yet. Offers dated before the application are excluded.
    """
    valid_hires = applicant_hires(applicants, offers).where(F.col("days") >= 0)
    hires = valid_hires.groupBy(
        "candidate_id",
        "department",
        "application_date",
        period_start("offer_date", "quarter"),
    ).agg(F.sum("hires"), F.collect_list(F.struct("offer_date", "hires")))
    hires = hires.toDF(
        "candidate_id",
        "department",
        "application_date",
        "quarter",
        "hires",
        "hire_days",
    )
    hires = materialize(hires, "hires")

    known_stages = stages.agg(F.collect_set("stage_name")).scalar()
    timelines = build_timelines(events, "stage_name", distinct=False).lookup(
        hires.select("candidate_id").distinct(), "left_semi"
    )
    # Only the last event of a day starts an interval, which limits the join input to one row per candidate and day.
    intervals = (
        timelines.scan(until=lead_scan("event_date"))
        .rows()
        .where(~F.col("until").eqNullSafe(F.col("event_date")))
    )
    intervals = intervals.join(hires, "candidate_id")

    def sum_overlap_days(start: Column, end: Column) -> Column:
        def add_overlap(acc: Column, hire: Column) -> Column:
            overlap = F.datediff(
                F.least(end, hire.offer_date), F.greatest(start, "application_date")
            )
            return acc + hire.hires * F.greatest(overlap, F.lit(0))

        return F.aggregate("hire_days", F.lit(0).cast("long"), add_overlap).alias(
            "days"
        )

    # Attribute all days to `before_contact` first, then subtract each interval's days from it and add them to its phase.
    group_cols = ["department", "quarter"]
    stage = F.col("stage_name")
    days = F.col("days")
    initial_phase = F.lit(BEFORE_CONTACT)
    unbounded = F.lit(None).cast("date")
    phase = (
        F.when(F.array_contains(known_stages, stage), stage)
        .otherwise(OTHER_STAGE)
        .alias("phase")
    )
    deltas = intervals.select(
        *group_cols, phase, sum_overlap_days(F.col("event_date"), F.col("until"))
    )
    deltas = deltas.select(
        *group_cols,
        F.stack(F.lit(2), "phase", days, initial_phase, -days).alias("phase", "days"),
    )
    phase_days = union_by_name(
        [
            hires.select(
                *group_cols,
                initial_phase.alias("phase"),
                sum_overlap_days(unbounded, unbounded),
            ),
            deltas,
        ]
    )
    phases = F.array_union(known_stages, F.lit([BEFORE_CONTACT, OTHER_STAGE]))
    hire_counts = (
        hires.groupBy(*group_cols)
        .agg(F.sum("hires").alias("hires"))
        .withColumn("phases", phases)
    )
    means = (
        union_by_name(
            [
                hire_counts.select(
                    *group_cols, "hires", F.explode("phases").alias("phase")
                ),
                phase_days,
            ]
        )
        .groupBy(*group_cols, "phase")
        .agg(
            *alias_columns(
                hires=F.sum("hires"), mean_days=total("days") / F.sum("hires")
            )
        )
    )
    previous_mean = previous_period_value(
        "mean_days", "quarter", ["department", "phase"]
    )
    return means.withColumn("change_days", F.col("mean_days") - previous_mean)
