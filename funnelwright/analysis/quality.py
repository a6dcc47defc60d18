"""Data quality checks and audits of the changes made by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.analysis.cleaning import (
    DEDUP_ORDER_COLUMNS,
    application_dates,
    clean_offers,
    deduplicate_candidates,
    standardize_channel,
)
from funnelwright.analysis.events import (
    is_final_pass,
    is_loss,
    join_recruiters,
    build_timelines,
)
from funnelwright.analysis.offers import count_offers
from funnelwright.analysis.vocabulary import FAIL, LINKEDIN
from funnelwright.functions.numbers import total
from funnelwright.functions.periods import microseconds_since, period_start
from funnelwright.functions.text import fold, fold_and_collapse_whitespace
from funnelwright.operators.cleaning import flag_has_children, missing_rate
from funnelwright.operators.constraints import TableConstraints
from funnelwright.operators.graphs import connected_components, build_one_edit_edges
from funnelwright.operators.quantiles import MEDIAN, describe, interpolated_quantile
from funnelwright.operators.reshape import (
    sum_by_key,
    metrics,
    alias_columns,
    union_by_name,
)
from funnelwright.operators.sequences import prefix_max
from funnelwright.operators.skew import (
    COPIES_COL,
    broadcast_if_small,
    deduplicate_hot_keys_with_counts,
    hot_keys,
    lookup,
)
from funnelwright.sources.tables import Tables
from funnelwright.workspace import materialize

# Keys, required columns and length limits of the five core tables. Parent tables are listed before their children.
CONSTRAINTS = {
    "recruiters": TableConstraints(
        primary_key="recruiter_id",
        required=("name", "join_date"),
        max_length={"name": 100, "team": 50, "region": 50},
    ),
    "job_roles": TableConstraints(
        primary_key="role_id",
        required=("title", "department", "level", "headcount_target", "open_date"),
        max_length={"title": 100, "department": 50, "level": 20},
    ),
    "candidates": TableConstraints(
        primary_key="candidate_id",
        required=("name", "application_date"),
        max_length={
            "name": 100,
            "source_channel": 50,
            "role_level": 20,
            "department": 50,
        },
        keep_first_by=DEDUP_ORDER_COLUMNS,
    ),
    "stage_events": TableConstraints(
        primary_key="event_id",
        required=("stage_name", "event_date"),
        max_length={"stage_name": 50, "outcome": 20, "reject_reason": 100},
        parents={"candidate_id": "candidates", "recruiter_id": "recruiters"},
    ),
    "offers": TableConstraints(
        primary_key="offer_id",
        required=("offer_date", "offer_expiry"),
        max_length={"salary_band": 20},
        parents={"candidate_id": "candidates"},
    ),
}

# Maps each audit metric to the number of its cleaning rule.
_METRIC_TO_ISSUE = {
    "duplicates_removed": 1,
    "candidates_remaining": 1,
    "channels_before": 2,
    "channels_after": 2,
    "linkedin_candidates": 2,
    "orphaned_candidates": 3,
    "reasons_labelled": 4,
    "date_inversions": 5,
}


def _count_candidates_per_channel(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("source_channel").agg(
        *alias_columns(people=F.count("*"), orphans=F.count_if(~F.col("has_events")))
    )


def validation_summary(clean: Tables) -> DataFrame:
    """Return row counts and remaining quality flag counts for the clean tables, as `(metric, value)` rows."""
    row_count = F.count("*")
    channel_counts = _count_candidates_per_channel(clean.candidates)
    return union_by_name(
        [
            metrics(
                channel_counts,
                candidates=total("people"),
                orphaned_candidates=total("orphans"),
                distinct_channels=F.count("source_channel"),
            ),
            metrics(clean.stage_events, stage_events=row_count),
            metrics(
                clean.offers,
                offers=row_count,
                date_inversions=F.count_if("date_inversion_flag"),
            ),
            metrics(clean.recruiters, recruiters=row_count),
            metrics(clean.job_roles, job_roles=row_count),
        ]
    )


def cleaning_audit(raw: Tables) -> DataFrame:
    """Measure the impact of each of the five cleaning rules, as `(issue, metric, value)` rows."""
    deduplicated = flag_has_children(
        deduplicate_candidates(raw.candidates), raw.stage_events, "candidate_id"
    )
    spelling_counts = _count_candidates_per_channel(deduplicated)
    metric_dfs = [
        metrics(
            standardize_channel(
                spelling_counts.withColumn("spelling", F.col("source_channel"))
            ),
            duplicates_removed=raw.candidates.select(F.count("*")).scalar()
            - total("people"),
            candidates_remaining=total("people"),
            channels_before=F.count("spelling"),
            channels_after=F.count_distinct("source_channel"),
            linkedin_candidates=total(
                F.when(F.col("source_channel") == LINKEDIN, F.col("people"))
            ),
            orphaned_candidates=total("orphans"),
        ),
        metrics(
            raw.stage_events,
            reasons_labelled=F.count_if(F.col("reject_reason").isNull()),
        ),
        metrics(
            clean_offers(raw.offers), date_inversions=F.count_if("date_inversion_flag")
        ),
    ]
    issue = F.coalesce(
        *[
            F.when(F.col("metric") == metric, number)
            for metric, number in _METRIC_TO_ISSUE.items()
        ]
    )
    return union_by_name(metric_dfs).select(issue.alias("issue"), "metric", "value")


def channel_spelling_map(candidates: DataFrame) -> DataFrame:
    """Map each raw channel spelling to its standardized name, with candidate counts per spelling and per channel."""
    spelling_counts = (
        deduplicate_candidates(candidates)
        .groupBy("source_channel")
        .agg(F.count("*").alias("candidates"))
    )
    mapped = standardize_channel(
        spelling_counts.withColumn("raw_channel", F.col("source_channel"))
    )
    mapped = materialize(
        mapped.withColumnRenamed("source_channel", "channel"), "channel-spellings"
    )
    channel_counts = mapped.groupBy("channel").agg(
        F.sum("candidates").alias("channel_candidates")
    )
    is_changed = ~F.col("channel").eqNullSafe(F.col("raw_channel"))
    return lookup(mapped, channel_counts, "channel").select(
        "raw_channel",
        "channel",
        "candidates",
        "channel_candidates",
        is_changed.alias("changed"),
    )


def channel_spelling_clusters(candidates: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster spellings transitively linked by single edits, and suggest the most frequent spelling in each cluster.

    Spellings shorter than `min_length` code points remain singletons, since one edit can turn them into another word.
    """
    raw_counts = candidates.groupBy("source_channel").count()
    folded_counts = raw_counts.groupBy(fold("source_channel").alias("spelling")).agg(
        F.sum("count").alias("uses")
    )
    spellings = materialize(folded_counts.where(F.col("spelling") != ""), "spellings")
    negated_count = (-F.col("uses")).alias("rarity")
    nodes = spellings.withColumn(
        "node", F.struct(negated_count, F.md5("spelling").alias("digest"))
    )
    edges = build_one_edit_edges(
        nodes.where(F.length("spelling") >= min_length), "spelling", "node"
    )
    cluster_id = F.coalesce("component.digest", "node.digest").alias("cluster")
    members = nodes.join(connected_components(edges), "node", "left").select(
        "spelling", "uses", cluster_id
    )
    members = materialize(members, "spelling-clusters")
    most_frequent = F.min_by("spelling", F.struct(negated_count, "spelling"))
    clusters = members.groupBy("cluster").agg(
        *alias_columns(suggested=most_frequent, cluster_size=F.count("*"))
    )
    return lookup(members, clusters, "cluster").drop("cluster")


def duplicate_candidate_log(candidates: DataFrame) -> DataFrame:
    """Return the duplicated candidate ids and the columns in which their rows conflict."""
    duplicate_ids = (
        candidates.groupBy("candidate_id")
        .count()
        .where(F.col("count") > 1)
        .select("candidate_id")
    )
    hot_ids = hot_keys(candidates, "candidate_id")
    duplicates = lookup(
        deduplicate_hot_keys_with_counts(candidates, "candidate_id", hot_ids),
        duplicate_ids,
        "candidate_id",
        "inner",
        hot_ids,
    )
    versions = sum_by_key(duplicates, candidates.columns)
    # Wrap values in a struct so that `min` and `max` treat null as a distinct value instead of skipping it.
    conflicts = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in DEDUP_ORDER_COLUMNS[1:]
    ]
    return versions.groupBy("candidate_id").agg(
        (F.sum(COPIES_COL) - 1).alias("removed_rows"),
        F.count("*").alias("distinct_versions"),
        F.min("application_date").alias("kept_date"),
        F.max("application_date").alias("latest_date"),
        F.concat_ws(",", *conflicts).alias("conflicts"),
    )


def repeat_applicants(applicants: DataFrame, max_days_apart: int = 3) -> DataFrame:
    """Find candidates re-entered under a new id: same name, consecutive applications at most `max_days_apart` days apart.

    Applications are aggregated to one row per name and day before sessionizing, so a placeholder name shared by
    millions of candidates does not skew the window.
    """
    normalized = applicants.select(
        "candidate_id",
        "application_date",
        fold_and_collapse_whitespace("name").alias("name"),
    )
    applications = (
        materialize(normalized, "applicant-names").where(F.col("name") != "").dropna()
    )
    # Names often share a prefix, so sorting is much faster with their hash as the leading key.
    name_key = ["name_hash", "name"]
    applications = applications.withColumn("name_hash", F.xxhash64("name"))
    daily_counts = applications.groupBy(*name_key, "application_date").agg(
        *alias_columns(first_id=F.min("candidate_id"), people=F.count("*"))
    )

    name_window = Window.partitionBy(*name_key).orderBy("application_date")
    day = F.col("application_date")
    gaps = {
        "follows": F.datediff(day, F.lag(day).over(name_window)),
        "precedes": F.datediff(F.lead(day).over(name_window), day),
    }
    link_flags = {
        name: F.coalesce(gap <= max_days_apart, F.lit(False))
        for name, gap in gaps.items()
    }
    session_window = Window.partitionBy(*name_key, "chain")
    sessions = (
        daily_counts.withColumns(link_flags)
        .where(F.col("follows") | F.col("precedes") | (F.col("people") > 1))
        .withColumn("chain", F.count_if(~F.col("follows")).over(name_window))
        .withColumn(
            "original",
            F.min(F.struct("application_date", "first_id")).over(session_window),
        )
        .withColumn("group_size", F.sum("people").over(session_window))
    )
    return lookup(
        applications,
        sessions,
        "name_hash",
        "inner",
        also_on=["name", "application_date"],
    ).select(
        "candidate_id",
        F.col("original.first_id").alias("original_id"),
        "group_size",
        F.datediff("application_date", "original.application_date").alias("days_after"),
    )


def missing_reason_rate(events: DataFrame) -> DataFrame:
    """Return the percentage of rejections without a reason: overall, per month and per recruiter. Requires raw events."""
    rates = missing_rate(
        events.withColumn("month", period_start("event_date", "month")),
        "reject_reason",
        scope=F.col("outcome") == FAIL,
        breakdowns={"all": [], "month": ["month"], "recruiter": ["recruiter_id"]},
    )
    return rates.select(
        F.col("breakdown").alias("scope"),
        "month",
        "recruiter_id",
        *alias_columns(
            null_reasons="nulls", failures="in_scope", failures_without_reason="missing"
        ),
        "missing_pct",
    )


def event_log_anomalies(
    events: DataFrame, candidates: DataFrame, stages: DataFrame
) -> DataFrame:
    """Return the events that violate the hiring process, with one flag column per anomaly type."""
    preceding_window = Window.orderBy("stage_order").rangeBetween(
        Window.unboundedPreceding, -1
    )
    stage_lookup = broadcast_if_small(
        stages.withColumn("prerequisite", F.max("stage_order").over(preceding_window))
    )
    enriched_events = (
        build_timelines(
            events.join(stage_lookup, "stage_name", "left"),
            "stage_order",
            "prerequisite",
            is_loss().alias("lost"),
        )
        .scan(furthest=prefix_max("stage_order"), lost_before=prefix_max("lost"))
        .lookup(application_dates(candidates))
        .rows()
    )
    max_prior_stage = F.col("furthest")
    prerequisite = F.col("prerequisite")
    flags = {
        "before_application": F.col("event_date") < F.col("application_date"),
        "after_exit": F.col("lost_before"),
        "unknown_stage": F.col("stage_order").isNull(),
        "went_back": F.col("stage_order") < max_prior_stage,
        "skipped_stage": prerequisite.isNotNull()
        & (max_prior_stage.isNull() | (max_prior_stage < prerequisite)),
    }
    flagged = enriched_events.select(
        "event_id", "candidate_id", *alias_columns(**flags)
    ).fillna(False, list(flags))
    return flagged.where(F.greatest(*flags))


def offer_reconciliation(events: DataFrame, offers: DataFrame) -> DataFrame:
    """Reconcile offers with the event log. Candidates should have an offer if and only if they passed the final stage."""
    final_passes = (
        events.where(is_final_pass() & F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(*alias_columns(first_pass_date=F.min("event_date"), passes=F.count("*")))
    )
    checks = {
        "pass_without_offer": F.col("offers").isNull(),
        "offer_without_pass": F.col("passes").isNull(),
        "offer_before_pass": F.col("first_offer_date") < F.col("first_pass_date"),
        "accepted_twice": F.col("accepted") >= 2,
    }
    findings = F.array_compact(
        F.array(*[F.when(condition, finding) for finding, condition in checks.items()])
    )
    return final_passes.join(
        count_offers(offers, first_offer_date=F.min("offer_date")),
        "candidate_id",
        "full",
    ).select(
        "candidate_id",
        F.explode(findings).alias("finding"),
        "first_pass_date",
        "first_offer_date",
        F.coalesce("offers", F.lit(0)).alias("offers"),
    )


def entry_delay_percentiles(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Summarize the hours from the start of `event_date` to `recorded_at`, overall and per team.

    Redelivered events are deduplicated. Percentiles are exact, although nearly all delays are distinct. Events without
    a known recruiter are grouped under a null team.
    """
    delay_hours = (
        microseconds_since("event_date", "recorded_at") / 3_600_000_000
    ).alias("hours")
    distinct_events = (
        events.where(F.col("event_date").isNotNull())
        .select("event_id", "recruiter_id", delay_hours)
        .distinct()
    )
    delays = join_recruiters(
        distinct_events, recruiters.select("recruiter_id", "team"), events, "left"
    )
    scopes = F.stack(
        F.lit(2), F.lit("all"), F.lit(None).cast("string"), F.lit("team"), "team"
    ).alias("scope", "team")
    percentiles = {
        "median_hours": MEDIAN,
        "p90_hours": interpolated_quantile(0.9),
        "p99_hours": interpolated_quantile(0.99),
    }
    stats = describe(
        delays.select(scopes, "hours"), ["scope", "team"], "hours", **percentiles
    )
    return stats.select(
        "scope",
        "team",
        *alias_columns(events="n", mean_hours=F.col("total") / F.col("n")),
        *percentiles,
    )
