"""Fault injection jobs that create corrupted copies of full-size tables for testing the cleaning job.

Each job writes its copy as `<table>.parquet` and returns a report of the injected faults. Inputs are not modified.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis.vocabulary import FAIL, SEED
from funnelwright.functions import draws
from funnelwright.functions.numbers import total
from funnelwright.operators import perturb
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.tables import Tables
from funnelwright.workspace import resolve_output_folder

# Columns generated by `assign_seeded_columns`, mapped to their distributions.
SEEDED_COLUMNS = {
    "weighted_group": draws.weighted_choice(
        {"A": 15, "B": 20, "C": 10, "D": 10, "E": 8, "F": 7, "G": 30}
    ),
    "salary_band": draws.uniform_choice(
        ["Band 1", "Band 2", "Band 3", "Band 4", "Band 5"]
    ),
    "delay_days": draws.integers(1, 3),
    "drawn_date": draws.uniform_date(date(2023, 1, 1), date(2024, 6, 30)),
    "accepted": draws.bernoulli(0.68),
}


def _write_faulty_table(
    df: DataFrame, table_name: str, output: str | None
) -> DataFrame:
    return write_parquet(
        df,
        f"{resolve_output_folder(df.sparkSession, output, 'faults')}/{table_name}.parquet",
    )


def assign_seeded_columns(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate five reproducible random attributes for each candidate."""
    ids_df = (
        Tables.from_parquet(spark, data_dir)
        .candidates.select("candidate_id")
        .distinct()
    )
    return perturb.assign_seeded_columns(ids_df, "candidate_id", SEEDED_COLUMNS, seed)


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = 40,
    seed: int = SEED,
) -> DataFrame:
    """Inject duplicate candidates with later application dates to simulate a data migration."""
    candidates_df = Tables.from_parquet(spark, data_dir).candidates
    faulty_df = perturb.inject_duplicates(
        candidates_df, "candidate_id", "application_date", count, seed
    )
    written_df = _write_faulty_table(faulty_df, "candidates", output)
    daily_counts_df = (
        union_by_name(
            [
                candidates_df.withColumn("before", F.lit(1)),
                written_df.withColumn("after", F.lit(1)),
            ]
        )
        .groupBy("candidate_id", "application_date")
        .agg(*alias_columns(before=total("before"), after=total("after")))
    )
    return daily_counts_df.groupBy("candidate_id").agg(
        *alias_columns(
            earliest_date=F.min("application_date"),
            rows_before=F.sum("before"),
            rows_after=F.sum("after"),
        ),
        F.max(
            F.when(F.col("after") > F.col("before"), F.col("application_date"))
        ).alias("copy_date"),
    )


def inject_orphans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Drop all stage events for a sample of candidates to simulate a failed sync."""
    raw_tables = Tables.from_parquet(spark, data_dir)
    faulty_df = perturb.inject_orphans(
        raw_tables.candidates, raw_tables.stage_events, "candidate_id", count, seed
    )
    source_dfs = {
        "applications": raw_tables.candidates,
        "events_before": raw_tables.stage_events,
        "events_after": _write_faulty_table(faulty_df, "stage_events", output),
    }
    counts_df = (
        union_by_name(
            df.select("candidate_id", F.lit(1).alias(name))
            for name, df in source_dfs.items()
        )
        .groupBy("candidate_id")
        .agg(*[F.count(name).alias(name) for name in source_dfs])
    )
    matched_df = counts_df.where(F.col("applications") > 0).drop("applications")
    return matched_df.withColumn(
        "picked", F.col("events_after") < F.col("events_before")
    )


def inject_missing_reasons(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: float = 0.3,
    seed: int = SEED,
) -> DataFrame:
    """Set a fraction of the rejection reasons to null."""
    events_df = Tables.from_parquet(spark, data_dir).stage_events
    with_originals_df = events_df.withColumn("original_reason", F.col("reject_reason"))
    faulty_df = perturb.inject_missing(
        with_originals_df,
        "event_id",
        "reject_reason",
        rate,
        F.col("outcome") == FAIL,
        seed,
    )
    _write_faulty_table(faulty_df.select(events_df.columns), "stage_events", output)
    report_df = faulty_df.select(
        "event_id", "outcome", "original_reason", "reject_reason"
    ).distinct()
    return report_df.withColumn(
        "blanked", ~F.col("reject_reason").eqNullSafe(F.col("original_reason"))
    )


def inject_date_swaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: float = 0.06,
    seed: int = SEED,
) -> DataFrame:
    """Swap `offer_date` and `join_date` on a fraction of the accepted offers."""
    offers_df = Tables.from_parquet(spark, data_dir).offers
    original_cols = {
        "original_offer_date": F.col("offer_date"),
        "original_join_date": F.col("join_date"),
    }
    is_eligible = F.col("accepted") & (F.col("join_date") > F.col("offer_date"))
    with_originals_df = offers_df.withColumns(original_cols)
    faulty_df = perturb.inject_swaps(
        with_originals_df,
        "offer_id",
        "offer_date",
        "join_date",
        rate,
        is_eligible,
        seed,
    )
    _write_faulty_table(faulty_df.select(offers_df.columns), "offers", output)
    is_swapped = ~F.col("offer_date").eqNullSafe(F.col("original_offer_date"))
    return faulty_df.select(
        "offer_id",
        *original_cols,
        "offer_date",
        "join_date",
        is_swapped.alias("swapped"),
    )
