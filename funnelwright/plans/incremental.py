"""Incremental loads of imports and corrections. A rerun with the same `output` processes only new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelwright.analysis import changes
from funnelwright.analysis.restatement import (
    REPORT_KEY_COLUMNS,
    diff_reports,
    build_offer_reports,
)
from funnelwright.analysis.store import CandidateStore, OfferStore
from funnelwright.session import run_concurrently
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.tables import Tables, write_all
from funnelwright.workspace import resolve_output_folder


def merge_candidate_imports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a second system's batches into the clean candidates sequentially, keeping the earliest application."""
    raw = Tables.from_parquet(spark, data_dir)
    store = CandidateStore(spark, resolve_output_folder(spark, output, "imports"))
    store.start(raw.candidates)
    store.merge(raw.candidate_imports)
    return store.read()


def upsert_offer_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply late decisions, corrections and deletions to the clean offers, batched in arrival order."""
    raw = Tables.from_parquet(spark, data_dir)
    store = OfferStore(spark, resolve_output_folder(spark, output, "offer-changes"))
    store.start(raw.offers)
    store.merge(raw.offer_changes, batches)
    return store.read()


def restate(
    spark: SparkSession, store_path: str, incoming: Tables, report_folder: str
) -> DataFrame:
    """Merge the imports and offer changes in `incoming` into the store, and write a diff of the published reports.

    `store_path` is the output folder of `merge_candidate_imports` and `upsert_offer_changes`. Each revision of the
    store is published once, as `edition-<n>` in `report_folder`, and earlier editions are retained. The diff compares
    the latest two. Replaying previously delivered rows is idempotent: the store, editions and diff stay unchanged.
    """
    candidates = CandidateStore(spark, store_path)
    offers = OfferStore(spark, store_path)
    if not (candidates.is_started() and offers.is_started()):
        raise ValueError(
            f"{store_path} doesn't hold both the candidates and the offers."
        )
    editions = JsonMetadataStore(spark, f"{report_folder}/_editions")

    def publish_if_changed() -> int:
        edition = len(editions.names())
        revisions = [candidates.revision(), offers.revision()]
        if edition and editions.read(str(edition))["state"] == revisions:
            return edition
        reports = build_offer_reports(candidates.read(), offers.read())
        write_all(reports, f"{report_folder}/edition-{edition + 1}", write_parquet)
        editions.record(str(edition + 1), state=revisions)
        return edition + 1

    def read_edition(edition: int) -> dict[str, DataFrame]:
        return {
            name: spark.read.parquet(f"{report_folder}/edition-{edition}/{name}")
            for name in REPORT_KEY_COLUMNS
        }

    if not editions.names():
        publish_if_changed()
    merge_tasks = {
        "candidates": lambda: candidates.merge(
            incoming.candidate_imports, one_by_one=False
        ),
        "offers": lambda: offers.merge(incoming.offer_changes),
    }
    run_concurrently(spark, merge_tasks)
    latest_edition = publish_if_changed()
    diff_df = diff_reports(
        read_edition(max(latest_edition - 1, 1)), read_edition(latest_edition)
    )
    return write_parquet(diff_df, f"{report_folder}/comparison")


def restate_published_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply late imports and offer corrections, republish the affected reports, and return each metric's change."""
    raw = Tables.from_parquet(spark, data_dir)
    output = resolve_output_folder(spark, output, "restatement")
    CandidateStore(spark, f"{output}/store").start(raw.candidates)
    OfferStore(spark, f"{output}/store").start(raw.offers)
    return restate(spark, f"{output}/store", raw, f"{output}/reports")


def offer_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Parquet audit table with every version of each offer and when it was in effect."""
    raw = Tables.from_parquet(spark, data_dir)
    history = changes.offer_version_history(raw.offers, raw.offer_changes)
    return write_parquet(
        history,
        f"{resolve_output_folder(spark, output, 'offer-history')}/offer_versions",
    )
