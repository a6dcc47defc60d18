"""Tests for job outputs and for job behavior on reruns and failures."""

import csv
import gzip
import os
from pathlib import Path

import pytest

from funnelwright.analysis.cleaning import clean_funnel_tables
from funnelwright.analysis.quality import CONSTRAINTS
from funnelwright.plans import forecasts, ingestion, refresh, reports, significance
from funnelwright.sources.csv_files import read_csv_typed
from funnelwright.sources.schemas import FEED_SCHEMAS, LOAD_ORDER
from funnelwright.sources.tables import Tables
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.datasets import day


def read_csv_records(folder) -> list[dict[str, str]]:
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def compression_ratio(folder) -> float:
    """Return the on-disk size of the CSV files under `folder` divided by their uncompressed size."""
    stored = {path: path.read_bytes() for path in Path(folder).rglob("part-*.csv*")}
    uncompressed = [
        gzip.decompress(content) if path.suffix == ".gz" else content
        for path, content in stored.items()
    ]
    return sum(map(len, stored.values())) / sum(map(len, uncompressed))


@pytest.fixture(scope="module")
def clean_rows(spark, awkward_dir):
    clean_tables = clean_funnel_tables(Tables.from_parquet(spark, awkward_dir))
    return {name: collect_sorted_rows(df) for name, df in clean_tables.core().items()}


def test_ingestion_loads_or_quarantines_each_line(spark, awkward_dir, tmp_path):
    counts = ingestion.ingest_csv_feeds(spark, awkward_dir, str(tmp_path)).collect()
    for feed, schema in FEED_SCHEMAS.items():
        table = spark.read.parquet(f"{tmp_path}/{feed}.parquet")
        assert (table.schema, table.count()) == (
            schema,
            sum(row.loaded_rows for row in counts if row.feed == feed),
        )
    offers = (
        ingestion.read_offer_csv(spark, awkward_dir)
        .where("status = 'ok'")
        .drop("line_id", "status")
    )
    assert_rows_equal(
        Tables.from_parquet(spark, str(tmp_path)).offers, collect_sorted_rows(offers)
    )
    lines = Tables.from_parquet(spark, awkward_dir).export_lines
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").join(
        lines, ["file_name", "line_no", "line_text"]
    )
    rejected = [
        (reason, sum(row[f"{reason}_lines"] for row in counts))
        for reason in ("malformed", "bad_value")
    ]
    assert_rows_equal(quarantine.groupBy("reason").count(), rejected)


def test_role_requests_get_typed_fields_error_counts_and_new_ids(
    spark, dataset, tmp_path
):
    cases = {
        (1, " Lead ", "", None, None, "2024-01-01 ", " "): (
            1,
            "Lead",
            None,
            None,
            1,
            day(0),
            None,
            0,
        ),
        (2, "\tLead", "Sales", "Mid", " 03", "1/1/2024", "2023-02-29"): (
            2,
            "\tLead",
            "Sales",
            "Mid",
            3,
            None,
            None,
            2,
        ),
        (3, "Lead", "Sales", "Mid", "-1", "soon", "2024-1-2"): (
            3,
            "Lead",
            "Sales",
            "Mid",
            None,
            None,
            None,
            3,
        ),
        (4, "Lead", "Sales", "Mid", "2147483648", None, None): (
            4,
            "Lead",
            "Sales",
            "Mid",
            None,
            None,
            None,
            1,
        ),
    }
    role = (2**40, "Old", "Sales", "Mid", 2, day(0), None)
    conformed = ingestion.conform_role_requests(
        spark, dataset(role_requests=cases, job_roles=[role]), str(tmp_path)
    )
    assert_rows_equal(conformed.drop("role_id"), cases.values())
    new_roles = collect_sorted_rows(conformed.drop("request_id", "unreadable_fields"))
    assert len({row[0] for row in new_roles if row[0] > 2**40}) == len(cases)
    assert_rows_equal(
        Tables.from_parquet(spark, str(tmp_path)).job_roles, [role, *new_roles]
    )


def test_report_pack_writes_eight_sorted_reports(spark, medium_dir, tmp_path):
    for name, _ in collect_sorted_rows(
        reports.funnel_report_pack(spark, medium_dir, str(tmp_path))
    ):
        schema = getattr(reports, name)(spark, medium_dir).schema
        assert_matches_sql(
            read_csv_typed(spark, f"{tmp_path}/{name}", schema), name, medium_dir
        )

    def asc_key(text):
        return not text, text

    def desc_key(number):
        return -float(number or "inf")

    sort_orders = {
        "stage_conversion": {"recruiter_name": asc_key, "stage_name": asc_key},
        "time_in_stage": {"median_days": desc_key},
        "source_quality": {"source_quality_index": desc_key},
        "acceptance_trend": {"month": asc_key},
        "time_to_hire": {"median_tth_days": desc_key},
        "recruiter_cycle_time": {"median_tth_days": desc_key},
        "acceptance_by_level": {"quarter": asc_key, "role_level": asc_key},
        "rejection_mix": {"recruiter_name": asc_key, "rejections": desc_key},
    }
    for name, order in sort_orders.items():
        keys = [
            [key(record[column]) for column, key in order.items()]
            for record in read_csv_records(tmp_path / name)
        ]
        assert keys == sorted(keys), name


def test_hypothesis_test_report_writes_supporting_tables(spark, small_dir, tmp_path):
    significance.hypothesis_test_report(spark, small_dir, str(tmp_path))
    counts = {
        record["table_name"]: int(record["row_count"])
        for record in read_csv_records(tmp_path / "row_counts")
    }
    assert (
        counts["offers"] == Tables.from_parquet(spark, small_dir).offers.count()
        and len(counts) == 4
    )
    (groups,) = read_csv_records(tmp_path / "channel_groups")
    assert all(
        groups[f"{group}_{stat}"]
        for group in ("cohort", "rest")
        for stat in ("n", "median", "mean")
    )
    cells = significance.rejection_contingency(spark, small_dir).withColumnRenamed(
        "observed", "rejections"
    )
    nonzero = cells.where("rejections > 0").drop("expected")
    assert_rows_equal(
        read_csv_typed(spark, f"{tmp_path}/rejection_table", nonzero.schema),
        collect_sorted_rows(nonzero),
    )
    (correlation,) = read_csv_records(tmp_path / "speed_correlation")
    assert int(correlation["points"]) == len(
        read_csv_records(tmp_path / "recruiter_summary")
    )
    assert correlation["direction"] in ("negative", "weak", "positive")


def test_forecast_reports_required_pace_for_target(spark, small_dir, tmp_path):
    forecast = forecasts.hiring_forecast(spark, small_dir, str(tmp_path), target=3_000)
    (summary,) = read_csv_records(tmp_path / "summary")
    assert (summary["required_pace"], summary["at_risk"]) == ("1000.0", "true")
    assert float(summary["mean_hires"]) == pytest.approx(
        forecast.groupBy().avg("hires").first()[0]
    )


def test_refresh_resumes_after_mid_step_crash(
    spark, awkward_dir, clean_rows, tmp_path, monkeypatch
):
    baseline_dir = f"{tmp_path}/planned"
    crashed_dir = f"{tmp_path}/crashed"
    steps = refresh.full_refresh_with_restart(
        spark, awkward_dir, baseline_dir
    ).collect()
    total_rows = sum(map(len, clean_rows.values()))
    assert [tuple(step) for step in steps] == [
        ("clean", 1, 1, total_rows),
        ("load", 2, 1, total_rows),
        (
            "reports",
            3,
            2,
            sum(
                n
                for _, n in collect_sorted_rows(
                    reports.funnel_report_pack(spark, awkward_dir)
                )
            ),
        ),
        ("tests", 4, 2, 3),
        ("forecast", 5, 2, forecasts.hiring_forecast(spark, awkward_dir).count()),
    ]
    assert (
        compression_ratio(f"{baseline_dir}/raw") < 0.4
        and compression_ratio(f"{baseline_dir}/clean") < 0.4
    )

    def fail_after_partial_write(_, output):
        spark.range(5).write.csv(f"{output}/stage_conversion")
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(refresh, "write_reports", fail_after_partial_write)
        refresh.full_refresh(spark, f"{baseline_dir}/raw", crashed_dir, "refreshed")
    # Simulate the empty catalog of a new session. Completed steps must not reread the raw files either.
    for name in LOAD_ORDER:
        spark.sql(f"DROP TABLE refreshed.{name}")
    assert (
        refresh.full_refresh(
            spark, f"{tmp_path}/gone", crashed_dir, "refreshed"
        ).collect()
        == steps
    )
    for report in Path(baseline_dir, "reports").iterdir():
        assert read_csv_records(
            Path(crashed_dir, "reports", report.name)
        ) == read_csv_records(report)
    assert read_csv_records(f"{crashed_dir}/forecast/forecast") == read_csv_records(
        f"{baseline_dir}/forecast/forecast"
    )


def with_edge_case_rejections(tables):
    """Return `tables` plus duplicate rejections whose recruiter names and reasons may not survive a CSV round trip."""
    edge_cases = [None, "", " ", "NA", "#1", "\ufeffKim", 'a "b",\r\nc\\', "d\re\n"]
    recruiters = [(9_000 + i, name) for i, name in enumerate(edge_cases * 2)]
    rejections = [
        {
            "event_id": 100 * recruiter_id + i,
            "recruiter_id": recruiter_id,
            "outcome": "fail",
            "reject_reason": reason,
        }
        for recruiter_id, _ in recruiters
        for i, reason in enumerate(edge_cases)
    ]
    extra_rows = {"recruiters": recruiters, "stage_events": rejections * 2}
    return {name: [*rows, *extra_rows.get(name, [])] for name, rows in tables.items()}
