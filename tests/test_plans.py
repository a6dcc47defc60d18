"""Tests that the core reports produce scalable physical plans."""

import re

import pytest

from funnelwright.analysis.cleaning import clean_funnel_tables
from funnelwright.analysis.funnel import source_quality, stage_transitions
from funnelwright.analysis.hires import time_to_hire_breakdown
from funnelwright.analysis.recruiters import recruiter_cycle_time
from funnelwright.analysis.waits import time_in_stage
from funnelwright.operators.statistics import two_sample_ttest
from funnelwright.plans.index import discover_queries
from funnelwright.session import session_settings
from funnelwright.sources.tables import Tables
from tests.compare import assert_matches_sql

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, small_dir, capsys):
    """Return a function that gets a query's physical plan with automatic broadcast joins disabled."""

    def explain(name):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_conversion", 4),
        ("time_in_stage", 3),
        ("source_quality", 3),
        ("acceptance_trend", 1),
        ("time_to_hire", 5),
        ("acceptance_by_level", 4),
        ("rejection_mix", 5),
        ("stage_sla_flags", 1),
        ("stage_completers", 1),
        ("read_offer_csv", 0),
    ],
)
def test_reports_stay_distributed_and_in_the_jvm(plan, name, shuffles):
    plan_text = plan(name)
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan_text)
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) <= shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("rejection_mix")
    assert "EqualTo(outcome,fail)" in plan_text
    assert (
        "ReadSchema: struct<recruiter_id:bigint,outcome:string,reject_reason:string>"
        in plan_text
    )


def test_candidates_are_deduplicated_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", plan("source_quality")
    )


def test_applicant_pool_avoids_range_join(plan):
    assert set(re.findall("Join condition: (.*)", plan("role_applicant_pool"))) == {
        "None"
    }


def make_event_log(spark, size):
    """Build an event log with three events on consecutive days for each candidate."""
    id_exprs = "id AS event_id", "id DIV 3 AS candidate_id", "id % 2 AS recruiter_id"
    return spark.range(size).selectExpr(
        *id_exprs, "date_from_unix_date(id % 3) AS event_date", "'Screen' AS stage_name"
    )


@pytest.mark.parametrize("size", [30_000, 90_000])
def test_partition_count_scales_with_event_log_size(
    spark, small_tasks, hot_keys_everywhere, capsys, size
):
    stage_transitions(make_event_log(spark, size)).explain()
    assert re.findall(
        r"hashpartitioning\(candidate_id#\w+, (\d+)\)", capsys.readouterr().out
    ) == [str(size // 100)]


def test_partition_size_does_not_affect_transitions(spark, awkward_dir, small_tasks):
    assert_matches_sql(
        QUERIES["stage_transitions"](spark, awkward_dir),
        "stage_transitions",
        awkward_dir,
    )


def test_large_bucketed_log_avoids_shuffle_by_candidate(
    spark, small_tasks, hot_keys_everywhere, tmp_path, capsys
):
    make_event_log(spark, 3_000).write.bucketBy(4, "candidate_id").saveAsTable(
        "long_log", path=str(tmp_path / "log")
    )
    stage_transitions(spark.table("long_log")).explain()
    assert "hashpartitioning(candidate_id" not in capsys.readouterr().out


def test_breakdown_sorts_only_bounded_partitions(
    spark, small_dir, small_tasks, hot_keys_everywhere, capsys
):
    clean = clean_funnel_tables(Tables.from_parquet(spark, small_dir))
    time_to_hire_breakdown(
        clean.candidates,
        make_event_log(spark, 30_000),
        clean.offers,
        clean.funnel_stages,
    ).explain()
    plan_text = capsys.readouterr().out
    assert (
        re.search(r"hashpartitioning\(candidate_id#\w+, 300\)", plan_text)
        and "SortAggregate" not in plan_text
    )


def test_partition_size_does_not_affect_breakdown(spark, awkward_dir, small_tasks):
    assert_matches_sql(
        QUERIES["time_to_hire_breakdown"](spark, awkward_dir),
        "time_to_hire_breakdown",
        awkward_dir,
    )


def test_cycle_time_shuffles_by_candidate_once_for_unique_names(
    spark, small_dir, capsys
):
    raw = Tables.from_parquet(spark, small_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        recruiter_cycle_time(raw.stage_events, raw.recruiters).explain()
    # The union's second branch contains only the events of recruiters who share a name.
    main_branch, shared_name_branch = re.split(
        r"\n *\+- ", capsys.readouterr().out.partition("Union")[2], maxsplit=1
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\([^)]*candidate_id", main_branch))
        == 1
    )
    assert "BroadcastHashJoin" in shared_name_branch


def test_cycle_time_and_ttest_scan_large_table_once(spark, small_dir, capsys):
    raw = Tables.from_parquet(spark, small_dir)
    days_df = raw.stage_events.selectExpr("unix_date(event_date) AS days", "outcome")
    reports = {
        "candidate_id": recruiter_cycle_time(raw.stage_events, raw.recruiters),
        "days": two_sample_ttest(days_df, "days", days_df.outcome == "pass"),
    }
    for shuffled_column, report in reports.items():
        report.collect()
        report.explain()
        assert re.search(
            f"ReusedExchange .*{shuffled_column}#", capsys.readouterr().out
        )
