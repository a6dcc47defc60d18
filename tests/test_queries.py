"""Tests that compare every query expressible in SQL with its reference statement, run in DuckDB."""

import threading

import pytest

from funnelwright.plans.index import discover_queries
from tests.compare import STATEMENTS, assert_matches_sql

QUERIES = discover_queries()

# Queries that use a separate code path for skewed (hot) keys.
SKEW_AWARE_QUERIES = [
    "approx_time_in_stage",
    "candidate_journeys",
    "channel_spelling_clusters",
    "channel_spelling_map",
    "decline_survey_list",
    "duplicate_candidate_log",
    "event_log_anomalies",
    "expected_hires_in_flight",
    "hire_durations",
    "offer_version_history",
    "recruiter_conversion_tests",
    "recruiter_cycle_time",
    "recruiter_scorecard",
    "repeat_applicants",
    "sla_time_saved",
    "slow_recruiter_tests",
    "stage_bottleneck_recruiters",
    "stage_sla_flags",
    "stage_slowdown_test",
    "stage_time_by_quarter",
    "stage_transitions",
    "stream_clean_events",
    "time_in_stage",
]


@pytest.fixture
def lost_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output up to three times during a test."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for delay in (0.5, 0.7, 0.9):
            if not stop_event.wait(delay):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()


def test_every_sql_statement_has_matching_query():
    assert set(STATEMENTS) <= set(QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_realistic_data(spark, medium_dir, name):
    assert_matches_sql(QUERIES[name](spark, medium_dir), name, medium_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_with_hot_keys(spark, awkward_dir, hot_keys_everywhere, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", ["candidate_journeys", "stream_clean_events"])
def test_with_lost_executors(
    spark, awkward_dir, hot_keys_everywhere, lost_shuffles, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(result, name, empty_dir)
    elif "row_count" not in result.columns:
        assert result.collect() == []
