"""Tests for catalog tables partitioned by month."""

import re

import pytest
from funnelwright.analysis.waits import time_in_stage
from funnelwright.plans.monthly import load_events_by_month
from tests.compare import assert_matches_sql
from tests.datasets import day, make_events

JANUARY = day(0)
FEBRUARY = day(31)
MARCH = day(60)


def count_files_read(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def test_full_load_replaces_existing_data(spark, dataset, tmp_path):
    for events in ([(1, "Screen", 100)], [(1, "Screen", 3), (2, "Screen", 3)]):
        data_dir = dataset(stage_events=make_events(events))
        assert_matches_sql(
            load_events_by_month(spark, data_dir, str(tmp_path)),
            "load_events_by_month",
            data_dir,
        )
