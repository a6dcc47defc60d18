"""Tests for exact quantiles of continuous values, computed by iterative range narrowing."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelwright.analysis.quality import entry_delay_percentiles
from funnelwright.operators import selection, skew
from funnelwright.operators.quantiles import (
    describe,
    interpolated_quantile,
    nearest_rank_quantile,
)
from funnelwright.operators.statistics import cohort_summary
from funnelwright.session import session_settings
from funnelwright.sources.schemas import RAW_SCHEMAS
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.datasets import day, make_dataframe, timestamp_at_day

FRACTIONS = [0, 0.001, 0.5, 0.9, 1]
QUANTILES = {
    f"q{i}": interpolated_quantile(fraction) for i, fraction in enumerate(FRACTIONS)
}


@pytest.fixture
def passes(monkeypatch):
    """Record the number of values remaining after each narrowing pass."""
    original, row_counts = selection._within, []
    monkeypatch.setattr(
        selection,
        "_within",
        lambda *dfs: row_counts.append(original(*dfs).count()) or original(*dfs),
    )
    return row_counts


@pytest.mark.parametrize(
    "broadcast_rows", [10_000, 0], ids=["few groups", "many groups"]
)
def test_edge_case_distributions_match_numpy(
    spark, monkeypatch, hot_keys_everywhere, passes, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    samplers = {
        "both signs": lambda: rng.choice(
            [rng.gauss(0, 1), rng.gauss(0, 1), 0.0, -0.0, None]
        ),
        "every magnitude": lambda: 2.0 ** rng.uniform(-1070, 1000),
        "adjacent doubles": lambda: 1e9 + rng.randrange(500) * math.ulp(1e9),
        "nested clusters": lambda: 1 + 2.0 ** -rng.uniform(8, 52),
        "one value": lambda: 0.1,
        None: lambda: rng.expovariate(1),
    }
    rows = [
        (name, sampler(), rng.randrange(4))
        for name, sampler in samplers.items()
        for _ in range(3_000)
    ]
    expected = {}
    for name in samplers:
        values = [
            value
            for group, value, n in rows
            if group == name and value is not None
            for _ in range(n)
        ]
        expected[name] = (
            len(values),
            *np.quantile(values, FRACTIONS),
            np.quantile(values, 0.37, method="inverted_cdf"),
        )
    df = make_dataframe(
        spark,
        "name string, value double, n long",
        [*rows, ("no values", None, 1), ("no values", 1.0, 0)],
    )
    summary_df = describe(
        df, ["name"], "value", "n", **QUANTILES, ranked=nearest_rank_quantile(0.37)
    ).drop("total")
    actual = {name: stats for name, *stats in collect_sorted_rows(summary_df)}
    assert actual.pop("no values") == [0, *[None] * 6]
    assert actual == {
        name: pytest.approx(stats, rel=1e-15, abs=0) for name, stats in expected.items()
    }
    assert 2 <= len(passes) <= 4


def test_compresses_million_distinct_values_to_few_thousand_bins(spark, passes):
    values_df = spark.range(1_000_001).selectExpr(
        "0 AS _group", "double(id * 7919 % 1000001) AS _value", "1L AS _rows"
    )
    histogram_df = selection.compress_histogram(values_df, [0.5])
    assert histogram_df.count() < 6_000 and passes[0] < 12_000
    assert histogram_df.where("_value <= 500000").agg(
        F.sum("_rows"), F.max("_value")
    ).first() == (500_001, 500_000)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [-(2**63), *range(2**63 - 9, 2**63)]),
        ("decimal(30, 25)", [1 + Decimal(step).scaleb(-25) for step in range(10)]),
        (
            "float",
            [
                -math.inf,
                0.0,
                1.0,
                1.0,
                1 + 2**-23,
                1 + 2**-22,
                2.0,
                3e38 // 2**104 * 2**104,
                math.inf,
                math.inf,
            ],
        ),
    ],
)
def test_preserves_precision_of_wide_numeric_types(spark, kind, values):
    df = make_dataframe(spark, f"value {kind}", [(value,) for value in values])
    quantiles = describe(
        df, [], "value", fifth=nearest_rank_quantile(0.5), last=nearest_rank_quantile(1)
    ).first()
    assert (quantiles.fifth, quantiles.last) == (values[4], values[-1])


def test_cohort_summary_of_continuous_values(spark, passes):
    values = np.random.default_rng(1).lognormal(size=20_000)
    df = make_dataframe(spark, "place int, value double", enumerate(values.tolist()))
    expected = [
        stat
        for cohort in np.split(values, [5_000])
        for stat in (len(cohort), np.median(cohort), cohort.mean())
    ]
    assert_rows_equal(cohort_summary(df, "value", F.col("place") < 5_000), [expected])
    assert 0 < passes[0] < 500


def test_entry_delay_percentiles_match_hand_computed_values(spark):
    # Daylight saving time starts on day 69 in this time zone: clocks skip from 2:00 to 3:00.
    entries = [(1, 7, 69, 2.5), (2, 7, 69, 26.0), (2, 7, 69, 26.0)]
    entries += [(3, 8, 0, -0.25), (4, None, 0, 10.0), (5, 7, None, 1.0)]
    events = [
        (
            event_id,
            1,
            None,
            None if days is None else day(days),
            recruiter_id,
            None,
            None,
            timestamp_at_day((days or 0) + hours / 24),
        )
        for event_id, recruiter_id, days, hours in entries
    ]
    events = make_dataframe(spark, RAW_SCHEMAS["stage_events"], events)
    recruiters = [(7, "Kim", "Tech")]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows_equal(
            entry_delay_percentiles(
                events, make_dataframe(spark, RAW_SCHEMAS["recruiters"], recruiters)
            ),
            [
                ("all", None, 4, 9.5625, 6.25, 21.2, 25.52),
                ("team", "Tech", 2, 14.25, 14.25, 23.65, 25.765),
                ("team", None, 2, 4.875, 4.875, 8.975, 9.8975),
            ],
        )
