"""Survival curves and bootstrap confidence intervals for durations, both computed from per-group histograms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.operators.reshape import alias_columns


def survival_curve(
    df: DataFrame, duration_col: str, event_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the Kaplan-Meier estimate: `at_risk`, `exits` and `survival` at each duration with at least one exit.

    Rows where `event_col` is false are right-censored: they count as at risk up to their duration.
    """
    counts = df.groupBy(*by, duration_col).agg(
        *alias_columns(ending=F.count("*"), exits=F.count_if(event_col))
    )
    window = Window.partitionBy(*by)
    return (
        counts.withColumn(
            "at_risk", F.sum("ending").over(window.orderBy(F.desc(duration_col)))
        )
        .where(F.col("exits") > 0)
        .withColumn(
            "survival",
            F.product(1 - F.col("exits") / F.col("at_risk")).over(
                window.orderBy(duration_col)
            ),
        )
        .select(*by, duration_col, "at_risk", "exits", "survival")
    )


def bootstrap_mean(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    weight_col: str,
    seed: int,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute each group's count `n`, `mean`, and percentile bootstrap confidence interval (`ci_low`, `ci_high`).

    Sampling n of n values with replacement equals one multinomial draw over the group's histogram, so the cost of a
    resample depends on the number of distinct values rather than on n. This suits low-cardinality data like day counts.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def bootstrap_group(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by(value_col)
        values = histogram[value_col].to_numpy().astype(float)
        counts = histogram["n"].to_numpy()
        n = counts.sum()
        rng = np.random.default_rng(abs(histogram["seed"][0].as_py()))
        low, high = np.quantile(
            rng.multinomial(n, counts / n, size=num_resamples) @ values / n, quantiles
        )
        estimates = {
            "n": [n],
            "mean": [counts @ values / n],
            "ci_low": [low],
            "ci_high": [high],
        }
        return pa.table({**{name: histogram[name][:1] for name in by}, **estimates})

    histograms = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.sum(weight_col).alias("n"))
        .withColumn("seed", F.xxhash64(F.lit(seed), *by))
    )
    stats_schema = StructType.fromDDL(
        "n bigint, mean double, ci_low double, ci_high double"
    )
    return histograms.groupBy(*by).applyInArrow(
        bootstrap_group, StructType([*df.select(*by).schema, *stats_schema])
    )
