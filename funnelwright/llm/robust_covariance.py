"""Minimum covariance determinant (MCD) estimation for many groups at once, using only built-in Spark functions.

Implements the concentration algorithm of Rousseeuw and Van Driessen (1999) with two deterministic initializations. Each
step selects the rows closest to the current estimate and refits on them. Rows are never sorted or collected: each step
aggregates their moments into narrow distance bands and takes the closest bands, weighting the last one fractionally.

Each input row has a `vector` and a `noise` array with the measurement variance of each component. Each estimate has a
`center`, a row-major `covariance` matrix, and the `usual_noise` (geometric mean noise) of its `n` rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.llm.corpus import store
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import size_aware_lookup
from funnelwright.workspace import scratch_scope

_BANDS_PER_DOUBLING = 32

# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349

_ESTIMATE_COLUMNS = ("n", "usual_noise", "center", "covariance")


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Approximate the chi-square quantile for `dimensions` degrees of freedom (Wilson and Hilferty, 1931)."""
    return dimensions * _cube_root_of_chi_square(dimensions).inv_cdf(probability) ** 3


def fit_mcd(
    points: DataFrame,
    dimensions: int,
    support: float = 0.75,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an MCD estimate for each `cohort` in `points`, regardless of how few rows it has.

    The estimate describes the `support` fraction of the cohort with the smallest covariance determinant found.
    Iteration stops when no log-determinant changes by more than `tolerance`, or after `max_steps`.

    A constant dimension or too few rows would make the covariance singular, so it is regularized with the cohort's
    `usual_noise`, the geometric mean of its rows' noise: each variance is floored at that value, then increased by
    `dimensions / n` times that value.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1.")
    # Each step only streams narrow rows into small aggregates, so one task per core minimizes overhead.
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    not_converged = F.abs(F.col("previous") - F.col("log_determinant")) > tolerance
    with scratch_scope(points.sparkSession) as persist_result:
        points = points.coalesce(num_cores)
        estimates = store(
            _initial_estimates(points, dimensions).coalesce(num_cores), "covariances"
        )
        for _ in range(max_steps):
            estimates = store(
                _concentration_step(points, estimates, dimensions, support).coalesce(
                    num_cores
                ),
                "covariances",
            )
            if estimates.where(not_converged).isEmpty():
                break
        best = F.min_by(
            F.struct(*_ESTIMATE_COLUMNS), F.struct("log_determinant", "start")
        ).alias("best")
        best_estimates = (
            estimates.groupBy("cohort").agg(best).select("cohort", "best.*")
        )
        return store(best_estimates.coalesce(num_cores), "covariances", persist_result)


def shrink_estimates(
    estimates: DataFrame, parents: DataFrame, dimensions: int, prior_rows: float
) -> DataFrame:
    """Shrink each estimate toward its `parent` cohort in `parents`, weighted as `prior_rows` pseudo-observations.

    This is the posterior mean under a normal-inverse-Wishart prior. It interpolates smoothly between the parent's
    estimate, for a single-row cohort, and the cohort's own estimate, for a large one.
    """
    weight = f"(n / (n + {float(prior_rows)}D))"

    def weighted_mean_sql(name: str, index: int) -> str:
        return f"{weight} * {name}[{index}] + (1 - {weight}) * prior.{name}[{index}]"

    def cell_sql(i: int, j: int) -> str:
        center_shift = (
            f"(center[{i}] - prior.center[{i}]) * (center[{j}] - prior.center[{j}])"
        )
        return f"{weighted_mean_sql('covariance', i * dimensions + j)} + {weight} * (1 - {weight}) * {center_shift}"

    vectors = (
        f"{_sql_array(weighted_mean_sql(name, i) for i in range(dimensions))} AS {name}"
        for name in ("usual_noise", "center")
    )
    covariance = f"{_sql_array(cell_sql(i, j) for i, j in product(range(dimensions), repeat=2))} AS covariance"
    priors = parents.select(
        alias_columns(parent="cohort", prior=F.struct(*_ESTIMATE_COLUMNS))
    )
    return size_aware_lookup(estimates, priors, "parent", "inner").selectExpr(
        "cohort", "n", *vectors, covariance
    )


def with_precision(estimates: DataFrame, dimensions: int) -> DataFrame:
    """Add `precision` (the inverse covariance) and the covariance's `log_determinant`, using the sweep operator."""
    row = f"int(at div {dimensions})"
    column = f"at % {dimensions}"
    pivot = f"done.cells[k * {dimensions + 1}]"
    sweep_sql = f"""
        aggregate(
            sequence(0, {dimensions - 1}),
            named_struct('cells', covariance, 'log_determinant', 0D),
            (done, k) -> named_struct(
                'cells', transform(done.cells, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / cell
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - done.cells[{row} * {dimensions} + k] * done.cells[k * {dimensions} + {column}] / {pivot}
                END),
                'log_determinant', done.log_determinant + ln({pivot})))
    """
    output_cols = alias_columns(
        precision=F.transform("swept.cells", lambda cell: -cell),
        log_determinant="swept.log_determinant",
    )
    return (
        estimates.withColumn("swept", F.expr(sweep_sql))
        .select("*", *output_cols)
        .drop("swept")
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from `center` under `precision`."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}] * (vector[{i}] - center[{i}]) * (vector[{j}] - center[{j}])"
        for i, j in _upper_triangle_indices(dimensions)
    )
    return F.expr(" + ".join(terms))


def excess_noise(dimensions: int) -> Column:
    """Return the ratio of a row's `noise` to `usual_noise`, averaged over its components and floored at 1."""
    ratios = " + ".join(f"noise[{i}] / usual_noise[{i}]" for i in range(dimensions))
    return F.expr(f"greatest(1D, ({ratios}) / {dimensions})")


def _cube_root_of_chi_square(dimensions: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dimensions), math.sqrt(2 / (9 * dimensions)))


def _upper_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))


def _sql_array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _moment_expressions(dimensions: int) -> dict[str, str]:
    first_moments = {f"m_{i}": f"vector[{i}]" for i in range(dimensions)}
    return first_moments | {
        f"m_{i}_{j}": f"vector[{i}] * vector[{j}]"
        for i, j in _upper_triangle_indices(dimensions)
    }


def _mean_and_covariance_sql(dimensions: int, scale: float) -> tuple[str, str]:
    """Build SQL for the mean and the scaled covariance from the averages of `_moment_expressions`."""
    cells = (
        f"{scale}D * (m_{min(i, j)}_{max(i, j)} - m_{i} * m_{j})"
        for i, j in product(range(dimensions), repeat=2)
    )
    return _sql_array(f"m_{i}" for i in range(dimensions)), _sql_array(cells)


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Build two initial estimates per cohort: one from the mean and covariance, one from per-dimension median and IQR."""
    aggregations = {
        "n": "count(*)",
        "usual_noise": _sql_array(
            f"exp(avg(ln(noise[{i}])))" for i in range(dimensions)
        ),
        "q": _sql_array(
            f"percentile_approx(vector[{i}], array(0.25, 0.5, 0.75), 1000)"
            for i in range(dimensions)
        ),
        **{
            name: f"avg({term})"
            for name, term in _moment_expressions(dimensions).items()
        },
    }
    cohort_stats = points.groupBy("cohort").agg(
        *(F.expr(sql).alias(name) for name, sql in aggregations.items())
    )
    mean, covariance = _mean_and_covariance_sql(dimensions, 1.0)
    iqr_covariance = _sql_array(
        f"pow((q[{i}][2] - q[{i}][0]) / {_NORMAL_IQR}D, 2)" if i == j else "0D"
        for i, j in product(range(dimensions), repeat=2)
    )
    stack_sql = f"stack(2, 0, {mean}, {covariance}, 1, transform(q, own -> own[1]), {iqr_covariance})"
    estimates = cohort_stats.selectExpr(
        "cohort", "n", "usual_noise", f"{stack_sql} AS (start, center, covariance)"
    )
    return _regularise_covariance(estimates, dimensions)


def _concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support: float
) -> DataFrame:
    moments = _moment_expressions(dimensions)
    keys = ("cohort", "start", "n", "usual_noise", "previous")
    band = F.floor(
        _BANDS_PER_DOUBLING
        * F.log2(F.greatest(squared_mahalanobis_distance(dimensions), F.lit(1e-9)))
    ).alias("band")
    sums = (F.expr(f"sum({term}) AS {name}") for name, term in moments.items())
    current = estimates.withColumn("previous", F.col("log_determinant"))
    joined = size_aware_lookup(points.drop("noise"), current, "cohort", "inner")
    bands = joined.groupBy(*keys, band).agg(F.count("*").alias("members"), *sums)
    preceding_count = (
        "sum(members) OVER (PARTITION BY cohort, start ORDER BY band) - members"
    )
    weighted_bands = bands.selectExpr(
        "*",
        f"least(1D, greatest(0D, ({support}D * n - ({preceding_count})) / members)) AS share",
    )
    averages = (
        F.expr(f"sum(share * {name}) / sum(share * members) AS {name}")
        for name in moments
    )
    # The closest rows of a normal sample underestimate its covariance; the consistency factor corrects for this.
    cutoff = chi_square_quantile(support, dimensions)
    consistency_factor = support / _cube_root_of_chi_square(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )
    mean, covariance = _mean_and_covariance_sql(dimensions, consistency_factor)
    subset_moments = weighted_bands.groupBy(*keys).agg(*averages)
    return _regularise_covariance(
        subset_moments.selectExpr(
            *keys, f"{mean} AS center", f"{covariance} AS covariance"
        ),
        dimensions,
    )


def _regularise_covariance(estimates: DataFrame, dimensions: int) -> DataFrame:
    def cell_sql(i: int, j: int) -> str:
        raw_cell = f"covariance[{i * dimensions + j}]"
        return (
            f"greatest({raw_cell}, usual_noise[{i}]) + usual_noise[{i}] * {dimensions} / n"
            if i == j
            else raw_cell
        )

    covariance = F.expr(
        _sql_array(cell_sql(i, j) for i, j in product(range(dimensions), repeat=2))
    )
    return with_precision(estimates.withColumn("covariance", covariance), dimensions)
