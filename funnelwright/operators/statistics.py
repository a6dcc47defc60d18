"""Hypothesis tests implemented as aggregations: each statistic is derived from a few sums computed on the executors.

`by` lists the grouping columns; a test runs once per group. `weight` names a frequency weight column for
pre-aggregated input. Undefined statistics are returned as null, never as NaN or an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelwright.functions.distributions import (
    chi_square_p_value,
    normal_p_value,
    student_t_p_value,
)
from funnelwright.functions.numbers import as_column, clip_lower, snap_to_zero, total
from funnelwright.operators.quantiles import MEDIAN, describe
from funnelwright.operators.reshape import alias_columns, union_by_name
from funnelwright.operators.sequences import Sequences, prefix_max, prefix_sum
from funnelwright.operators.skew import COPIES_COL, MAX_BROADCAST_ROWS, HotKeys
from funnelwright.workspace import materialize

ALPHA = 0.05
WEAK_CORRELATION = 0.3

_LABELS_PER_BLOCK = 100


class _Moments(NamedTuple):
    """The count, sum and sum of squares of a sample. Integer sums are exact, so samples can be subtracted.

    Values are shifted by the `_origin` column from `_centred_histogram` to avoid catastrophic cancellation when large
    values are squared.
    """

    n: Column
    total: Column
    squares: Column

    @staticmethod
    def aggregate(count_col: str, condition: Column) -> Column:
        """Sum the moments of the `_centred_histogram` rows (or their partial sums) that match `condition`."""
        source_cols = {"n": count_col, "total": "_offsets", "squares": "_squares"}
        return F.struct(
            *(
                total(F.when(condition, F.col(source))).alias(name)
                for name, source in source_cols.items()
            )
        )

    @classmethod
    def of(cls, column: str) -> _Moments:
        return cls(*[F.col(column)[name] for name in cls._fields])

    def without(self, subset: _Moments) -> _Moments:
        return _Moments(
            *[moment - subset_moment for moment, subset_moment in zip(self, subset)]
        )

    def offset(self) -> Column:
        return F.try_divide(self.total, self.n)

    def mean(self) -> Column:
        return F.try_divide(self.total + self.n * F.col("_origin"), self.n)

    def squared_deviations(self) -> Column:
        return F.try_divide(self.n * self.squares - self.total * self.total, self.n)


def _weight_or_one(weight: Column | str | None) -> Column:
    return F.lit(1) if weight is None else as_column(weight)


def _centred_histogram(
    df: DataFrame, value: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    """Return the `_count` of each `value` per group, with the global minimum as `_origin` and the moments about it.

    The origin reuses the shuffled counts, so `df` is computed only once.
    """
    count = F.col("_count")
    histogram_df = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(total(_weight_or_one(weight)).alias("_count"))
    )
    origin = histogram_df.agg(
        F.min(F.when(count > 0, F.col(value))).cast("double")
    ).scalar()
    offset = F.col(value).cast("double") - F.col("_origin")
    return histogram_df.withColumn("_origin", origin).withColumns(
        {"_offsets": offset * count, "_squares": offset**2 * count}
    )


def _with_pooled_ttest(df: DataFrame, first: _Moments, second: _Moments) -> DataFrame:
    """Add `dof`, `t_statistic` and `p_value` for a pooled-variance Student's t-test of `first` minus `second`."""
    dof = first.n + second.n - 2
    variance = F.try_divide(
        first.squared_deviations() + second.squared_deviations(), dof
    )
    standard_error = F.sqrt(
        F.try_divide(variance, first.n) + F.try_divide(variance, second.n)
    )
    t = F.when(
        variance > 0, F.try_divide(first.offset() - second.offset(), standard_error)
    )
    result_df = df.withColumns({"dof": dof, "t_statistic": t})
    return result_df.withColumn(
        "p_value", student_t_p_value(F.col("t_statistic"), F.col("dof"))
    )


def two_sample_ttest(
    df: DataFrame,
    value: str,
    in_cohort: Column,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the `cohort_summary` columns plus a two-sided pooled-variance t-test of the cohort against the rest."""
    keys = [*by, "_member"]
    is_member = F.col("_member")
    histogram_df = _centred_histogram(
        df.withColumn("_member", F.coalesce(in_cohort, F.lit(False))),
        value,
        keys,
        weight,
    )
    stats_df = describe(
        histogram_df,
        [*keys, "_origin"],
        value,
        "_count",
        sums=["_offsets", "_squares"],
        _median=MEDIAN,
    )
    agg_exprs, summary_cols = [], []
    for sample, in_sample in {"cohort": is_member, "rest": ~is_member}.items():
        agg_exprs.append(_Moments.aggregate("n", in_sample).alias(sample))
        agg_exprs.append(
            F.max(F.when(in_sample, F.col("_median"))).alias(f"{sample}_median")
        )
        moments = _Moments.of(sample)
        summary_cols += [
            moments.n.alias(f"{sample}_n"),
            f"{sample}_median",
            moments.mean().alias(f"{sample}_mean"),
        ]
    groups_df = stats_df.groupBy(*by).agg(F.max("_origin").alias("_origin"), *agg_exprs)
    result_df = _with_pooled_ttest(
        groups_df, _Moments.of("cohort"), _Moments.of("rest")
    )
    return result_df.select(*by, *summary_cols, "t_statistic", "dof", "p_value")


def cohort_summary(
    df: DataFrame,
    value: str,
    in_cohort: Column,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count, median and mean of `value` for a cohort and the rest. A null `in_cohort` counts as false."""
    return two_sample_ttest(df, value, in_cohort, by, weight).drop(
        "t_statistic", "dof", "p_value"
    )


def segment_vs_rest_ttest(
    df: DataFrame, value: str, segment: str, weight: str | None = None
) -> DataFrame:
    """Run a one-vs-rest t-test per segment. The rest's moments are the overall moments minus the segment's.

    Returns `n`, `mean`, `rest_n`, `rest_mean`, `t_statistic`, `dof` and `p_value`. Rows with a null segment are
    included in the rest for every segment, but are not tested themselves.
    """
    moment_exprs = alias_columns(
        _origin=F.max("_origin"), own=_Moments.aggregate("_count", F.lit(True))
    )
    histogram_df = _centred_histogram(df, value, [segment], weight)
    segments_df = materialize(
        histogram_df.groupBy(segment).agg(*moment_exprs), "segment-moments"
    )
    segment_moments = _Moments.of("own")
    overall_df = segments_df.select(
        F.struct(
            *[
                F.sum(moment).alias(name)
                for name, moment in segment_moments._asdict().items()
            ]
        )
    )
    rest_moments = _Moments.of("overall").without(segment_moments)
    result_df = _with_pooled_ttest(
        segments_df.where(F.col(segment).isNotNull()).withColumn(
            "overall", overall_df.scalar()
        ),
        segment_moments,
        rest_moments,
    )
    summary_cols = alias_columns(
        n=segment_moments.n,
        mean=segment_moments.mean(),
        rest_n=rest_moments.n,
        rest_mean=rest_moments.mean(),
    )
    return result_df.select(segment, *summary_cols, "t_statistic", "dof", "p_value")


def rank_sum_test(
    df: DataFrame,
    value: str,
    in_cohort: Column,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Run a Mann-Whitney U test of a cohort against the rest. Use it when outliers would distort a t-test.

    Returns each sample's count and median, `chance_larger` (the probability that a cohort value exceeds a value from
    the rest, with ties counted as half), the tie-corrected `z_score` and a two-sided `p_value`. Values may be
    continuous, because the ranking of a large group is distributed across tasks.
    """
    is_member = F.coalesce(in_cohort, F.lit(False))
    count_exprs = alias_columns(
        _cohort=total(F.when(is_member, _weight_or_one(weight))),
        _rest=total(F.when(~is_member, _weight_or_one(weight))),
    )
    histogram_df = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).alias("_value"))
        .agg(*count_exprs)
    )
    histogram_df = materialize(
        histogram_df.repartitionByRange(*by, "_value").withColumn(
            "_slice", F.spark_partition_id()
        ),
        "rank-bars",
    )

    unpivoted_df = histogram_df.unpivot(
        [*by, "_value"], ["_cohort", "_rest"], "_side", "_height"
    )
    stats_df = describe(
        unpivoted_df, [*by, "_side"], "_value", "_height", _median=MEDIAN
    )
    summary_exprs = {}
    for sample in "cohort", "rest":
        in_sample = F.col("_side") == f"_{sample}"
        summary_exprs[f"{sample}_n"] = total(F.when(in_sample, F.col("n")))
        summary_exprs[f"{sample}_median"] = F.max(F.when(in_sample, F.col("_median")))
    rank_exprs = alias_columns(wins=F.sum("_wins"), cubed_ties=F.sum("_cubed_ties"))
    groups_df = (
        union_by_name([stats_df, _rank_stats_by_slice(histogram_df, by)])
        .groupBy(*by)
        .agg(*alias_columns(**summary_exprs), *rank_exprs)
    )

    cohort_n = F.col("cohort_n").cast("double")
    rest_n = F.col("rest_n")
    n = cohort_n + rest_n
    num_pairs = cohort_n * rest_n
    variance = F.try_divide(num_pairs * (n**3 - F.col("cubed_ties")), 12 * n * (n - 1))
    z_score = F.when(variance > 0, (F.col("wins") - num_pairs / 2) / F.sqrt(variance))
    result_df = groups_df.select(
        *by,
        *summary_exprs,
        *alias_columns(chance_larger=F.try_divide("wins", num_pairs), z_score=z_score),
    )
    return result_df.withColumn("p_value", normal_p_value(F.col("z_score")))


def _rank_stats_by_slice(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the cohort's partial U statistic and the sum of cubed tie counts per group and range partition (`_slice`).

    A cohort value outranks the lower non-cohort values in its own partition, which are ranked within a single task,
    and all non-cohort values in earlier partitions, for which only the counts are needed.
    """
    cohort_count = F.col("_cohort").cast("double")
    rest_count = F.col("_rest")
    outranked_count = (
        F.sum(rest_count).over(Window.partitionBy(*by, "_slice").orderBy("_value"))
        - rest_count / 2
    )
    agg_exprs = alias_columns(
        _cohort=F.sum(cohort_count),
        _rest=F.sum(rest_count),
        _wins=F.sum(cohort_count * F.col("_outranked")),
        _cubed_ties=F.sum((cohort_count + rest_count) ** 3),
    )
    slices_df = (
        histogram_df.withColumn("_outranked", outranked_count)
        .groupBy(*by, "_slice")
        .agg(*agg_exprs)
    )
    preceding_rest_count = (
        F.sum(rest_count).over(Window.partitionBy(*by).orderBy("_slice")) - rest_count
    )
    return slices_df.withColumn(
        "_wins", F.col("_wins") + cohort_count * preceding_rest_count
    )


def _observed_cells(
    df: DataFrame, row: str, column: str, by: Sequence[str], weight: str | None
) -> DataFrame:
    labelled_df = df.dropna(subset=[row, column])
    return labelled_df.groupBy(*by, row, column).agg(
        total(_weight_or_one(weight)).alias("observed")
    )


def expected_frequencies(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return `observed` and `expected` counts for every cell of the `row` by `column` table, including empty cells.

    Column labels are batched into arrays of bounded size, joined to each row label and then exploded. Both margins can
    have high cardinality, and the cost is proportional to the output size. Null labels are excluded.
    """
    # A struct key makes the joins null-safe, so groups with a null `by` value are not dropped.
    group_key = F.struct(F.lit(True).alias("_any"), *by)
    cells_df = materialize(
        _observed_cells(df, row, column, by, weight).withColumn("_table", group_key),
        "observed-cells",
    )
    row_totals_df = cells_df.groupBy("_table", *by, row).agg(
        F.sum("observed").cast("double").alias("row_total")
    )
    column_totals_df = cells_df.groupBy("_table", column).agg(
        F.sum("observed").alias("column_total")
    )
    num_labels, max_group_labels = (
        column_totals_df.groupBy("_table")
        .count()
        .agg(total("count"), F.max("count"))
        .first()
    )

    num_blocks = (max_group_labels or 0) // _LABELS_PER_BLOCK + 1
    blocks_df = (
        column_totals_df.groupBy(
            "_table", F.pmod(F.hash(column), F.lit(num_blocks)).alias("block")
        )
        .agg(
            *alias_columns(
                labels=F.collect_list(F.struct(column, "column_total")),
                n=F.sum("column_total"),
            )
        )
        .withColumn("n", F.sum("n").over(Window.partitionBy("_table")))
    )
    grid_df = (
        row_totals_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .join(
            F.broadcast(blocks_df) if num_labels <= MAX_BROADCAST_ROWS else blocks_df,
            ["_table", "block"],
        )
        .select(*row_totals_df.columns, "n", F.inline("labels"))
    )
    expected = F.col("row_total") * F.col("column_total") / F.col("n")
    return grid_df.join(cells_df.drop(*by), ["_table", row, column], "left").select(
        *by,
        row,
        column,
        *alias_columns(observed=F.coalesce("observed", F.lit(0)), expected=expected),
    )


def contingency_table(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the `observed` count for every pair of row and column labels, with 0 for pairs that never occur."""
    return expected_frequencies(df, row, column, by, weight).drop("expected")


def chi_square_test(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    correction: bool = True,
) -> DataFrame:
    """Run a chi-square test of independence on two categorical columns. Returns `n`, `chi_square`, `dof` and `p_value`.

    Empty cells are accounted for without being generated, because the statistic equals n * (sum(O^2 / (R * C)) - 1)
    over the non-empty cells, where R and C are a cell's marginal totals. `correction` applies Yates' continuity
    correction to 2x2 tables.
    """
    observed = F.col("observed").cast("double")
    row_window = Window.partitionBy(*by, row)
    cells_df = _observed_cells(df, row, column, by, weight).withColumns(
        {
            "row_total": F.sum(observed).over(row_window),
            "opens_row": F.col(column) == F.min(column).over(row_window),
        }
    )
    column_stats_df = cells_df.groupBy(*by, column).agg(
        F.sum("observed").alias("column_total"),
        (F.sum(observed * observed / F.col("row_total")) / F.sum(observed)).alias(
            "association"
        ),
        F.count_if("opens_row").alias("row_labels"),
        F.max("row_total").alias("row_total"),
    )
    table_stats_df = column_stats_df.groupBy(*by).agg(
        total("column_total").alias("n"),
        (F.sum("column_total") * clip_lower(F.sum("association") - 1, 0)).alias(
            "uncorrected"
        ),
        ((F.sum("row_labels") - 1) * (F.count("*") - 1)).alias("dof"),
        F.max("row_total").alias("row_total"),
        F.max("column_total").alias("column_total"),
    )
    dof = F.col("dof")
    uncorrected = F.col("uncorrected")
    scale = _two_by_two_scale(F.col("n"), F.col("row_total"), F.col("column_total"))
    corrected = (
        _yates_chi_square(F.sqrt(F.try_divide(uncorrected, scale)), scale)
        if correction
        else uncorrected
    )
    statistic = F.when(dof == 0, 0.0).when(dof == 1, corrected).otherwise(uncorrected)
    result_df = table_stats_df.select(
        *by, "n", snap_to_zero(statistic).alias("chi_square"), "dof"
    )
    return result_df.withColumn("p_value", chi_square_p_value(F.col("chi_square"), dof))


def two_proportion_chi_square(
    successes: Column, trials: Column, other_successes: Column, other_trials: Column
) -> Column:
    """Return Yates' chi-square statistic for the difference of two proportions, or 0 if all or no trials succeed."""
    n = trials + other_trials
    total_successes = successes + other_successes
    deviation = F.abs(
        successes - F.try_divide(trials.cast("double") * total_successes, n)
    )
    return F.coalesce(
        _yates_chi_square(deviation, _two_by_two_scale(n, trials, total_successes)),
        F.lit(0.0),
    )


def _two_by_two_scale(n: Column, row_total: Column, column_total: Column) -> Column:
    """Return the sum of 1 / expected over a 2x2 table, whose cells all have the same absolute deviation."""
    n = n.cast("double")
    return F.try_divide(
        n * n * n, (n - row_total) * row_total * (n - column_total) * column_total
    )


def _yates_chi_square(deviation: Column, scale: Column) -> Column:
    return clip_lower(deviation - 0.5, 0) ** 2 * scale


def correlation(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of complete pairs `n` and Pearson's `r`, which is null if either column is constant."""
    is_complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    x_value = F.when(is_complete, F.col(x).cast("double"))
    y_value = F.when(is_complete, F.col(y).cast("double"))
    has_variance = (F.min(x_value) < F.max(x_value)) & (F.min(y_value) < F.max(y_value))
    r = F.try_divide(
        F.covar_pop(x_value, y_value), F.stddev_pop(x_value) * F.stddev_pop(y_value)
    )
    clamped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return df.groupBy(*by).agg(
        F.count_if(is_complete).alias("n"),
        F.when(has_variance, snap_to_zero(clamped_r)).alias("r"),
    )


def pearson_test(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the `correlation` columns plus `dof` and a two-sided `p_value`.

    Two points always fit a line exactly, so their p-value is 1.
    """
    r, dof = F.col("r"), F.col("n") - 2
    t = r * F.sqrt(F.try_divide(dof, 1 - r * r))
    p_value = (
        F.when(dof == 0, 1.0)
        .when(F.abs(r) == 1, 0.0)
        .otherwise(student_t_p_value(t, dof))
    )
    return correlation(df, x, y, by).withColumns(
        {"dof": dof, "p_value": F.when(r.isNotNull(), p_value)}
    )


def with_q_values(results_df: DataFrame) -> DataFrame:
    """Add `q_value`, the Benjamini-Hochberg adjustment of the non-null values of `p_value`.

    Ranks and the running minimum require a global ordering, so the p-values are treated as a single sequence and
    processed with a distributed prefix scan.
    """
    results_df = materialize(results_df, "p-values")
    non_null_df = results_df.where(F.col("p_value").isNotNull())
    num_tests = non_null_df.count()
    sequence_df = non_null_df.select(
        F.lit(0).alias("family"), (-F.col("p_value")).alias("position"), "p_value"
    )
    scaled_p_value = F.col("p_value") * num_tests / (num_tests - F.col("larger"))
    adjusted_df = (
        Sequences.of(
            sequence_df,
            "family",
            ["position"],
            hot=HotKeys(results_df.sparkSession.range(1), 1),
        )
        .scan(larger=prefix_sum(COPIES_COL))
        .scan(negated_minimum=prefix_max(-scaled_p_value))
        .rows()
        .select(
            "p_value",
            F.least(scaled_p_value, -F.col("negated_minimum")).alias("q_value"),
        )
    )
    return results_df.join(adjusted_df, "p_value", "left").select(
        *results_df.columns, "q_value"
    )


def is_significant(p_value: Column | str, alpha: float = ALPHA) -> Column:
    """Return whether `p_value` is strictly below `alpha`. A null p-value is not significant."""
    return F.coalesce(as_column(p_value) < alpha, F.lit(False))


def classify_results(
    results_df: DataFrame,
    alpha: float = ALPHA,
    weak_threshold: float = WEAK_CORRELATION,
) -> DataFrame:
    """Add `significant` and, if there is a correlation `r`, its `direction`. Then round `p_value` to six decimals."""
    if "r" in results_df.columns:
        direction = (
            F.when(F.col("r") < -weak_threshold, "negative")
            .when(F.col("r") > weak_threshold, "positive")
            .otherwise("weak")
        )
        results_df = results_df.withColumn("direction", direction)
    return results_df.withColumns(
        {
            "significant": is_significant("p_value", alpha),
            "p_value": F.round("p_value", 6),
        }
    )
