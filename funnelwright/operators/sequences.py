"""Skew-tolerant window functions over ordered sequences of any length.

A standard window sends all rows for a key to one task. Here only non-hot keys take that path. Rows with hot keys are
range-partitioned into consecutive slices that are scanned independently, and values carried across slice boundaries
are computed from one summary row per slice. Both paths give the same result.

    steps = Sequences.of(clicks, "user", ["time"]).scan(next_time=lead_scan("time")).rows()
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelwright.functions.numbers import as_column
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import (
    COPIES_COL,
    HotKeys,
    with_unit_counts,
    deduplicate_with_counts,
    hot_keys,
    repartition_by_row_count,
    get_num_salt_buckets,
    get_rows_per_task,
)
from funnelwright.workspace import materialize

_SLICE_COL = "_slice"

# An aggregate function that takes a value and the row's sort key within its sequence.
OrderedAggregate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class WindowScan:
    """A window function over `value` that produces a result for every row.

    On a sliced sequence, `over` runs twice: within each slice, and across slices after `summarise` has reduced each
    one to a single value. `stitch` merges the two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: OrderedAggregate
    stitch: Callable[[Column, Column, WindowSpec], Column]


def lead_scan(value: Column | str) -> WindowScan:
    """Build a scan that returns `value` from the next row, or null for the last row."""
    return _offset_scan(value, F.lead, F.min_by)


def lag_scan(value: Column | str) -> WindowScan:
    """Build a scan that returns `value` from the previous row, or null for the first row."""
    return _offset_scan(value, F.lag, F.max_by)


def prefix_max(value: Column | str) -> WindowScan:
    """Build a scan that returns the maximum non-null `value` over preceding rows, or null if there is none."""
    return _prefix_scan(value, F.max, F.greatest, initial=None)


def prefix_sum(value: Column | str) -> WindowScan:
    """Build a scan that returns the sum of `value` over preceding rows, or 0 for the first row."""
    return _prefix_scan(value, F.sum, add, initial=0)


def _offset_scan(
    value: Column | str,
    offset_fn: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowScan:
    def merge(
        within_slice: Column, across_slices: Column, window: WindowSpec
    ) -> Column:
        is_boundary = offset_fn(_SLICE_COL).over(window).isNull()
        return F.when(is_boundary, across_slices).otherwise(within_slice)

    return WindowScan(
        as_column(value),
        lambda col, window: offset_fn(col).over(window),
        boundary_agg,
        merge,
    )


def _prefix_scan(
    value: Column | str,
    aggregate: Callable[..., Column],
    combine: Callable[..., Column],
    initial: Any,
) -> WindowScan:
    def aggregate_preceding(col: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            aggregate(col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(initial),
        )

    return WindowScan(
        as_column(value),
        aggregate_preceding,
        lambda col, _: aggregate(col),
        lambda within_slice, across_slices, _: combine(within_slice, across_slices),
    )


@dataclass(frozen=True)
class Fold:
    """An ordered aggregate of `value` that can be reapplied to merge the partial results of consecutive slices."""

    value: Column
    aggregate: OrderedAggregate


def last(value: Column | str) -> Fold:
    """Build a fold that returns `value` from the last row."""
    return Fold(as_column(value), F.max_by)


def sum_fold(value: Column | str) -> Fold:
    """Build a fold that sums `value`."""
    return Fold(as_column(value), lambda col, _: F.sum(col))


def concat_fold(text: Column | str, separator: str) -> Fold:
    """Build a fold that joins non-null `text` values in order with `separator`, or returns null if there are none."""

    def concat_in_order(col: Column, sort_key: Column) -> Column:
        sorted_items = F.sort_array(
            F.collect_list(F.struct(*alias_columns(position=sort_key, item=col)))
        )
        return F.when(F.count(col) > 0, F.array_join(sorted_items["item"], separator))

    return Fold(as_column(text), concat_in_order)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped into one sequence per `key`, sorted ascending by the `order` columns with nulls first."""

    key: str
    order: tuple[str, ...]
    hot: HotKeys
    _whole: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_cols: Sequence[str],
        hot: HotKeys | None = None,
        distinct: bool = True,
    ) -> Sequences:
        """Build sequences from `df`, dropping rows with a null key.

        Rows with the same key and order values must be exact duplicates. They are collapsed into one row and counted in
        `copies`. If `distinct` is false, only hot keys are deduplicated, which avoids a window over all other rows.

        Select the needed columns first. Runs a job to detect hot keys unless `hot` is given, and materializes their
        rows. The remaining rows are repartitioned according to their count, unless the table is bucketed by `key`.
        """
        df = df.where(F.col(key).isNotNull())
        hot = hot_keys(df, key) if hot is None else hot
        non_hot_df, hot_df = hot.split(df, key) if hot else (df, None)
        if hot.other_rows > get_rows_per_task(df) and not _is_bucketed(df, key):
            non_hot_df = repartition_by_row_count(non_hot_df, key, hot.other_rows)
        unsliced_df = (
            _collapse_duplicates(non_hot_df, key, order_cols)
            if distinct
            else with_unit_counts(non_hot_df)
        )
        return cls(
            key,
            tuple(order_cols),
            hot,
            unsliced_df,
            _range_partition(hot_df, key, order_cols) if hot else None,
        )

    def scan(self, **scans: WindowScan) -> Sequences:
        """Add one column per scan, named after its keyword."""
        window = Window.partitionBy(self.key).orderBy(*self.order)
        columns = {name: scan.over(scan.value, window) for name, scan in scans.items()}
        return self._apply(
            lambda df: df.withColumns(columns), lambda df: self._scan_slices(df, scans)
        )

    def where(self, condition: Column) -> Sequences:
        """Filter rows by `condition`. Subsequent scans see only the matching rows."""
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def lookup(self, dimension: DataFrame, how: str = "left") -> Sequences:
        """Join to a dimension table with at most one row per key. Only its hot-key rows are broadcast."""
        return self._apply(
            lambda df: df.join(dimension, self.key, how),
            lambda df: df.join(
                self.hot.sized(self.hot.split(dimension, self.key)[1]), self.key, how
            ),
        )

    def rows(self) -> DataFrame:
        """Return all rows, in no particular order."""
        return (
            self._whole
            if self._sliced is None
            else self._whole.unionByName(self._sliced.drop(_SLICE_COL))
        )

    def fold(self, **folds: Fold) -> DataFrame:
        """Aggregate to one row per key, with one column per fold, named after its keyword."""
        non_hot_result = _aggregate_in_order(self._whole, [self.key], self.order, folds)
        if self._sliced is None:
            return non_hot_result
        per_slice = _aggregate_in_order(
            self._spread(self._sliced), [self.key, _SLICE_COL], self.order, folds
        )
        merge_folds = {
            name: Fold(F.col(name), fold.aggregate) for name, fold in folds.items()
        }
        return non_hot_result.unionByName(
            _aggregate_in_order(per_slice, [self.key], [_SLICE_COL], merge_folds)
        )

    def _apply(
        self,
        unsliced_fn: Callable[[DataFrame], DataFrame],
        sliced_fn: Callable[[DataFrame], DataFrame],
    ) -> Sequences:
        sliced_df = None if self._sliced is None else sliced_fn(self._sliced)
        return replace(self, _whole=unsliced_fn(self._whole), _sliced=sliced_df)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition by slice. Sorted rows compress so well that AQE would otherwise coalesce them into a few tasks."""
        return df.repartition(get_num_salt_buckets(df), self.key, _SLICE_COL)

    def _scan_slices(self, df: DataFrame, scans: Mapping[str, WindowScan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = df.groupBy(self.key, _SLICE_COL).agg(
            *[
                scan.summarise(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            ]
        )
        summary_window = Window.partitionBy(self.key).orderBy(_SLICE_COL)
        carry = F.struct(
            *[
                scan.over(F.col(name), summary_window).alias(name)
                for name, scan in scans.items()
            ]
        )
        # Slices are ranges of the sorted rows, so the summary count is at most the number of slices plus hot keys.
        carry_df = self.hot.sized(
            summaries.select(self.key, _SLICE_COL, carry.alias("_carry"))
        )
        slice_window = Window.partitionBy(self.key, _SLICE_COL).orderBy(*self.order)
        columns = {
            name: scan.stitch(
                scan.over(scan.value, slice_window), F.col("_carry")[name], slice_window
            )
            for name, scan in scans.items()
        }
        return (
            self._spread(df)
            .join(carry_df, [self.key, _SLICE_COL])
            .withColumns(columns)
            .drop("_carry")
        )


def _is_bucketed(df: DataFrame, key: str) -> bool:
    """Return whether `df` is bucketed by `key`, so that grouping by it needs no shuffle."""
    plan = df.groupBy(key).count()._jdf.queryExecution().simpleString()
    return "Bucketed: true" in plan and f"Exchange hashpartitioning({key}#" not in plan


def _aggregate_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    folds: Mapping[str, Fold],
) -> DataFrame:
    """Apply `folds` with `groupBy`. A window would copy a sequence's collected values onto each of its rows."""
    sort_key = F.struct(*order_cols)
    return df.groupBy(*keys).agg(
        *[
            fold.aggregate(fold.value, sort_key).alias(name)
            for name, fold in folds.items()
        ]
    )


def _collapse_duplicates(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Keep the last row of each run of duplicates, with its count. Subsequent scans reuse the same shuffle and sort."""
    window = Window.partitionBy(key).orderBy(*order_cols)
    duplicate_count = (F.row_number().over(window) - F.rank().over(window) + 1).cast(
        "long"
    )
    matches_next_row = reduce(
        and_,
        [
            F.lead(name).over(window).eqNullSafe(F.col(name))
            for name in (key, *order_cols)
        ],
    )
    return (
        df.withColumns({COPIES_COL: duplicate_count, "_repeated": matches_next_row})
        .where(~F.col("_repeated"))
        .drop("_repeated")
    )


def _range_partition(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate before the shuffle, then range-partition the rows into evenly sized, numbered slices.

    Range boundaries come from sampling, so the result is materialized: all downstream reads must see the same slices.
    """
    partitioned_df = deduplicate_with_counts(df).repartitionByRange(
        get_num_salt_buckets(df), key, *order_cols
    )
    return materialize(
        partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id()), "hot-sequences"
    )
