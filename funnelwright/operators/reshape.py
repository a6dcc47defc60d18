"""Helpers for combining, splitting and aggregating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.functions.numbers import as_column


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it can be eliminated."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum every other column."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )


def split_by_range(
    df: DataFrame, split_col: Column, num_splits: int
) -> list[DataFrame]:
    """Split `df` into `num_splits` equal-width ranges of `split_col`, a non-null integer or timestamp.

    Returns an empty list if `df` is empty.
    """
    bounds_df = df.agg(F.min(split_col), F.max(split_col))
    low, high = bounds_df.first()
    if low is None:
        return []
    upper_bounds = [
        low + (high - low) * i // num_splits for i in range(1, num_splits + 1)
    ]
    bound_filters = [
        split_col <= F.lit(str(bound)).cast(bounds_df.schema[0].dataType)
        for bound in upper_bounds
    ]
    return [
        df.where(upper & ~lower)
        for lower, upper in pairwise([F.lit(False), *bound_filters])
    ]


def digests(df: DataFrame, date_col: Column) -> dict[date, str]:
    """Return the row count and an order-independent checksum for each date."""
    checksum = F.sum(
        F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28)")
    )
    daily_digests = df.groupBy(date_col).agg(F.concat_ws(":", F.count("*"), checksum))
    return dict(daily_digests.collect())


def metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute several aggregates in one pass over `df` and return them as `(metric, value)` rows."""
    wide_df = df.agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    return wide_df.unpivot([], list(aggregates), "metric", "value")


def row_counts(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return one row per DataFrame, with its name in `label_col` and its `row_count`."""
    return union_by_name(
        df.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def column_called(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots or backticks that a file header may contain."""
    return F.col("`{}`".format(name.replace("`", "``")))


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` and `struct`."""
    return [as_column(column).alias(name) for name, column in columns.items()]
