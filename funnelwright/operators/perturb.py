"""Seeded fault injection on full-size tables, for testing a cleaning job against known defects.

Every random choice is a function of the seed and a key, so results are stable across retries and repartitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelwright.functions.draws import Distribution, integers, uniform
from funnelwright.operators.cleaning import dedup_earliest
from funnelwright.workspace import materialize, scratch_scope

_SAMPLING_BINS = 1 << 16


def assign_seeded_columns(
    df: DataFrame, key: str, distributions: Mapping[str, Distribution], seed: int
) -> DataFrame:
    """Add one independently sampled column per entry in `distributions`."""
    return df.withColumns(
        {
            name: distribution(uniform(key, name, seed))
            for name, distribution in distributions.items()
        }
    )


def sample_keys(df: DataFrame, key: str, n: int, salt: str, seed: int) -> DataFrame:
    """Uniformly sample exactly `n` distinct values of `key`, or all of them if there are fewer.

    Selects the keys with the lowest random values. A histogram locates the bin containing the cutoff, so only that bin
    is sorted, however large `n` is. The result is materialized, and Spark broadcasts it only if it is small.
    """
    random_value = uniform(key, salt, seed)
    bin_id = F.floor(random_value * _SAMPLING_BINS)
    with scratch_scope(df.sparkSession) as keep:
        keys = materialize(df.select(key).distinct(), "distinct-keys")
        histogram = (
            keys.groupBy(bin_id.alias("band"))
            .count()
            .toArrow()
            .sort_by("band")
            .to_pydict()
        )
        for current_bin, count in zip(histogram["band"], histogram["count"]):
            if count >= n:
                keys = keys.where(bin_id < current_bin).union(
                    keys.where(bin_id == current_bin)
                    .orderBy(random_value, key)
                    .limit(n)
                )
                break
            n -= count
        return keep(keys, "sampled-keys")


def sample_shifted_duplicates(
    df: DataFrame, key: str, date_col: str, n: int, seed: int, max_shift: int = 3
) -> DataFrame:
    """Sample `n` keys with a non-null date and return each one's earliest row, shifted 1 to `max_shift` days later."""
    dated_df = df.where(F.col(date_col).isNotNull())
    sampled_df = dated_df.join(
        sample_keys(dated_df, key, n, "duplicate", seed), key, "left_semi"
    )
    shift_days = integers(1, max_shift)(uniform(key, "shift", seed))
    return dedup_earliest(sampled_df, [key], [date_col]).withColumn(
        date_col, F.date_add(date_col, shift_days)
    )


def inject_duplicates(
    df: DataFrame, key: str, date_col: str, n: int, seed: int
) -> DataFrame:
    """Append the rows from `sample_shifted_duplicates` to `df`."""
    return df.unionByName(sample_shifted_duplicates(df, key, date_col, n, seed))


def inject_orphans(
    parent: DataFrame, child: DataFrame, key: str, n: int, seed: int
) -> DataFrame:
    """Sample `n` parents that have child rows and remove those rows from `child`."""
    eligible_keys = (
        parent.select(key).distinct().join(child.select(key).distinct(), key)
    )
    return child.join(
        sample_keys(eligible_keys, key, n, "orphan", seed), key, "left_anti"
    ).select(child.columns)


def inject_missing(
    df: DataFrame, key: str, column: str, rate: float, condition: Column, seed: int
) -> DataFrame:
    """Set `column` to null in a fraction `rate` of the rows matching `condition`. Sampling is by key, not by row."""
    should_nullify = condition & (uniform(key, "missing", seed) < rate)
    return df.withColumn(column, F.when(should_nullify, None).otherwise(F.col(column)))


def inject_swaps(
    df: DataFrame,
    key: str,
    first_col: str,
    second_col: str,
    rate: float,
    condition: Column,
    seed: int,
) -> DataFrame:
    """Swap the values of two columns in a fraction `rate` of the rows matching `condition`."""
    should_swap = condition & (uniform(key, "swap", seed) < rate)
    first = F.col(first_col)
    second = F.col(second_col)
    return df.withColumns(
        {
            first_col: F.when(should_swap, second).otherwise(first),
            second_col: F.when(should_swap, first).otherwise(second),
        }
    )
