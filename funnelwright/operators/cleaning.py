"""Data cleaning operators. They flag and label records, but never impute values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.functions.numbers import percent
from funnelwright.functions.text import LabelRule, standardize_label
from funnelwright.operators.reshape import alias_columns
from funnelwright.operators.skew import (
    COPIES_COL,
    HotKeys,
    deduplicate_with_counts,
    hot_keys,
    get_num_salt_buckets,
)

_MAX_COPIES_PER_CHUNK = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to `order_by`.

    Spark pushes the rank filter below the shuffle, so each input partition emits at most one row per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def dedup_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by `order_by`, nulls last. The remaining columns break ties deterministically."""
    return first_per_key(df, keys, _earliest_first_order(df, order_by))


def flag_duplicates(
    df: DataFrame, key: str, order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every row except the one that `dedup_earliest` keeps for each key."""
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy(key).orderBy(*_earliest_first_order(df, order_by))
        )
        > 1
    )
    hot = hot_keys(df, key)
    if not hot:
        return df.withColumn(flag_col, is_duplicate)
    cold_df, hot_df = hot.split(df, key)
    return cold_df.withColumn(flag_col, is_duplicate).unionByName(
        _flag_hot_key_duplicates(hot_df, hot, key, order_by, flag_col)
    )


def _flag_hot_key_duplicates(
    df: DataFrame, hot: HotKeys, key: str, order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag duplicates of hot keys by comparing each distinct row with the first row of its key.

    Identical rows are shuffled as counts, in chunks of bounded size, and expanded again afterwards.
    """
    row_struct = F.struct(*df.columns)
    copies = F.col(COPIES_COL)
    offset = F.col("_start")
    first_rows = hot.sized(
        dedup_earliest(df, [key], order_by).select(row_struct.alias("_first"))
    )
    return (
        deduplicate_with_counts(df)
        .withColumn(
            "_start",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_MAX_COPIES_PER_CHUNK))),
        )
        .repartition(get_num_salt_buckets(df), *df.columns, offset)
        .join(first_rows, F.col(key).eqNullSafe(F.col("_first")[key]))
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(offset, F.least(offset + _MAX_COPIES_PER_CHUNK, copies) - 1)
            ),
        )
        .select(
            *df.columns,
            ((F.col("_copy") > 0) | (row_struct != F.col("_first"))).alias(flag_col),
        )
    )


def _earliest_first_order(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in dict.fromkeys([*order_by, *df.columns])]


def standardise_labels(
    df: DataFrame, column: str, rules: Sequence[LabelRule], null_label: str = "Unknown"
) -> DataFrame:
    """Replace values that match `rules` with their canonical label, and trim all other values."""
    return df.withColumn(column, standardize_label(column, rules, null_label))


def flag_has_children(
    parent_df: DataFrame, child_df: DataFrame, key: str, flag_col: str = "has_events"
) -> DataFrame:
    """Add a non-null `flag_col` to `parent_df` indicating whether each row's key exists in `child_df`."""
    child_keys = child_df.select(key).distinct().withColumn("_present", F.lit(True))
    parent_cols = [name for name in parent_df.columns if name != flag_col]
    return parent_df.join(child_keys, key, "left").select(
        *parent_cols, F.col("_present").isNotNull().alias(flag_col)
    )


def fill_null_labels(
    df: DataFrame, column: str, label: str = "Not Provided"
) -> DataFrame:
    """Replace nulls in `column` with `label`."""
    return df.withColumn(column, F.coalesce(column, F.lit(label)))


def flag_date_inversion(
    df: DataFrame, start_col: str, end_col: str, flag_col: str
) -> DataFrame:
    """Flag rows whose end date is strictly before their start date. Rows with a null date are not flagged."""
    return df.withColumn(
        flag_col, F.coalesce(F.col(end_col) < F.col(start_col), F.lit(False))
    )


def missing_rate(
    df: DataFrame,
    column: str,
    scope: Column,
    breakdowns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Compute the null rate of `column` among the rows matching `scope`, for several breakdowns in one pass.

    `breakdowns` maps a name to its grouping columns. Each output row contains that name (`breakdown`), the group's null
    count (`nulls`), its in-scope row count (`in_scope`), its in-scope null count (`missing`), and `missing_pct`.
    """
    breakdowns = breakdowns or {"all": ()}
    keys = list(dict.fromkeys(key for group in breakdowns.values() for key in group))

    def is_grouped_by(group: Sequence[str]) -> Column:
        grouping_mask = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group
        )
        return F.grouping_id() == grouping_mask

    is_null = F.col(column).isNull()
    counts = alias_columns(
        nulls=F.count_if(is_null),
        in_scope=F.count_if(scope),
        missing=F.count_if(scope & is_null),
    )
    if keys and not df.isEmpty():
        label = F.coalesce(
            *[F.when(is_grouped_by(group), name) for name, group in breakdowns.items()]
        )
        counts_df = df.groupingSets(list(map(list, breakdowns.values())), *keys).agg(
            label.alias("breakdown"), *counts
        )
    else:
        # Unlike a grouping set, a global aggregate returns a row of zeros even for empty input.
        global_breakdowns = F.lit(
            [name for name, group in breakdowns.items() if not group]
        ).cast("array<string>")
        totals_df = df.agg(*[F.first(key).alias(key) for key in keys], *counts)
        counts_df = totals_df.withColumn("breakdown", F.explode(global_breakdowns))
    rate = percent("missing", "in_scope").alias("missing_pct")
    return counts_df.select("breakdown", *keys, "nulls", "in_scope", "missing", rate)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    serial: str | None = None,
    first_serial: int = 1,
) -> DataFrame:
    """Select and cast the columns of `schema`, in schema order. Values that can't be cast become null.

    Columns missing from `df` are filled from `defaults`, or with null. A missing `serial` column gets unique IDs
    starting at `first_serial`. The IDs have gaps and depend on the partitioning, so write them out before using them.
    """
    columns = {name: F.lit(value) for name, value in (defaults or {}).items()}
    if serial:
        columns[serial] = F.monotonically_increasing_id() + first_serial
    columns.update({name: F.col(name) for name in df.columns})
    return df.select(
        [
            columns.get(field.name, F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )
