"""Hot key detection and skew mitigation for joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.workspace import materialize

COPIES_COL = "copies"

HOT_KEY_ROWS_SETTING = "spark.funnelwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

TASK_ROWS_SETTING = "spark.funnelwright.taskRows"
DEFAULT_TASK_ROWS = 500_000

MAX_BROADCAST_ROWS = 10_000

# Hot keys are a single column, so their broadcast limit is higher than the limit for full rows.
_MAX_BROADCAST_KEYS = 1_000_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """A set of at most `count` hot keys, possibly including null, held in a single-column DataFrame. Falsy when empty.

    `other_rows` is the estimated number of rows with non-hot keys in the source table.
    """

    keys: DataFrame
    count: int
    other_rows: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def with_null(self) -> HotKeys:
        """Return a copy of the set that includes the null key."""
        null_key_df = self.keys.sparkSession.range(1).select(
            F.lit(None).cast(self.keys.schema[0].dataType)
        )
        return replace(
            self, keys=self.keys.dropna().union(null_key_df), count=self.count + 1
        )

    def sized(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to `rows` (about one row per hot key) if the key count is within the broadcast limit."""
        return F.broadcast(rows) if self.count <= _MAX_BROADCAST_KEYS else rows

    def mark(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a `_hot` flag to `rows`: true where `key` is in the set, null otherwise."""
        flags_df = self.sized(
            self.keys.toDF("_hot_key").withColumn("_hot", F.lit(True))
        )
        return rows.join(
            flags_df, F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        ).drop("_hot_key")

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (rows with non-hot keys, rows with hot keys)."""
        keys_df = self.sized(self.keys.toDF("_hot_key"))
        is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
        return rows.join(keys_df, is_hot, "left_anti"), rows.join(
            keys_df, is_hot, "left_semi"
        )


def hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find the values of `key`, including null, that have roughly `spark.funnelwright.hotKeyRows` rows or more.

    Hot keys are detected from a sample of the key column and materialized, with no cap on their number. They only
    affect the choice of query plan, never the query results.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = rows.select(key).sample(fraction=fraction, seed=0).groupBy(key).count()
    is_hot = F.col("count") >= threshold * fraction
    num_hot_keys, sampled_other_rows = counts_df.agg(
        F.count_if(is_hot), F.sum(F.when(~is_hot, F.col("count")))
    ).first()
    hot_keys_df = counts_df.where(is_hot).select(key)
    other_rows = round((sampled_other_rows or 0) / fraction)
    if not num_hot_keys:
        return HotKeys(hot_keys_df.limit(0), 0, other_rows)
    hot_keys_df = materialize(hot_keys_df, "hot-keys")
    return HotKeys(hot_keys_df, hot_keys_df.count(), other_rows)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count their occurrences in `copies`. Duplicates are pre-aggregated before the shuffle."""
    return rows.groupBy(rows.columns).agg(F.count("*").alias(COPIES_COL))


def with_unit_counts(rows: DataFrame) -> DataFrame:
    """Set `copies` to 1 on every row, matching the schema of `deduplicate_with_counts` without deduplicating."""
    return rows.withColumn(COPIES_COL, F.lit(1).cast("long"))


def deduplicate_hot_keys_with_counts(
    rows: DataFrame, key: str, hot: HotKeys
) -> DataFrame:
    """Apply `deduplicate_with_counts` to the `hot` keys only. Other rows are not shuffled and get `copies` = 1."""
    if not hot:
        return with_unit_counts(rows)
    non_hot_df, hot_df = hot.split(rows, key)
    return with_unit_counts(non_hot_df).unionByName(deduplicate_with_counts(hot_df))


def get_num_salt_buckets(rows: DataFrame) -> int:
    """Return the number of salt buckets per hot key: enough to use every shuffle partition and every core."""
    spark = rows.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )


def get_rows_per_task(rows: DataFrame) -> int:
    """Return the target number of rows per sort or aggregation task. This affects query plans, never results."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_by_row_count(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Repartition by `key` to at most about `get_rows_per_task` rows per partition, given the estimated row count `size`.

    Adaptive query execution (AQE) sizes tasks by compressed bytes, which can be a tenth of the memory that a sort or
    hash table needs, and it never creates more tasks than there are shuffle partitions. Handle hot keys beforehand.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(size / get_rows_per_task(rows)), num_cores), key
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame has at most `MAX_BROADCAST_ROWS` rows."""
    return len(rows.select(F.lit(1)).take(MAX_BROADCAST_ROWS + 1)) <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if `is_broadcastable` is true; otherwise let Spark choose the join strategy.

    Intended for low-cardinality join keys, where a shuffle would limit parallelism to the number of distinct keys.
    """
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join `facts` to a `dimension` with one or a few rows per join key (`key` plus `also_on`).

    AQE can't split a skewed join whose other side comes directly from an aggregation or a window, as most dimensions
    here do. Fact rows with hot keys are therefore salted with a hash of their values and source partition ID, and only
    the matching dimension rows are replicated for each salt. Pass `hot` if the hot keys are already known.
    """
    hot = hot_keys(facts, key) if hot is None else hot
    if not hot:
        return facts.join(dimension, [key, *also_on], how)
    is_hot = F.col("_hot")
    num_buckets = get_num_salt_buckets(facts)
    salt = F.when(
        is_hot,
        F.pmod(F.hash(F.spark_partition_id(), *facts.columns), F.lit(num_buckets)),
    ).otherwise(0)
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    salted_df = hot.mark(facts, key).withColumn("_salt", salt).drop("_hot")
    replicated_df = (
        hot.mark(dimension, key).withColumn("_salt", exploded_salt).drop("_hot")
    )
    return salted_df.join(replicated_df, [key, *also_on, "_salt"], how).drop("_salt")


def size_aware_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Use a broadcast join if the materialized `dimension` is small; otherwise fall back to `lookup`."""
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), [key, *also_on], how)
    return lookup(facts, dimension, key, how, also_on=also_on)
