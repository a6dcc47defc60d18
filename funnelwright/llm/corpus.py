"""Shared Spark helpers: word splitting, deduplication by key, and materializing intermediate tables."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelwright.session import session_settings
from funnelwright.workspace import materialize

T = TypeVar("T")

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_VALUES_SETTING = "spark.funnelwright.maxBroadcastValues"
DEFAULT_BROADCAST_VALUES = 2_000_000

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split `text` into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per `key`, for operators that compare rows with each other.

    Rows with a null key are dropped. Rows that share a key are treated as duplicates, and the one with the greatest
    `order_by` value is kept. A first pass over the keys alone avoids shuffling full rows when there are no duplicates.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    window = Window.partitionBy(f"row.{key}").orderBy(
        F.desc(f"row.{order_by}"), F.to_json("row")
    )
    ranked_df = df.select(F.struct("*").alias("row")).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_df.where("place = 1").select("row.*")


def store(
    df: DataFrame,
    label: str,
    writer: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Materialize `df` to shared storage, return the stored copy, and clean up upstream shuffle files immediately.

    Spark knows the size of a materialized table, so it broadcasts one only if it is small. Otherwise adaptive query
    execution can split skewed join keys, which it can't do when one side comes directly from an aggregation.
    """
    with session_settings(df.sparkSession, _MATERIALIZE_CONF):
        return writer(df, label)


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Add a join hint to a materialized table of small fixed-size values that will be joined to texts.

    Tables with up to `spark.funnelwright.maxBroadcastValues` values are broadcast, which avoids shuffling the texts.
    Larger tables use a shuffle hash join, which still avoids sorting them. The result is the same either way.
    """
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_VALUES_SETTING, str(DEFAULT_BROADCAST_VALUES)
        )
    )
    num_values = (
        df.count()
        if values_per_row is None
        else df.agg(F.sum(values_per_row)).first()[0] or 0
    )
    return F.broadcast(df) if num_values <= threshold else df.hint("shuffle_hash")


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory(*args)` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain values of bounded size, such as the bytes of a model file.
    """
    broadcast_var = spark.sparkContext.broadcast({"ingredients": args})

    def get_or_create() -> T:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(*cache["ingredients"])
        return cache["built"]

    return get_or_create
