"""Create and load Spark catalog tables with explicit schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.functions.periods import period_start
from funnelwright.operators.reshape import column_called, create_empty_df
from funnelwright.session import session_settings
from funnelwright.sources.paths import to_absolute_path, exists

MONTH, DELIVERY = "month", "delivery"

_OVERWRITE_MODE_SETTING = "spark.sql.sources.partitionOverwriteMode"


class BucketedLayout(NamedTuple):
    """Buckets a table by `key` into `number` buckets, so joins, aggregations and windows on that key avoid a shuffle."""

    number: int
    key: str

    def declare(self, df: DataFrame) -> DataFrameWriter:
        return df.write.bucketBy(self.number, self.key).sortBy(self.key)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one task and one file per bucket; otherwise every task would write a file for every bucket."""
        return df.repartition(self.number, self.key)


class MonthlyLayout(NamedTuple):
    """Partitions a table by the calendar month of `day`. Filters on the added `month` column prune partitions."""

    day: str

    def declare(self, df: DataFrame) -> DataFrameWriter:
        return self.arrange(df).write.partitionBy(MONTH)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add `month` and rebalance on it, splitting large months across tasks. Null dates get a null month."""
        return df.withColumn(MONTH, period_start(self.day, "month")).hint(
            "rebalance", MONTH
        )


Layouts = Mapping[str, BucketedLayout | MonthlyLayout]


def reset_tables(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    database: str,
    location: str,
    layouts: Layouts | None = None,
) -> None:
    """Drop the tables, children first, and recreate them empty under `location` with the given schemas.

    `schemas` must list parent tables first. Each table is created by overwriting it with an empty DataFrame, which
    also clears files left by an interrupted load.
    """
    location = to_absolute_path(spark, location)
    _create_database(spark, database, location)
    for name in reversed(list(schemas)):
        spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)",
            args={"name": f"{database}.{name}"},
        )
    for name, schema in schemas.items():
        empty_df = create_empty_df(spark, schema)
        writer = (
            layouts[name].declare(empty_df)
            if layouts and name in layouts
            else empty_df.write
        )
        with session_settings(spark, {_OVERWRITE_MODE_SETTING: "static"}):
            writer.saveAsTable(
                f"{database}.{name}",
                format="parquet",
                mode="overwrite",
                path=f"{location}/{name}",
            )


def load_tables(
    tables: Mapping[str, DataFrame], database: str, layouts: Layouts | None = None
) -> None:
    """Overwrite existing tables in the order given. Columns are matched by name."""
    for name, df in tables.items():
        _insert_overwrite(
            layouts[name].arrange(df) if layouts and name in layouts else df,
            f"{database}.{name}",
            "static",
        )


def replace_tables(
    tables: Mapping[str, DataFrame], database: str, location: str
) -> dict[str, DataFrame]:
    """Create or replace a table from each DataFrame, using its schema, and return the stored tables."""
    spark = next(iter(tables.values())).sparkSession
    reset_tables(
        spark, {name: df.schema for name, df in tables.items()}, database, location
    )
    load_tables(tables, database)
    return {name: spark.table(f"{database}.{name}") for name in tables}


class MonthlyTable:
    """A table loaded incrementally in named deliveries, partitioned by the `month` of `day` and then by `delivery`.

    Each delivery writes only its own partitions, so late data never overwrites another delivery's rows and reloading
    is idempotent, even after a failure. The table is created under `location`, recovering any existing partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: StructType,
        day: str,
        database: str,
        name: str,
        location: str,
    ):
        self._spark = spark
        self._name = f"{database}.{name}"
        self._months = MonthlyLayout(day)
        self._empty = create_empty_df(spark, schema)
        if not spark.catalog.tableExists(self._name):
            location = to_absolute_path(spark, location)
            _create_database(spark, database, location)
            spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}, {MONTH} date, {DELIVERY} string) USING parquet"
                f" PARTITIONED BY ({MONTH}, {DELIVERY}) OPTIONS (partitionOverwriteMode 'dynamic')"
                f" LOCATION {_sql_string_literal(f'{location}/{name}')}",
                args={"name": self._name},
            )
            if exists(spark, f"{location}/{name}"):
                spark.catalog.recoverPartitions(self._name)

    def read(self, months: Collection[date | None] | None = None) -> DataFrame:
        """Read all rows, or only the given `months` (as first-of-month dates), pruning the other partitions."""
        df = self._spark.table(self._name)
        month_col = F.col(MONTH)
        if months is None:
            return df
        return df.where(
            month_col.isin([str(day) for day in months if day])
            | (month_col.isNull() & F.lit(None in months))
        )

    def empty(self) -> None:
        """Delete the rows of every delivery."""
        for delivery in _collect_partition_values(self.read(), F.col(DELIVERY)):
            self.load(self._empty, delivery)

    def load(self, df: DataFrame, delivery: str) -> set[date | None]:
        """Overwrite `delivery` with `df` and return the months it contains."""
        if not delivery:
            raise ValueError("A delivery needs a name.")
        partitioned_df = self._months.arrange(df.withColumn(DELIVERY, F.lit(delivery)))
        months = _collect_partition_values(df, period_start(self._months.day, "month"))
        _insert_overwrite(partitioned_df, self._name, "dynamic")
        # Clear stale partitions: dynamic overwrite skips months that a corrected delivery no longer contains.
        for month in (
            _collect_partition_values(
                self.read().where(F.col(DELIVERY) == delivery), F.col(MONTH)
            )
            - months
        ):
            partition_spec = f"{MONTH} = {_sql_string_literal(str(month)) if month else 'NULL'}, {DELIVERY} = :delivery"
            statement = f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({partition_spec}) SELECT * FROM {{nothing}}"
            self._spark.sql(
                statement,
                args={"name": self._name, "delivery": delivery},
                nothing=self._empty,
            )
        return months


def register_tables(
    spark: SparkSession, schemas: Mapping[str, StructType], database: str, location: str
) -> None:
    """Register tables loaded by an earlier session, for catalogs that don't persist across sessions."""
    location = to_absolute_path(spark, location)
    _create_database(spark, database, location)
    for name, schema in schemas.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(
                f"{database}.{name}", f"{location}/{name}", "parquet", schema
            )


def _insert_overwrite(df: DataFrame, table: str, mode: str) -> None:
    with session_settings(df.sparkSession, {_OVERWRITE_MODE_SETTING: mode}):
        df.select(
            *map(column_called, df.sparkSession.table(table).columns)
        ).write.insertInto(table, overwrite=True)


def _collect_partition_values(df: DataFrame, partition_col: Column) -> set:
    return {value for (value,) in df.select(partition_col).distinct().collect()}


def _create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION {_sql_string_literal(location)}",
        args={"name": database},
    )


def _sql_string_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
