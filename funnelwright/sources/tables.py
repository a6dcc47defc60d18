"""Storage-independent access to the hiring tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from funnelwright.operators.reshape import create_empty_df, union_by_name
from funnelwright.session import run_concurrently
from funnelwright.sources.csv_files import read_csv_by_name
from funnelwright.sources.parquet import read_parquet, stream_parquet
from funnelwright.sources.paths import exists, is_file
from funnelwright.sources.schemas import (
    CLEAN_SCHEMAS,
    FEED_SCHEMAS,
    LOAD_ORDER,
    RAW_SCHEMAS,
)


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The {name} table.")


class Tables:
    """The hiring tables, accessible by name.

    Each table is loaded lazily and its DataFrame is reused, so all results built from one instance see the same files.
    """

    recruiters = _table("recruiters")
    job_roles = _table("job_roles")
    candidates = _table("candidates")
    stage_events = _table("stage_events")
    offers = _table("offers")
    funnel_stages = _table("funnel_stages")
    candidate_imports = _table("candidate_imports")
    offer_changes = _table("offer_changes")
    role_requests = _table("role_requests")
    export_lines = _table("export_lines")

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def of(cls, dataframes: Mapping[str, DataFrame]) -> Tables:
        """Wrap existing DataFrames, keyed by table name."""
        return cls(dataframes.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Tables:
        """Read raw tables from `<folder>/<name>.parquet`."""
        return cls(
            lambda name: read_parquet(
                spark, f"{folder}/{name}.parquet", RAW_SCHEMAS[name]
            )
        )

    @classmethod
    def as_streams(
        cls, spark: SparkSession, folder: str, files_per_batch: int
    ) -> Tables:
        """Read the same tables as `from_parquet`, but as streaming DataFrames."""
        return cls(
            lambda name: stream_parquet(
                spark, f"{folder}/{name}.parquet", RAW_SCHEMAS[name], files_per_batch
            )
        )

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
        null_values: Sequence[str] = (),
    ) -> Tables:
        """Read tables from CSV files with headers in `folder`, each stored as a folder `<name>` or a file `<name>.csv`.

        `file_names` overrides the file name per table. Columns are matched by name, extra columns are kept as strings,
        and a missing `recorded_at` column in events is filled with null. `null_values` lists strings to read as null.
        """

        def resolve_table_path(name: str) -> str:
            path = f"{folder}/{(file_names or {}).get(name, name)}"
            return (
                f"{path}.csv"
                if is_file(spark, f"{path}.csv") and not exists(spark, path)
                else path
            )

        return cls(
            lambda name: _read_csv_table(
                spark, resolve_table_path(name), name, null_values
            )
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Read tables from a database in the Spark catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])

    def core(self) -> dict[str, DataFrame]:
        """Return the five core tables in dependency order."""
        return {name: self[name] for name in LOAD_ORDER}


def _read_csv_table(
    spark: SparkSession, path: str, name: str, null_values: Sequence[str]
) -> DataFrame:
    raw_schema = RAW_SCHEMAS[name]
    full_schema = CLEAN_SCHEMAS.get(name, raw_schema)
    required_schema = FEED_SCHEMAS.get(name, raw_schema)
    df = read_csv_by_name(
        spark,
        path,
        full_schema,
        set(full_schema.names) - set(required_schema.names),
        null_values,
    )
    return union_by_name([create_empty_df(spark, raw_schema), df])


def write_all(
    dataframes: Mapping[str, DataFrame],
    folder: str,
    write_fn: Callable[[DataFrame, str], DataFrame],
) -> dict[str, DataFrame]:
    """Write each DataFrame to `<folder>/<name>` concurrently and return the written tables."""
    spark = next(iter(dataframes.values())).sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(write_fn, df, f"{folder}/{name}")
            for name, df in dataframes.items()
        },
    )
