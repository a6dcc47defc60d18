"""Ingestion of raw text feeds into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelwright.analysis import cleaning
from funnelwright.sources.feeds import (
    BAD_VALUE,
    MALFORMED,
    OK,
    infer_column_types,
    parse_lines,
    typed_fields,
)
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.schemas import FEED_SCHEMAS
from funnelwright.sources.tables import Tables, write_all
from funnelwright.workspace import materialize, resolve_output_folder


def ingest_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write one typed table per feed, quarantine invalid lines, and return loaded and rejected counts per file.

    The tables are named `<feed>.parquet`, so `output` can serve as the `data_dir` of the other jobs.
    """
    status = F.col("status")
    # Parsing is the expensive step, so materialize the result once. Only invalid lines need to keep their raw text.
    parsed_df = parse_lines(lines, FEED_SCHEMAS).withColumn(
        "line_text", F.when(status != OK, F.col("line_text"))
    )
    parsed_df = materialize(parsed_df, "parsed-lines")
    tables = {
        f"{feed}.parquet": parsed_df.where(
            (F.col("feed") == feed) & (status == OK)
        ).select(typed_fields(schema))
        for feed, schema in FEED_SCHEMAS.items()
    }
    invalid_df = parsed_df.where(status != OK).select(
        "feed", "file_name", "line_no", "line_text", status.alias("reason")
    )
    write_all({**tables, "quarantine": invalid_df}, output, write_parquet)
    return parsed_df.groupBy("feed", "file_name").agg(
        F.count_if(status == OK).alias("loaded_rows"),
        F.count_if(status == MALFORMED).alias("malformed_lines"),
        F.count_if(status == BAD_VALUE).alias("bad_value_lines"),
    )


def ingest_csv_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the branch offices' CSV lines into typed tables and quarantine invalid lines."""
    return ingest_lines(
        Tables.from_parquet(spark, data_dir).export_lines,
        resolve_output_folder(spark, output, "feeds"),
    )


def read_offer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer line with its parse status and, for valid lines, its typed values."""
    schema = FEED_SCHEMAS["offers"]
    lines = Tables.from_parquet(spark, data_dir).export_lines.where(
        F.col("feed") == "offers"
    )
    records = parse_lines(lines, {"offers": schema}).where(F.col("status").isNotNull())
    return records.select("line_id", "status", *typed_fields(schema))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its content, to detect schema drift."""
    return infer_column_types(Tables.from_parquet(spark, data_dir).export_lines)


def conform_role_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert role requests to typed roles with new ids, and write the roles table with them appended."""
    raw = Tables.from_parquet(spark, data_dir)
    output = resolve_output_folder(spark, output, "roles")
    max_role_id = raw.job_roles.agg(F.greatest(F.max("role_id"), F.lit(0))).first()[0]
    requests = write_parquet(
        cleaning.conform_role_requests(raw.role_requests, max_role_id + 1),
        f"{output}/requests",
    )
    write_parquet(
        raw.job_roles.unionByName(requests.select(raw.job_roles.columns)),
        f"{output}/job_roles.parquet",
    )
    return requests
