"""Command-line interface with one subcommand per job, plus `query` to run any query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelwright.analysis.forecasts import QUARTER_TARGET
from funnelwright.functions.parsing import COMMON_NULL_VALUES
from funnelwright.operators.reshape import union_by_name
from funnelwright.plans.cleaning import clean_csv_folders
from funnelwright.plans.forecasts import write_forecast
from funnelwright.plans.importing import import_tables, load_csv_export, load_csv_files
from funnelwright.plans.incremental import restate
from funnelwright.plans.index import discover_queries, get_query_options
from funnelwright.plans.ingestion import ingest_lines
from funnelwright.plans.loading import load_catalog, load_inferred, publish, republish
from funnelwright.plans.monthly import load_event_delivery, monthly_events
from funnelwright.plans.refresh import STEPS, full_refresh
from funnelwright.plans.reports import write_reports
from funnelwright.plans.significance import write_test_report
from funnelwright.session import build_session
from funnelwright.sources.feeds import read_lines
from funnelwright.sources.jdbc import SqlDatabase
from funnelwright.sources.parquet import read_parquet, write_parquet
from funnelwright.sources.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from funnelwright.sources.tables import Tables
from funnelwright.workspace import scratch_scope

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "query":
        try:
            options.values = dict(
                _parse_query_option(options.name, assignment)
                for assignment in options.set
            )
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("funnelwright").setLevel(logging.INFO)
    spark = build_session(f"funnelwright {options.command}", options.master)
    with scratch_scope(spark):
        options.run(spark, options).show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelwright", description="Hiring-funnel analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    def add_raw_export_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, summary)
        subparser.add_argument(
            "raw_folder",
            help="the folder that holds <table>.csv files or <table> folders",
        )
        file_help = "an export that isn't called like its table"
        subparser.add_argument(
            "--file",
            action="append",
            default=[],
            type=_parse_table_path,
            metavar="TABLE=NAME",
            help=file_help,
        )
        subparser.add_argument(
            "--null",
            action="append",
            default=[],
            metavar="TEXT",
            help="a spelling of a missing value",
        )
        subparser.add_argument(
            "--common-nulls",
            action="store_true",
            help="read NA, N/A, null and the like as missing",
        )
        subparser.add_argument(
            "--gzip", action="store_true", help="compress the clean CSV files"
        )
        return subparser

    def add_clean_table_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, summary)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--from-csv", metavar="FOLDER", help="the folder that `clean` wrote"
        )
        source_group.add_argument(
            "--from-database",
            metavar="NAME",
            help="the catalog database that `load` filled",
        )
        return subparser

    query_parser = add_command("query", _run_query, "run a query on raw Parquet tables")
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    query_parser.add_argument(
        "--output",
        help="the folder for the whole result, and for whatever else the query writes",
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="such as as_of=2024-12-31",
    )

    ingest_parser = add_command(
        "ingest",
        _run_ingest,
        "read CSV files into Parquet tables, quarantining unreadable lines",
    )
    ingest_parser.add_argument("output")
    ingest_parser.add_argument(
        "feeds",
        nargs="+",
        type=_parse_table_path,
        metavar="TABLE=PATH",
        help=", ".join(FEED_SCHEMAS),
    )

    add_raw_export_command(
        "clean", _run_clean, "clean five raw CSV exports"
    ).add_argument("clean_folder")

    load_parser = add_clean_table_command(
        "load", _run_load, "replace the five tables of a catalog database"
    )
    load_parser.add_argument("database")
    load_parser.add_argument("location", help="the folder for the tables' files")
    layout_group = load_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--buckets",
        type=int,
        help="bucket by candidate, so that reports needn't shuffle by candidate",
    )
    layout_group.add_argument(
        "--by-month",
        action="store_true",
        help="partition by month, so that reports can skip months",
    )

    load_csv_parser = add_command(
        "load-csv",
        _run_load_csv,
        "replace a catalog table by CSV files of unknown layout",
    )
    load_csv_parser.add_argument(
        "path", help="a headered CSV file, or a folder of them"
    )
    load_csv_parser.add_argument(
        "--by-line",
        action="store_true",
        help="let no record span lines, and skip repeated headers",
    )

    load_export_parser = add_command(
        "load-export",
        _run_load_export,
        "replace a catalog table by one large CSV file, read in parallel",
    )
    load_export_parser.add_argument("path", help="a headered CSV file")
    load_export_parser.add_argument(
        "schema",
        help="the name of a hiring table, or columns such as 'id bigint, note string'",
    )

    load_events_parser = add_command(
        "load-events",
        _run_load_events,
        "add a delivery of events to a table that is divided by month",
    )
    load_events_parser.add_argument(
        "path", help="a Parquet file or folder of raw events"
    )
    load_events_parser.add_argument(
        "delivery", help="the delivery's name; loading it again replaces its rows"
    )

    for job_parser in (load_csv_parser, load_export_parser, load_events_parser):
        job_parser.add_argument("database")
        job_parser.add_argument("table")
        job_parser.add_argument(
            "location", help="the folder under which the table's files go"
        )

    publish_parser = add_clean_table_command(
        "publish", _run_publish, "replace the five tables of a SQL database"
    )
    publish_parser.add_argument(
        "--drop-dependants",
        action="store_true",
        help="also drop views and foreign keys on the tables",
    )
    import_parser = add_command(
        "import", _run_import, "copy the five tables of a SQL database into the catalog"
    )
    for job_parser in (publish_parser, import_parser):
        job_parser.add_argument("url", help="the JDBC address")
        job_parser.add_argument("--user")
        job_parser.add_argument(
            "--password-variable",
            metavar="NAME",
            help="the environment variable that holds the password",
        )
        job_parser.add_argument(
            "--connections",
            type=int,
            default=SqlDatabase.max_connections,
            help="the most per table",
        )
    import_parser.add_argument("database")
    import_parser.add_argument("location", help="the folder for the tables' files")

    restate_parser = add_command(
        "restate",
        _run_restate,
        "apply late deliveries, republish the reports and compare the figures",
    )
    restate_parser.add_argument(
        "store",
        help="the output folder of merge_candidate_imports and upsert_offer_changes",
    )
    restate_parser.add_argument(
        "deliveries",
        help="the folder with candidate_imports.parquet and offer_changes.parquet",
    )
    restate_parser.add_argument("report_folder")

    add_clean_table_command(
        "reports", _run_reports, "write the eight funnel reports"
    ).add_argument("output")
    add_clean_table_command(
        "tests", _run_tests, "write the three hypothesis tests"
    ).add_argument("output")

    forecast_parser = add_clean_table_command(
        "forecast", _run_forecast, "write the six-month forecast"
    )
    forecast_parser.add_argument("output")

    refresh_parser = add_raw_export_command(
        "refresh",
        _run_refresh,
        "run all steps from raw CSV to forecast, going on after a stop",
    )
    refresh_parser.add_argument("output")
    refresh_parser.add_argument("--database")
    refresh_parser.add_argument("--stop-after", choices=STEPS)

    for job_parser in (forecast_parser, refresh_parser):
        job_parser.add_argument(
            "--target",
            type=float,
            default=QUARTER_TARGET,
            help="the hires wanted in the next quarter",
        )
    return parser


def _parse_table_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in FEED_SCHEMAS or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(FEED_SCHEMAS)}"
        )
    return table, path


def _parse_query_option(query_name: str, assignment: str) -> tuple[str, Any]:
    option_types = get_query_options(discover_queries()[query_name])
    name, _, text = assignment.partition("=")
    if name not in option_types:
        raise ValueError(
            f"{query_name} has no option {name}; its options are: {', '.join(option_types) or 'none'}"
        )
    return name, (
        date.fromisoformat(text)
        if option_types[name] is date
        else option_types[name](text)
    )


def _read_clean_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    if options.from_csv:
        return Tables.from_csv(spark, options.from_csv)
    return Tables.from_catalog(spark, options.from_database)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = discover_queries()[options.name]
    output_kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, options.data_dir, **output_kwargs, **options.values)
    return (
        write_parquet(result, f"{options.output}/result") if options.output else result
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest_lines(
        union_by_name(read_lines(spark, path, feed) for feed, path in options.feeds),
        options.output,
    )


def _null_values(options: argparse.Namespace) -> list[str]:
    return [*options.null, *(COMMON_NULL_VALUES if options.common_nulls else ())]


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = options.raw_folder, options.clean_folder
    return clean_csv_folders(
        spark, *folders, dict(options.file), _null_values(options), options.gzip
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    target = options.database, options.location
    return load_catalog(
        spark,
        _read_clean_tables(spark, options),
        *target,
        options.buckets,
        options.by_month,
    )


def _run_load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = options.table.lower()
    target = (options.database, options.location)
    if options.by_line:
        return load_inferred(read_lines(spark, options.path, table), *target)
    return load_csv_files(spark, {table: options.path}, *target)


def _run_load_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    schema = RAW_SCHEMAS.get(options.schema) or StructType.fromDDL(options.schema)
    return load_csv_export(
        spark, options.path, schema, options.database, options.table, options.location
    )


def _run_load_events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = monthly_events(spark, options.database, options.table, options.location)
    return load_event_delivery(
        read_parquet(spark, options.path, RAW_SCHEMAS["stage_events"]),
        options.delivery,
        table,
    )


def _run_restate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return restate(
        spark,
        options.store,
        Tables.from_parquet(spark, options.deliveries),
        options.report_folder,
    )


def _sql_database(options: argparse.Namespace) -> SqlDatabase:
    credentials = {"user": options.user} if options.user else {}
    if options.password_variable:
        credentials["password"] = os.environ[options.password_variable]
    return SqlDatabase(options.url, credentials, options.connections)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = republish if options.drop_dependants else publish
    return job(spark, _read_clean_tables(spark, options), _sql_database(options))


def _run_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return import_tables(
        spark, _sql_database(options), options.database, options.location
    )


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_reports(_read_clean_tables(spark, options), options.output)


def _run_tests(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_test_report(spark, _read_clean_tables(spark, options), options.output)


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_forecast(
        _read_clean_tables(spark, options), options.output, options.target
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        "database": options.database,
        "stop_after": options.stop_after,
        "target": options.target,
    }
    csv_kwargs = {
        "files": dict(options.file),
        "null_values": _null_values(options),
        "compressed": options.gzip,
    }
    return full_refresh(
        spark, options.raw_folder, options.output, **csv_kwargs, **job_kwargs
    )
