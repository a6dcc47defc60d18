"""End-to-end tests for the CLI, from hand-written CSV files to reports."""

import pytest

from funnelwright.cli import main
from funnelwright.plans.index import discover_queries
from funnelwright.sources.schemas import FEED_SCHEMAS
from funnelwright.sources.tables import Tables
from tests.compare import assert_rows_equal
from tests.datasets import day, make_events


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(discover_queries()) and all(descriptions.values())


def test_ingested_files_can_be_queried(spark, tmp_path):
    # The record with the unclosed quote is synthetic.
    header = (
        "offer_id,candidate_id,offer_date,offer_expiry,accepted,join_date,salary_band"
    )
    (tmp_path / "offers.csv").write_text(
        f'{header}\n1,1,2024-01-05,,True,,Band 1\n2,"2\n3,3,2024-01-09,,False,,\n'
    )
    main(["ingest", f"{tmp_path}/tables", f"offers={tmp_path}/offers.csv"])
    main(
        [
            "query",
            "acceptance_trend",
            f"{tmp_path}/tables",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/result"), [(day(0), 2, 1, 50.0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/tables/quarantine").select("line_no", "reason"),
        [(3, "malformed")],
    )


def test_query_accepts_options(spark, dataset, tmp_path):
    data_dir = dataset(stage_events=make_events([(1, "Technical Assessment", 0)]))
    main(
        [
            "query",
            "stage_sla_flags",
            data_dir,
            "--set",
            "as_of=2024-01-05",
            "--output",
            str(tmp_path),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").select("wait_days", "status"),
        [(4, "warning")],
    )


def test_clean_accepts_file_name_overrides(spark, tmp_path):
    # The records are synthetic.
    exports = {
        "candidates": ("candidates.csv", "1,Kim, li ,2024-01-01,Mid,Sales"),
        "stage_events": ("log.csv", "1,1,Phone Screen,2024-01-03,7,fail,"),
        "offers": ("offers.csv", "1,1,2024-01-09,2024-01-16,True,2024-01-05,Band 1"),
        "recruiters": ("recruiters.csv", "7,Lee,Campus,2020-02-21,North"),
        "job_roles": ("openings.csv", "1,Analyst,Sales,Mid,1,2024-01-01,"),
    }
    for table, (file_name, record) in exports.items():
        (tmp_path / file_name).write_text(
            f"{','.join(FEED_SCHEMAS[table].names)}\n{record}\n"
        )
    file_overrides = [
        "--file",
        "stage_events=log.csv",
        "--file",
        "job_roles=openings.csv",
    ]
    main(["clean", str(tmp_path), f"{tmp_path}/clean", *file_overrides])
    clean_tables = Tables.from_csv(spark, f"{tmp_path}/clean")
    assert_rows_equal(
        clean_tables.candidates, [(1, "Kim", "LinkedIn", day(0), "Mid", "Sales", True)]
    )
    assert_rows_equal(
        clean_tables.stage_events,
        [(1, 1, "Phone Screen", day(2), 7, "fail", "Not Provided", None)],
    )
    assert_rows_equal(clean_tables.offers.select("date_inversion_flag"), [(True,)])


def test_clean_handles_reordered_columns_extra_columns_and_null_markers(
    spark, tmp_path
):
    # The records are synthetic.
    for table, schema in FEED_SCHEMAS.items():
        (tmp_path / f"{table}.csv").write_text(",".join(reversed(schema.names)) + "\n")
    header = (
        "desk,department,role_level,application_date,source_channel,name,candidate_id"
    )
    (tmp_path / "candidates.csv").write_text(f"{header}\nEast,-,null,NA,N/A,Kim,1\n")
    main(["clean", str(tmp_path), f"{tmp_path}/clean", "--common-nulls", "--null=-"])
    candidates_df = Tables.from_csv(spark, f"{tmp_path}/clean").candidates
    assert_rows_equal(
        candidates_df, [(1, "Kim", "Unknown", None, None, None, False, "East")]
    )


@pytest.mark.parametrize("options", [[], ["--by-line"]])
def test_load_csv_infers_schema_and_overwrites_table(spark, tmp_path, options):
    # The records and the malformed line are synthetic.
    batches = {
        "old": ["other\nx\n"],
        "new": ["id,a.b,ok\n1,2,true\n\n3\n", "when,id,a.b\n2024-01-05,NA,2.5\n"],
    }
    for folder, file_contents in batches.items():
        (tmp_path / folder).mkdir()
        for index, text in enumerate(file_contents):
            (tmp_path / folder / f"{index}.csv").write_text(text)
        main(
            [
                "load-csv",
                f"{tmp_path}/{folder}",
                "landing",
                "things",
                f"{tmp_path}/tables",
                *options,
            ]
        )
    loaded_df = spark.table("landing.things")
    assert loaded_df.dtypes == [
        ("id", "bigint"),
        ("when", "string"),
        ("a.b", "double"),
        ("ok", "boolean"),
    ]
    assert_rows_equal(
        loaded_df, [(1, None, 2.0, True), (None, "2024-01-05", 2.5, None)]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/tables/refused-lines/things")
    assert_rows_equal(rejected_df.select("line_no", "line_text"), [(4, "3")])


@pytest.mark.parametrize(
    "arguments",
    [
        "query no_such_query data",
        "query time_to_hire data --set seed=1",
        "query stage_sla_flags data --set as_of=soon",
        "ingest out payroll=x",
        "reports out",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_load_export_accepts_table_name_or_ddl_schema(spark, tmp_path):
    (tmp_path / "stages.csv").write_text('stage_name,stage_order\n"Phone\nScreen",2\n')
    for schema in ("funnel_stages", "stage_name string, stage_order int"):
        main(
            [
                "load-export",
                f"{tmp_path}/stages.csv",
                schema,
                "landing",
                "stages",
                f"{tmp_path}/tables",
            ]
        )
        assert_rows_equal(spark.table("landing.stages"), [(1, "Phone\nScreen", 2)])


def test_load_events_appends_named_batches_idempotently(spark, dataset, tmp_path):
    for batch_name, day_offset in [("week 1", 0), ("week 6", 35), ("week 1", 0)]:
        events_path = f"{dataset(stage_events=make_events([(1, 'Phone Screen', day_offset)]))}/stage_events.parquet"
        main(
            [
                "load-events",
                events_path,
                batch_name,
                "delivered",
                "events",
                str(tmp_path),
            ]
        )
    assert_rows_equal(
        spark.table("delivered.events").select("month", "delivery"),
        [(day(0), "week 1"), (day(31), "week 6")],
    )
