"""Builders for small test datasets. All names and malformed text in them are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelwright.sources.schemas import FEED_SCHEMAS, RAW_SCHEMAS

STAGES = [
    "Application Review",
    "Phone Screen",
    "Technical Assessment",
    "Final Round",
    "Offer Extended",
]

_NAMES = [
    "Ana Bel",
    " ana\xa0 BEL",
    "Éli",
    "Eli",
    "ЖОРА Ю",
    "жора ю",
    'Ott, "Eli"',
    "a\r\nb",
    "",
    " ",
    "n" * 101,
]
_CHANNELS = ["LinkedIn", " li\t", "Linked In", "via LINKEDIN", "Lima", ""]
_CHANNELS += ["Fairs", "Fairs\xa0", "fairs", "Fair", "Fairz"]
_REASONS = [
    "Pay",
    "Pay",
    "pay",
    "Skills",
    "Skills",
    "",
    "Not Provided",
    "r" * 101,
    None,
    None,
    None,
]
_OUTCOMES = ["pass"] * 6 + ["fail"] * 4 + ["withdrawn", "pending", "PASS", "o" * 21]

_FIELD_TEXTS = {
    "bigint": (
        ["17", "-4", "007", '"8"', ""],
        ["17.0", " 1", "+1", "1e3", "٣", "9223372036854775808"],
    ),
    "int": (["2", "-1", ""], ["two", "2147483648"]),
    "date": (
        ["2024-02-29", '"2023-01-05"', ""],
        ["2023-02-29", "2024-1-5", "2024-01-05 ", "0000-01-01"],
    ),
    "boolean": (["True", "false", "TRUE", ""], ["yes", "1", "t"]),
    "string": (
        ["plain", " li ", '"a,b"', '"say ""hi"""', '""', "", "é😀"],
        ['"open', 'a"b', '"a"b', "a,b", "a\rb"],
    ),
}


def day(offset: int) -> date:
    """Return the date `offset` days after Monday 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted values are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all raw tables to `folder`, with the given tuples or dicts as their rows."""
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_files(folder: Path, tables, part_index: int, num_parts: int) -> str:
    """Append one file to each table under `folder`, containing every `num_parts`-th row starting at `part_index`."""
    for name, schema in RAW_SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(tables[name][part_index::num_parts], schema),
            table_dir / f"part-{part_index}.parquet",
        )
    return str(folder)


def make_events(rows) -> list[dict]:
    """Build events with sequential IDs from `(candidate_id, stage_name, day, recruiter_id, outcome, reason)` tuples."""
    columns = (
        "candidate_id",
        "stage_name",
        "event_date",
        "recruiter_id",
        "outcome",
        "reject_reason",
    )
    events = [
        dict(zip(columns, row), event_id=event_id)
        for event_id, row in enumerate(rows, start=1)
    ]
    for event in events:
        offset = event["event_date"]
        event.update(
            event_date=None if offset is None else day(offset),
            recorded_at=timestamp_at_day(offset or 0),
        )
    return events


def timestamp_at_day(offset: float) -> datetime:
    """Return the timestamp `offset` days after the start of 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=offset)


def generate_edge_case_tables(seed: int, people: int = 150) -> dict[str, list[tuple]]:
    """Generate tables with frequent nulls, ties, duplicates, orphaned foreign keys, malformed text and skewed keys."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_date():
        return choice_or_null(
            [
                day(offset)
                for start in range(-240, 200, 45)
                for offset in range(start, start + 7)
            ]
        )

    def random_candidate_id():
        return 1 if rng.random() < 0.3 else choice_or_null(range(people + 10))

    def with_duplicates(rows):
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 20)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_application(candidate_id):
        level = choice_or_null(["Junior", "Senior", "l" * 21])
        department = choice_or_null(["Sales", "Sales", "Design", "sales", ""])
        return (
            candidate_id,
            choice_or_null(_NAMES),
            choice_or_null(_CHANNELS),
            random_date(),
            level,
            department,
        )

    def make_offer(offer_id):
        return (
            offer_id,
            random_candidate_id(),
            random_date(),
            random_date(),
            choice_or_null([True, True, False]),
            random_date(),
            choice_or_null(["Band 1", "Band 2", ""]),
        )

    def make_event(event_id):
        stage = choice_or_null([*STAGES, "phone screen", "", "s" * 51])
        recruiter_id = choice_or_null([1, 1, 1, *range(12)])
        recorded_at = timestamp_at_day(
            rng.randrange(-240, 150) + rng.choice([0, 0.5, 0.999999])
        )
        return (
            event_id,
            random_candidate_id(),
            stage,
            random_date(),
            recruiter_id,
            choice_or_null(_OUTCOMES),
            rng.choice(_REASONS),
            recorded_at,
        )

    def make_offer_change(change_id):
        offer_id = rng.choice([0, rng.randrange(people + 20)])
        offer_row = (
            offers[offer_id]
            if offer_id < people and rng.random() < 0.4
            else make_offer(offer_id)
        )
        return (
            change_id,
            timestamp_at_day(rng.randrange(200, 206)),
            rng.random() < 0.2,
            *offer_row,
        )

    def make_role(role_id):
        department_and_level = choice_or_null(
            ["Sales", "Design", "Legal"]
        ), choice_or_null(["Junior", "Senior"])
        return (
            role_id,
            choice_or_null(["Lead", "t" * 101]),
            *department_and_level,
            choice_or_null([0, 1, 3]),
            random_date(),
            rng.choice([None, random_date()]),
        )

    def make_role_request(request_id):
        dates = ["2024-02-29", " 2024-01-05 ", "2023-02-29", "5/1/2024", "", " "]
        headcount = choice_or_null(
            ["2", " 03", "0", "-1", "+2", "two", "2147483648", "", "\t1"]
        )
        text_fields = (
            choice_or_null([" Lead ", "", "\tLead"]),
            choice_or_null(["Sales"]),
            choice_or_null(["Mid "]),
        )
        return (
            request_id,
            *text_fields,
            headcount,
            choice_or_null(dates),
            choice_or_null(dates),
        )

    def make_csv_record(schema):
        field_samples = [
            _FIELD_TEXTS[field.dataType.simpleString()] for field in schema
        ]
        return ",".join(
            rng.choice(invalid if rng.random() < 0.06 else valid)
            for valid, invalid in field_samples
        )

    export_lines = []
    for feed, schema in [*FEED_SCHEMAS.items(), ("payroll", FEED_SCHEMAS["offers"])]:
        header = ",".join(schema.names)
        for file_index, (first_line, num_records) in enumerate(
            [(1, people // 3), (1, 3), (1, 0), (2, 4)]
        ):
            file_lines = [
                header,
                *(
                    rng.choice([make_csv_record(schema)] * 12 + ["", header, "1,2"])
                    for _ in range(num_records)
                ),
            ]
            export_lines += [
                (feed, f"{feed}-{file_index}.csv", line_number, text)
                for line_number, text in enumerate(file_lines, first_line)
            ]

    offers = [make_offer(i) for i in range(people)]
    return {
        "candidates": with_duplicates(
            [
                make_application(rng.choice([1, *range(people)]))
                for _ in range(people * 3 // 2)
            ]
        ),
        "stage_events": with_duplicates([make_event(i) for i in range(people * 6)]),
        "offers": offers,
        "recruiters": [
            (
                i,
                choice_or_null(_NAMES),
                choice_or_null(["Tech", "Campus"]),
                random_date(),
                choice_or_null(["North", "South"]),
            )
            for i in range(10)
        ],
        "job_roles": [make_role(i) for i in range(people // 4)],
        "funnel_stages": list(zip(STAGES, [-5, 0, 10, 11, 40])),
        "candidate_imports": with_duplicates(
            [
                (
                    *make_application(rng.randrange(people + 30)),
                    day(rng.choice([213, 220, 227])),
                )
                for _ in range(people)
            ]
        ),
        "offer_changes": with_duplicates([make_offer_change(i) for i in range(people)]),
        "role_requests": [make_role_request(i) for i in range(people // 3)],
        "export_lines": [(i, *line) for i, line in enumerate(export_lines)],
    }
