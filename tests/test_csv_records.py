"""Tests for splitting multiline CSV files across tasks. All records, valid or malformed, are synthetic."""

import bz2
import csv
import gzip
import io
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from funnelwright.session import session_settings
from funnelwright.sources import csv_files, csv_records
from funnelwright.sources.csv_files import (
    read_csv_by_name,
    read_csv_numbered,
    read_csv_typed,
    write_csv,
)
from funnelwright.sources.csv_records import read_records
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.datasets import make_dataframe
from tests.test_sources import ROWS, SCHEMA, SPARK_EXCEPTIONS

NOTES_SCHEMA = "id long, note string"


@pytest.fixture
def blocks(monkeypatch):
    """Capture the blocks that each read splits its files into."""
    original_block_starts = csv_records._block_starts
    captured_blocks = []

    def spy_block_starts(lines):
        captured_blocks.append(original_block_starts(lines).collect())
        return original_block_starts(lines)

    monkeypatch.setattr(csv_records, "_block_starts", spy_block_starts)
    return captured_blocks


def override_block_size(spark, size_bytes):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(size_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return session_settings(spark, settings)


@pytest.mark.parametrize(
    ("block_bytes", "line_end"), [(61, "\n"), (250, "\r\n"), (1 << 27, "\n")]
)
def test_split_read_matches_sequential_read_for_any_block_size(
    spark, tmp_path, blocks, block_bytes, line_end
):
    rng = random.Random(block_bytes)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        "\nid,note\n",
        '\n7,"look-alike"\n',
        "é😀",
        " ",
    ]
    notes = [
        "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(200)
    ] + ["spans\nmany\n" * 90]
    rng.shuffle(notes)
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC, lineterminator=line_end).writerows(
        enumerate(notes)
    )
    text = f"\N{BYTE ORDER MARK}id,note{line_end * 2}{buffer.getvalue().removesuffix(line_end)}"
    (tmp_path / "notes.csv").write_bytes(text.encode())
    with override_block_size(spark, block_bytes):
        records_df = read_csv_numbered(
            spark, f"{tmp_path}/notes.csv", StructType.fromDDL(NOTES_SCHEMA)
        )
    assert_rows_equal(
        records_df, [(note_id + 1, note_id, note) for note_id, note in enumerate(notes)]
    )
    assert len(blocks[0]) > 3_000 // block_bytes
    assert {block.starts_in_quotes for block in blocks[0]} == {
        False,
        block_bytes < 1_000,
    }


@pytest.mark.parametrize("null_values", [[], ["NA", ""]])
def test_large_file_is_split_and_matches_single_task_read(
    spark, tmp_path, blocks, null_values
):
    df = make_dataframe(spark, SCHEMA, ROWS)
    write_csv(df.coalesce(1), f"{tmp_path}/large")
    write_csv(df.limit(2), f"{tmp_path}/small")
    pattern = f"{tmp_path}/*/*.csv"
    single_task_rows = collect_sorted_rows(
        read_csv_typed(spark, pattern, df.schema, null_values)
    )
    assert not blocks and len(single_task_rows) == len(ROWS) + 2
    with override_block_size(spark, 700):
        assert_rows_equal(
            read_csv_typed(spark, pattern, df.schema, null_values), single_task_rows
        )
    assert len(blocks[0]) > 2 and all(
        "/large/" in block.file_name for block in blocks[0]
    )


def test_files_with_malformed_quoting_are_reported_and_yield_no_records(
    spark, tmp_path
):
    malformed_files = {"stray": '1,"5" disk"\n2,"3" disk"\n', "unclosed": '1,"a\n2,b\n'}
    malformed_files |= {"trailing": '1,"a\nb"c\n', "bare": "1,a\r2,b\n"}
    for name, text in malformed_files.items():
        (tmp_path / name).write_text(f"id,note\n{text}", newline="")
    (tmp_path / "sound.gz").write_bytes(gzip.compress(b'id,note\n\n1,"a\n\nb"\n2,c\n'))
    with override_block_size(spark, 12):
        records = read_records(spark, str(tmp_path))
    assert_rows_equal(
        records.damaged.select(F.substring_index("file_name", "/", -1)),
        [(name,) for name in malformed_files],
    )
    assert_rows_equal(
        records.rows.drop("file_name"),
        [(0, 1, "id,note"), (1, 3, '1,"a\n\nb"'), (2, 6, "2,c")],
    )

    with pytest.raises(ValueError, match="stray or unclosed quote"):
        read_csv_numbered(
            spark, f"{tmp_path}/unclosed", StructType.fromDDL(NOTES_SCHEMA)
        )
    with override_block_size(spark, 7):
        single_task_fallback_df = read_csv_typed(
            spark, f"{tmp_path}/stray", StructType.fromDDL(NOTES_SCHEMA)
        )
    assert_rows_equal(single_task_fallback_df, [(1, '"5" disk"'), (2, '"3" disk"')])


@pytest.mark.parametrize("block_bytes", [47, 400])
def test_quotes_inside_unquoted_fields_are_literal_for_any_block_size(
    spark, tmp_path, blocks, block_bytes
):
    rng = random.Random(block_bytes)
    schema = StructType.fromDDL(f"{NOTES_SCHEMA}, other string")

    def random_field():
        if rng.random() < 0.5:
            return rng.choice(["5", " ", "é"]) + "".join(
                rng.choices(['"', " disk"], k=rng.randint(0, 3))
            )
        return '"{}"'.format(
            "".join(
                rng.choices(['""', ",", "\n", "x", '\n7,3"",'], k=rng.randint(0, 4))
            )
        )

    text = "id,note,other\n" + "".join(
        f"{note_id},{random_field()},{random_field()}\n" for note_id in range(200)
    )
    (tmp_path / "notes.csv").write_text(text)
    expected = [
        (int(note_id), *notes)
        for note_id, *notes in list(csv.reader(io.StringIO(text)))[1:]
    ]
    assert_rows_equal(read_csv_typed(spark, str(tmp_path), schema), expected)
    with override_block_size(spark, block_bytes):
        assert_rows_equal(read_csv_typed(spark, str(tmp_path), schema), expected)
    assert len(blocks[0]) > 3_000 // block_bytes and all(
        block.is_valid for block in blocks[0]
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("note,id\n1,2\n", "Line 1 .* header"),
        ('id,note\n1,"\n"\none,x\n', "Line 4 .* id"),
        ("id,note\n1\n", "2 fields"),
    ],
)
def test_split_read_raises_on_schema_mismatch(spark, tmp_path, content, complaint):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(SPARK_EXCEPTIONS, match=complaint):
        read_csv_numbered(
            spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA)
        ).collect()


def test_large_file_header_is_read_without_full_scan(spark, tmp_path, monkeypatch):
    # The gzip file is truncated, so reading it to the end fails.
    (tmp_path / "notes.csv.gz").write_bytes(
        gzip.compress(b"id,note\n" + b"1,a note\n" * 200_000)[:-100]
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_files._group_files_by_header(spark, str(tmp_path))
    monkeypatch.setattr(csv_files, "_BYTES_PER_JOB_START", 1)
    assert list(csv_files._group_files_by_header(spark, str(tmp_path))) == [
        ("id", "note")
    ]


def test_medium_file_headers_are_read_without_full_scan_or_per_file_jobs(
    spark, tmp_path, monkeypatch
):
    sc, rng = spark.sparkContext, random.Random(1)
    monkeypatch.setattr(type(sc), "defaultParallelism", 1_000)
    text = "id,note\n" + "".join(
        f"1,{rng.randbytes(50).hex()}\n" for _ in range(20_000)
    )
    # The gzip file is truncated, so reading it to the end fails.
    truncated_gzip = gzip.compress(text.encode())[:-100]
    job_counts = []
    for num_files in (1, 20):
        for index in range(num_files):
            (tmp_path / f"{index}.csv.gz").write_bytes(truncated_gzip)
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"headers-of-{num_files}")
        try:
            assert (
                len(
                    csv_files._group_files_by_header(spark, str(tmp_path))["id", "note"]
                )
                == num_files
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert job_counts[0] == job_counts[1] > 0


def test_edge_case_headers_match_between_scan_and_direct_read(
    spark, tmp_path, monkeypatch
):
    contents = {
        "empty.csv": b"",
        "empty.csv.gz": gzip.compress(b""),
        "unterminated.csv": b"id,note",
        "100% [odd] +#1.csv": b"\xef\xbb\xbfid,note\r\n,\r\n,\r\n",
        "bare.csv": b"id,note\r1,a\r1,a\r",
        "blank.csv": b"\nid,note\n",
        "packed.csv.bz2": bz2.compress(b"note,id\na,1\n"),
        "quoted.csv.gz": gzip.compress(b'"a,""b""",c\\n, \xc3\xa9,\xff,\n1,2,3,4,5\n'),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files_by_header = csv_files._group_files_by_header(spark, str(tmp_path))
    quoted_header = ('a,"b"', "c\\n", " \u00e9", "\ufffd", "")
    assert dict(zip(files_by_header, map(len, files_by_header.values()))) == {
        ("id", "note"): 3,
        (): 1,
        ("note", "id"): 1,
        quoted_header: 1,
    }
    monkeypatch.setattr(csv_files, "_BYTES_PER_JOB_START", 0)
    assert csv_files._group_files_by_header(spark, str(tmp_path)) == files_by_header


def test_small_file_headers_are_read_without_sorting(
    spark, tmp_path, monkeypatch, capsys
):
    headers = {"a.csv": "id,note", "b.csv": "note,id"}
    for name, header in headers.items():
        (tmp_path / name).write_text(f"{header}\n" + "1,2\n" * 1_000)
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: df.explain() or original_collect(df)
    )
    first_lines = csv_files._read_first_lines(spark, str(tmp_path))
    assert {
        path.rpartition("/")[2]: line for path, line in first_lines.items()
    } == headers
    plans = capsys.readouterr().out
    assert "FileScan text" in plans and "Sort" not in plans


def test_column_order_is_resolved_per_file_for_large_and_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_files, "_BYTES_PER_JOB_START", 70 / spark.sparkContext.defaultParallelism
    )
    (tmp_path / "empty.csv").touch()
    for index in range(6):
        header, line = (
            ("id,note", f"{index},x") if index % 2 else ("note,id", f"x,{index}")
        )
        (tmp_path / f"{index}.csv").write_text(
            "\n".join([header, *[line] * (5 * index)])
        )
    with override_block_size(spark, 50):
        notes_df = read_csv_by_name(
            spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA)
        )
    assert_rows_equal(
        notes_df, [(index, "x") for index in range(6) for _ in range(5 * index)]
    )
