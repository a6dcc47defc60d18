"""Tests for readers and writers. The edge-case strings and credentials here are synthetic test data."""

import gzip
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from funnelwright.session import run_concurrently, session_settings
from funnelwright.sources.batch_output import AppendOnlyTable, SnapshotTable
from funnelwright.sources.csv_files import (
    read_csv_by_name,
    read_csv_inferred,
    read_csv_typed,
    write_csv,
)
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.sources.parquet import write_parquet
from funnelwright.sources.paths import exists
from funnelwright.workspace import materialize, scratch_scope, get_shared_folder
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.datasets import make_dataframe

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

TEXTS = [None, "", " ", " a\t", "a,b", '"', '""', '\\"', "\\", "a\r\nb", "\n", "\r"]
TEXTS += ["#x", "NA", "null", "\0", "é😀", "x" * 40_000]
SCHEMA = (
    "first string, id bigint, flag boolean, day date, at timestamp_ntz, last string"
)
ROWS = [
    (
        text,
        2**40 + i,
        [True, False, None][i % 3],
        date(2024, 2, 29),
        datetime(2024, 3, 31, 2, 30, 1, 7),
        text,
    )
    for i, text in enumerate(TEXTS)
] + [(None,) * 6]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    write_csv(make_dataframe(spark, SCHEMA, ROWS[:2]), str(tmp_path))
    assert_rows_equal(
        write_csv(make_dataframe(spark, SCHEMA, ROWS), str(tmp_path)), ROWS
    )


def test_compressed_csv_matches_uncompressed(spark, tmp_path):
    df = make_dataframe(spark, SCHEMA, ROWS).coalesce(1)
    write_csv(df, f"{tmp_path}/plain")
    assert_rows_equal(write_csv(df, f"{tmp_path}/packed", compressed=True), ROWS)
    assert_rows_equal(read_csv_by_name(spark, f"{tmp_path}/packed", df.schema), ROWS)
    (plain_file,), (gzip_file,) = tmp_path.glob("plain/*.csv"), tmp_path.glob(
        "packed/*.csv.gz"
    )
    assert gzip.decompress(gzip_file.read_bytes()) == plain_file.read_bytes()


def test_reads_csv_written_by_other_tools(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        b'id,day,flag,note\r\n1,2024-01-05,True,"a,""b"""\r\n2,,False,\r\n'
    )
    expected = [(1, date(2024, 1, 5), True, 'a,"b"'), (2, None, False, None)]
    inferred_df = read_csv_inferred(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "date",
        "boolean",
        "string",
    ]
    assert_rows_equal(inferred_df, expected)
    assert_rows_equal(read_csv_typed(spark, str(path), inferred_df.schema), expected)


def test_typed_read_accepts_custom_null_values(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,note\nNA,NA\n1,\n2,na\n")
    schema = make_dataframe(spark, "id long, note string", []).schema
    assert_rows_equal(
        read_csv_typed(spark, str(tmp_path), schema, ["NA"]),
        [(None, None), (1, None), (2, "na")],
    )


@pytest.mark.parametrize(
    "content", ["note,id\n1,2\n", "id,note\none,x\n"], ids=["other header", "bad value"]
)
def test_typed_read_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(SPARK_EXCEPTIONS):
        read_csv_typed(
            spark,
            str(tmp_path),
            make_dataframe(spark, "id long, note string", []).schema,
        ).collect()


def test_columns_are_matched_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "a b%[1].csv").write_text(
        '\ufeffid,note\r\n1,"two\nlines"\r\nNA,""\r\n', newline=""
    )
    (tmp_path / "c.csv").write_text('"x.y",note,id\nextra,NA,3\n')
    schema = make_dataframe(spark, "id long, note string, flag boolean", []).schema
    df = read_csv_by_name(spark, str(tmp_path), schema, ["flag"], ["NA"])
    assert df.dtypes == [("id", "bigint"), ("note", "string"), ("x.y", "string")]
    assert_rows_equal(
        df, [(1, "two\nlines", None), (None, "", None), (3, None, "extra")]
    )
    with pytest.raises(ValueError, match="no column flag"):
        read_csv_by_name(spark, str(tmp_path), schema)


def test_parquet_write_overwrites_all_partitions(spark, tmp_path):
    write_parquet(
        make_dataframe(spark, "part int, n int", [(1, 1), (2, 2)]),
        str(tmp_path),
        ["part"],
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert_rows_equal(
            write_parquet(
                make_dataframe(spark, "part int, n int", [(1, 5)]),
                str(tmp_path),
                ["part"],
            ),
            [(1, 5)],
        )


def test_metadata_store_entries_persist_across_instances(spark, tmp_path):
    assert JsonMetadataStore(spark, f"{tmp_path}/steps").names() == []
    JsonMetadataStore(spark, f"{tmp_path}/steps").record("clean", rows=2**40, note="é")
    store = JsonMetadataStore(spark, f"{tmp_path}/steps")
    assert store.names() == ["clean"] and not store.has("load")
    assert store.read("clean") == {"rows": 2**40, "note": "é"}


@pytest.mark.parametrize(
    ("kind", "kept", "folders"),
    [(AppendOnlyTable, [1, 2, 3, 4, 5], 5), (SnapshotTable, [5], 2)],
)
def test_batch_commit_is_idempotent(spark, tmp_path, kind, kept, folders):
    def open_table():
        return kind(spark, str(tmp_path), "key int, n bigint")

    assert collect_sorted_rows(open_table().read()) == []
    for batch_id in (1, 2, 2, 3, 4, 1, 5):
        open_table().commit(
            batch_id,
            make_dataframe(spark, "n int, key int", [(batch_id, 0)]),
            mark=batch_id,
        )
    assert_rows_equal(open_table().read(), [(0, batch_id) for batch_id in kept])
    assert (
        open_table().notes(3) == {"mark": 3}
        and len({path.parent for path in tmp_path.rglob("*.parquet")}) == folders
    )
    with pytest.raises(ValueError, match="can't follow"):
        open_table().commit(7, open_table().read())


@pytest.mark.parametrize(
    ("kind", "finally_held"), [(AppendOnlyTable, [(0,), (1,)]), (SnapshotTable, [(1,)])]
)
def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(
    spark, tmp_path, kind, finally_held
):
    table = kind(spark, str(tmp_path), "id bigint")
    table.commit(0, spark.range(1))
    spark.range(50, 60).write.parquet(table.folder_of(1))
    assert_rows_equal(table.read(), [(0,)])
    table.commit(1, spark.range(1, 2))
    assert_rows_equal(table.read(), finally_held)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return exists(spark, df.inputFiles()[0])

    unscoped_df = materialize(spark.range(1), "earlier")
    with scratch_scope(spark) as keep_outer:
        with scratch_scope(spark) as keep_inner:
            threaded_df = run_concurrently(
                spark, {0: lambda: materialize(spark.range(2), "threaded")}
            )[0]
            promoted_df = keep_inner(threaded_df, "handed-on")
        assert files_exist(promoted_df) and not files_exist(threaded_df)
        result_df = keep_outer(promoted_df, "result")
    assert (files_exist(unscoped_df), files_exist(promoted_df), result_df.count()) == (
        True,
        False,
        2,
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
