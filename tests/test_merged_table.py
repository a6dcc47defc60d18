"""Tests that upserts read and rewrite only the affected id-range partitions and recover from a crash at any point."""

import random

import pytest
from pyspark.sql import functions as F

from funnelwright.session import session_settings
from funnelwright.sources import merged_table
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.sources.merged_table import PART_ROWS_SETTING, UpsertTable
from tests.compare import assert_rows_equal
from tests.datasets import make_dataframe

SCHEMA = "id bigint, version int"


@pytest.fixture
def open_table(spark, tmp_path):
    with session_settings(spark, {PART_ROWS_SETTING: "1024"}):
        yield lambda: UpsertTable(
            spark, str(tmp_path), SCHEMA, "id", [F.desc("version")]
        )


@pytest.fixture
def table(spark, open_table):
    """Return a table with ten id-range partitions and every row at version 1."""
    open_table().merge(spark.range(10_240).withColumn("version", F.lit(1)))
    return open_table()


def files_by_range(table_dir):
    return {
        int(part.name.split("=")[1]): set(part.glob("*.parquet"))
        for part in table_dir.glob("rows/id_range=*")
    }


def read_updated_rows(table):
    return table.read().where("version != 1")


def test_merge_does_not_read_unaffected_partitions(spark, table, tmp_path):
    before = files_by_range(tmp_path)
    assert sorted(before) == list(range(10))
    originals = {
        path: path.read_bytes()
        for id_range in (0, 1, 2, 4, 5, 6, 8, 9)
        for path in before[id_range]
    }
    for path in originals:
        path.write_text("spoiled for the test")
    table.merge(
        make_dataframe(
            spark, SCHEMA, [(3100, 2), (3100, 3), (7200, 0), (7201, 1), (12_000, 5)]
        ),
        source="b",
    )
    for path, content in originals.items():
        path.write_bytes(content)

    after = files_by_range(tmp_path)
    assert {
        id_range for id_range in after if after[id_range] != before.get(id_range)
    } == {3, 11}
    assert_rows_equal(read_updated_rows(table), [(3100, 3), (12_000, 5)])
    assert spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count() == 10_241
    assert table.marker().notes == {"source": "b"}


def test_stale_or_unchanged_rows_write_no_data_files(spark, table, tmp_path):
    before = files_by_range(tmp_path)
    for rows in ([(5, 1), (6, 0)], []):
        table.merge(make_dataframe(spark, SCHEMA, rows))
    assert files_by_range(tmp_path) == before and (
        table.marker().batch,
        table.marker().revision,
    ) == (2, 1)


def test_crash_before_commit_leaves_table_unchanged(
    spark, table, open_table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(JsonMetadataStore, "record", lambda *_, **__: 1 / 0)
        table.merge(make_dataframe(spark, SCHEMA, [(1, 2)]))
    assert (
        read_updated_rows(open_table()).count() == 0
        and open_table().read().count() == 10_240
    )


def test_crash_during_partition_overwrite_loses_no_data(
    spark, table, open_table, tmp_path, monkeypatch
):
    original_write = UpsertTable._write

    def fail_after_partial_write(self, df, name, mode):
        original_write(
            self, df.where("id < 500") if mode == "dynamic" else df, name, mode
        )
        assert mode != "dynamic", "connection lost"

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="connection lost"
    ):
        patch.setattr(UpsertTable, "_write", fail_after_partial_write)
        table.merge(make_dataframe(spark, SCHEMA, [(1, 2), (9000, 2)]))
    assert (
        spark.read.parquet(f"{tmp_path}/rows").count()
        < open_table().read().count()
        == 10_240
    )
    assert_rows_equal(read_updated_rows(open_table()), [(1, 2), (9000, 2)])

    open_table().merge(make_dataframe(spark, SCHEMA, [(4000, 2)]))
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 10_240
    assert_rows_equal(read_updated_rows(open_table()), [(1, 2), (4000, 2), (9000, 2)])


@pytest.mark.parametrize("spacing", ["random", "far apart", "two clusters"])
def test_sparse_and_dense_ids_yield_similar_partition_counts(
    spark, open_table, tmp_path, spacing
):
    rng = random.Random(1)
    ids = {
        "random": [rng.randrange(-(2**63), 2**63) for _ in range(10_000)],
        "far apart": [i * 2**30 for i in range(10_000)],
        "two clusters": [i // 2 + i % 2 * 2**55 for i in range(10_000)],
    }[spacing]
    table = open_table()
    for rows in ([], [(key, 1) for key in ids], [(key, 2) for key in ids[::1000]]):
        table.merge(make_dataframe(spark, SCHEMA, rows))
    assert 4 <= len(files_by_range(tmp_path)) <= 25 and table.read().count() == 10_000
    assert_rows_equal(read_updated_rows(table), [(key, 2) for key in ids[::1000]])


def load_sparse_then_dense_ids(spark, table):
    """Merge three sparse ids, then 20,480 dense ids that would all fall into one of the resulting wide partitions."""
    table.merge(make_dataframe(spark, SCHEMA, [(0, 1), (2**40, 1), (2**50, 1)] * 2))
    table.merge(
        spark.range(20_480).withColumn(
            "version", F.when(F.col("id") == 0, 2).otherwise(1)
        )
    )


def test_table_growth_triggers_repartitioning_that_restores_pruning(
    spark, open_table, tmp_path
):
    load_sparse_then_dense_ids(spark, open_table())
    partition_sizes = (
        spark.read.parquet(f"{tmp_path}/rows").groupBy("id_range").count().collect()
    )
    assert max(size for _, size in partition_sizes) < 2 * 1024
    assert (
        sum(size for _, size in partition_sizes) == open_table().marker().rows == 20_482
    )

    before = files_by_range(tmp_path)
    open_table().merge(make_dataframe(spark, SCHEMA, [(5_000, 2), (20_480, 3)]))
    after = files_by_range(tmp_path)
    assert {
        id_range for id_range in after if after[id_range] != before.get(id_range)
    } == {4, 20}
    assert_rows_equal(
        read_updated_rows(open_table()), [(0, 2), (5_000, 2), (20_480, 3)]
    )
    assert open_table().marker().rows == 20_483 and not list(tmp_path.glob("staged-*"))


def test_crash_during_repartitioning_loses_no_data(
    spark, open_table, tmp_path, monkeypatch
):
    original_write = UpsertTable._write

    def fail_after_partial_write(self, df, name, mode):
        is_full_rewrite = name == "rows" and self.marker().is_whole
        original_write(
            self, df.where("id < 500") if is_full_rewrite else df, name, mode
        )
        assert not is_full_rewrite, "connection lost"

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="connection lost"
    ):
        patch.setattr(UpsertTable, "_write", fail_after_partial_write)
        load_sparse_then_dense_ids(spark, open_table())
    assert (
        spark.read.parquet(f"{tmp_path}/rows").count()
        < open_table().read().count()
        == 20_482
    )

    open_table().merge(make_dataframe(spark, SCHEMA, [(2**50, 2)]))
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 20_482
    assert_rows_equal(read_updated_rows(open_table()), [(0, 2), (2**50, 2)])


# Covers duplicate ids, null versions, ids updated by several batches, a batch with only stale or tied versions,
# and an empty batch.
BATCHES = {
    "a": [(1, 2), (1, 3), (1, 3), (5_000, None), (20_000, None)],
    "b": [(1, 2), (9_000, 2), (20_000, 4)],
    "c": [(1, 3), (7_000, 1), (20_000, 2)],
    "d": [],
    "e": [(1, 5), (20_001, 2)],
}
EXPECTED_AFTER_BATCHES = [(1, 5), (9_000, 2), (20_000, 4), (20_001, 2)]


def merge_in_turn(spark, table, batches):
    df = make_dataframe(
        spark,
        f"{SCHEMA}, batch string",
        [(*row, name) for name, rows in batches.items() for row in rows],
    )
    table.merge_in_turn(df, "batch", [(name, {"source": name}) for name in batches])


def test_sequential_batches_share_one_lookup_and_one_rewrite(
    spark, table, tmp_path, monkeypatch
):
    before = files_by_range(tmp_path)
    original_scan = UpsertTable._scan
    scanned = []
    monkeypatch.setattr(
        UpsertTable,
        "_scan",
        lambda self, *names: scanned.extend(names) or original_scan(self, *names),
    )
    merge_in_turn(spark, table, BATCHES)
    assert [
        name.partition("-")[0] for name in scanned if not name.startswith("log-")
    ] == ["rows", "rows", "staged"]

    after = files_by_range(tmp_path)
    assert {
        id_range for id_range in after if after[id_range] != before.get(id_range)
    } == {0, 8, 19}
    assert_rows_equal(read_updated_rows(table), EXPECTED_AFTER_BATCHES)
    assert (
        spark.read.parquet(*map(str, tmp_path.rglob("*.parquet"))).count()
        == table.marker().rows
        == 10_242
    )
    assert (table.marker().revision, table.marker().notes) == (4, {"source": "e"})


def test_crash_during_sequential_merge_keeps_last_committed_batch(
    spark, table, open_table, monkeypatch
):
    original_record = JsonMetadataStore.record

    def fail_on_last_batch(store, name, **metadata):
        assert metadata["notes"] != {"source": "e"}, "connection lost"
        original_record(store, name, **metadata)

    with monkeypatch.context() as patch, pytest.raises(
        AssertionError, match="connection lost"
    ):
        patch.setattr(JsonMetadataStore, "record", fail_on_last_batch)
        merge_in_turn(spark, table, BATCHES)
    assert_rows_equal(
        read_updated_rows(open_table()), [(1, 3), (9_000, 2), (20_000, 4)]
    )
    assert open_table().read().count() == 10_241 and open_table().marker().notes == {
        "source": "d"
    }

    merge_in_turn(spark, open_table(), {"e": BATCHES["e"]})
    assert_rows_equal(read_updated_rows(open_table()), EXPECTED_AFTER_BATCHES)
    assert all("/rows/" in file for file in open_table().read().inputFiles())


def test_sequential_batches_populate_and_repartition_empty_table(
    spark, open_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged_table, "_BATCHES_PER_REWRITE", 2)
    initial_batches = {
        "none": [],
        "far": [(0, 1), (2**40, 1), (2**50, 1)],
        "many": [(key, 1) for key in range(10_240)],
    }
    merge_in_turn(spark, open_table(), initial_batches | BATCHES)
    assert_rows_equal(read_updated_rows(open_table()), EXPECTED_AFTER_BATCHES)
    assert (
        spark.read.parquet(f"{tmp_path}/rows").count()
        == open_table().marker().rows
        == 10_244
    )
    assert len(files_by_range(tmp_path)) > 4 and not list(tmp_path.glob("log-*"))
