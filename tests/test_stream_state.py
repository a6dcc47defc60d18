"""Tests for the stateful streaming operators, one micro-batch at a time."""

import random
from collections import Counter

from pyspark.sql import functions as F

from funnelwright.session import session_settings
from funnelwright.sources.schemas import RAW_SCHEMAS
from funnelwright.streaming.offers import AcceptanceTrendJob, TimeToHireJob
from funnelwright.streaming.state import STATE_SETTINGS, changelog, deduplicate_stream
from tests.compare import assert_rows_equal
from tests.datasets import day, make_dataframe, timestamp_at_day
from tests.test_restarts import feed


def run_batches(spark, base_dir, operator, schema, batches):
    """Return the rows `operator` emits for each batch, restarting the query from its checkpoint between batches."""
    emitted = []
    for batch_index, rows in enumerate(batches):
        make_dataframe(spark, schema, rows).coalesce(1).write.parquet(
            f"{base_dir}/input/{batch_index}"
        )
        writer = operator(
            spark.readStream.schema(schema).parquet(f"{base_dir}/input/*")
        ).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: emitted.append(batch_df.collect())
        ).trigger(availableNow=True)
        with session_settings(spark, STATE_SETTINGS):
            writer.start(checkpointLocation=f"{base_dir}/checkpoint").awaitTermination()
    return emitted


def stored_size_bytes(directory):
    return sum(
        path.stat().st_size
        for path in directory.rglob("*")
        if path.is_file() and "input-" not in str(path)
    )


def test_drops_duplicates_regardless_of_age(spark, tmp_path):
    batches = [
        [(1, "a")] * 30_000 + [(2**62, None)],
        [(3, "c")],
        [(2**62, None), (1, "a"), (4, "d")],
    ]
    emitted = run_batches(
        spark,
        tmp_path,
        lambda df: deduplicate_stream(df, "id"),
        "id long, text string",
        batches,
    )
    assert [sorted(rows) for rows in emitted] == [
        [(1, "a"), (2**62, None)],
        [(3, "c")],
        [(4, "d")],
    ]


def test_changelog_retracts_superseded_version_and_ignores_lower_priority_version(
    spark, tmp_path
):
    batches = [
        [(1, None, "unranked"), (-1, 5, "other")],
        [(1, 7, "first")],
        [(1, 9, "late"), (-1, 5, "other")],
    ]
    emitted = run_batches(
        spark,
        tmp_path,
        lambda versions: changelog(versions, "id", [F.col("rank")], ["text"]),
        "id long, rank long, text string",
        [*batches, [(1, -(2**63), None)]],
    )
    assert [dict(rows) for rows in emitted] == [
        {"unranked": 1, "other": 1},
        {"unranked": -1, "first": 1},
        {},
        {"first": -1, None: 1},
    ]


def test_changelog_weights_sum_to_join_result_after_each_batch(spark, tmp_path):
    rng = random.Random(1)

    def make_random_row():
        key = rng.choice([0, rng.randrange(-70, 70), 2**63 - 1 - rng.randrange(3)])
        if rng.random() < 0.5:
            return key, True, None, None, day(rng.randrange(3))
        return (
            key,
            False,
            rng.choice([None, *range(30)]),
            rng.choice([None, "", "z", "é", "\uffff", "😀", '"']),
            None,
        )

    def join_facts(df):
        facts = df.where("is_fact").select("id", "day")
        return changelog(
            df.where("NOT is_fact"),
            "id",
            [F.col("rank"), F.col("text")],
            ["text"],
            facts,
        )

    batches = [[make_random_row() for _ in range(200)] for _ in range(4)]
    emitted = run_batches(
        spark,
        tmp_path,
        join_facts,
        "id long, is_fact boolean, rank int, text string, day date",
        batches,
    )
    seen, net_weights = [], Counter()
    for rows, changes in zip(batches, emitted, strict=True):
        seen += rows
        for text, fact_date, weight in changes:
            net_weights[text, fact_date] += weight
        versions = [
            (rank is None, rank, text is None, text, key)
            for key, is_fact, rank, text, _ in seen
            if not is_fact
        ]
        current = {key: text for *_, text, key in sorted(versions, reverse=True)}
        assert net_weights == Counter(
            (current[key], fact_date)
            for key, is_fact, *_, fact_date in seen
            if is_fact and key in current
        )
    assert any(weight < 0 for changes in emitted for *_, weight in changes)


def test_state_written_per_batch_does_not_scale_with_offer_count(spark, tmp_path):
    offers = make_dataframe(
        spark,
        RAW_SCHEMAS["offers"],
        [(key, 1, day(key % 60), None, True) for key in range(60_000)],
    )
    changes = [
        (change_id, timestamp_at_day(90), True, 6_001 * change_id)
        for change_id in range(10)
    ]
    batches = [
        make_dataframe(spark, RAW_SCHEMAS["offer_changes"], rows)
        for rows in ([], changes)
    ]
    job = AcceptanceTrendJob(spark, str(tmp_path), offers)
    feed(job, batches[:1])
    initial_size = stored_size_bytes(tmp_path / "checkpoint/state")
    assert_rows_equal(
        feed(job, batches),
        [(day(0), 30_990, 30_990, 100.0), (day(31), 29_000, 29_000, 100.0)],
    )
    assert (
        stored_size_bytes(tmp_path / "checkpoint/state") - initial_size
        < initial_size / 20
    )


def test_incremental_batch_does_not_rewrite_stored_applications(spark, tmp_path):
    applications = [
        (i, f"Name {i}", None, day(1), None, "Sales") for i in range(40_000)
    ]
    corrections = [(7, "Name 7", None, day(0), None, "Design")]
    hires = [(i, 7 + 4_000 * i, day(11), None, True) for i in range(10)]
    candidates = [
        make_dataframe(spark, RAW_SCHEMAS["candidates"], rows)
        for rows in (applications, corrections)
    ]
    offers = [
        make_dataframe(spark, RAW_SCHEMAS["offers"], rows) for rows in ([], hires)
    ]
    job = TimeToHireJob(spark, str(tmp_path))
    feed(job, candidates[:1], offers[:1])
    initial_size = stored_size_bytes(tmp_path)
    assert_rows_equal(
        feed(job, candidates, offers),
        [("Design", day(0), 1, 11.0), ("Sales", day(0), 9, 10.0)],
    )
    assert stored_size_bytes(tmp_path) - initial_size < initial_size / 20
