"""Tests that streaming and incremental jobs give the same result regardless of batch boundaries and restarts."""

import inspect
from itertools import count

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from funnelwright.plans import incremental, streams
from funnelwright.plans.index import discover_queries
from funnelwright.sources.schemas import RAW_SCHEMAS
from funnelwright.sources.tables import Tables
from funnelwright.streaming.candidates import CandidateIngestionJob
from funnelwright.streaming.events import (
    CandidateStatusJob,
    CleanEventsJob,
    UncontactedAlertsJob,
    WeeklyStageCountsJob,
)
from funnelwright.streaming.offers import AcceptanceTrendJob, TimeToHireJob
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.datasets import (
    append_table_files,
    generate_edge_case_tables,
    day,
    make_dataframe,
    timestamp_at_day,
)

QUERIES = discover_queries()
RESUMABLE_QUERIES = [
    name for name in QUERIES if name.startswith(("stream_", "merge_", "upsert_"))
]
FILE_STREAM_QUERIES = [
    name
    for name in RESUMABLE_QUERIES
    if "files_per_batch" in inspect.signature(QUERIES[name]).parameters
]


def feed(job, *inputs):
    """Restart the job for each batch of input and return its result. Previously written batches are not overwritten."""
    for batch_index, batch_dfs in enumerate(zip(*inputs, strict=True)):
        input_streams = []
        for input_index, df in enumerate(batch_dfs):
            df.write.mode("ignore").parquet(
                f"{job.output}/input-{input_index}/{batch_index}"
            )
            input_streams.append(
                job.spark.readStream.schema(df.schema).parquet(
                    f"{job.output}/input-{input_index}/*"
                )
            )
        job.catch_up(*input_streams)
    return job.result()


@pytest.fixture
def deliveries(spark):
    """Return a factory that builds one DataFrame per list of rows, using a raw table's schema."""
    return lambda table, *batches: [
        make_dataframe(spark, RAW_SCHEMAS[table], rows) for rows in batches
    ]


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Return a directory with the same rows as `awkward_dir`, split into three files per table."""
    data_dir = tmp_path_factory.mktemp("scattered")
    tables = generate_edge_case_tables(seed=1)
    for part in range(3):
        append_table_files(data_dir, tables, part, 3)
    return str(data_dir)


def test_clean_events_stay_append_only_after_mid_batch_failure(
    spark, awkward_dir, scattered_dir, tmp_path
):
    raw_tables = Tables.from_parquet(spark, scattered_dir)
    table_path = tmp_path / "events"
    event_stream = Tables.as_streams(
        spark, scattered_dir, files_per_batch=1
    ).stage_events
    file_dfs = [
        spark.read.parquet(f"{scattered_dir}/stage_events.parquet/part-{part}.parquet")
        for part in range(3)
    ]
    failing_event_id = (
        file_dfs[2].subtract(file_dfs[0]).subtract(file_dfs[1]).first().event_id
    )

    class FailingCleanEventsJob(CleanEventsJob):
        def _prepare(self, events):
            failure = F.when(
                F.col("event_id") == failing_event_id, F.raise_error("connection lost")
            )
            return (
                super()
                ._prepare(events)
                .withColumn("outcome", failure.otherwise(F.col("outcome")))
            )

    with pytest.raises(StreamingQueryException, match="connection lost"):
        FailingCleanEventsJob(spark, str(tmp_path), raw_tables.recruiters).catch_up(
            event_stream
        )
    job = CleanEventsJob(spark, str(tmp_path), raw_tables.recruiters)
    assert job.result().count() == file_dfs[0].union(file_dfs[1]).distinct().count()
    committed_files = set(job.result().inputFiles())
    assert_matches_sql(job.catch_up(event_stream), "stream_clean_events", awkward_dir)
    assert (
        committed_files < set(job.result().inputFiles())
        and (table_path / "_spark_metadata").exists()
    )
    assert list(tmp_path.glob("checkpoint/state/0/*/*.changelog"))


@pytest.mark.parametrize(
    "seen_first",
    [[0], [0, 2]],
    ids=["split inside a timestamp", "delivered out of order"],
)
def test_resumed_run_has_no_false_alerts(spark, dataset, tmp_path, seen_first):
    candidates = [(candidate_id, "Kim", None, day(0)) for candidate_id in (1, 2, 3)]
    entries = [(1, 1.375), (2, 1.375), (1, 8)]
    events = [
        {"event_id": i, "candidate_id": key, "recorded_at": timestamp_at_day(days)}
        for i, (key, days) in enumerate(entries)
    ]
    for input_rows in ([events[i] for i in seen_first], events):
        data_dir = dataset(candidates=candidates, stage_events=input_rows)
        alerts = streams.stream_uncontacted_alerts(
            spark, data_dir, str(tmp_path), deliveries=1
        )
    assert_rows_equal(alerts, [(3, day(0), day(3))])


def test_resumed_run_counts_late_and_duplicate_failures(spark, dataset, tmp_path):
    old, new, late = (
        {"event_id": i, "outcome": "fail", "recorded_at": timestamp_at_day(days)}
        for i, days in enumerate([0, 30, 0])
    )
    for input_rows in ([old, new], [old, new, new, {**late, "reject_reason": "Pay"}]):
        daily_rates = streams.stream_missing_reason_rate(
            spark, dataset(stage_events=input_rows), str(tmp_path), deliveries=1
        )
    assert_rows_equal(daily_rates, [(day(0), 2, 1, 50.0), (day(30), 2, 2, 100.0)])


def test_merges_second_batch_for_already_merged_date(spark, dataset, tmp_path):
    # The raw value " li" sorts before "Fairs" and wins the tie-break; its normalized name would lose.
    first_batch = [(1, "Kim", " li", day(0), None, None, day(213))]
    second_batch = [
        (candidate_id, "Kim", "Fairs", day(0), None, None, day(213))
        for candidate_id in (1, 2)
    ]
    for input_rows in (first_batch, second_batch):
        merged_df = incremental.merge_candidate_imports(
            spark, dataset(candidate_imports=input_rows), str(tmp_path)
        )
    assert_rows_equal(
        merged_df.select("candidate_id", "source_channel"),
        [(1, "LinkedIn"), (2, "Fairs")],
    )


def test_restatement_is_idempotent_when_rows_are_replayed(spark, dataset, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    diff_rows = collect_sorted_rows(
        incremental.restate_published_reports(spark, dataset(**tables), str(tmp_path))
    )
    assert {row[-1] for row in diff_rows} > {"unchanged"}
    for replay_rows in (lambda rows: rows + rows[:1], lambda rows: rows[::3]):
        replayed = {
            name: replay_rows(tables[name])
            for name in ("candidate_imports", "offer_changes")
        }
        assert_rows_equal(
            incremental.restate_published_reports(
                spark, dataset(**tables | replayed), str(tmp_path)
            ),
            diff_rows,
        )
    assert sorted(path.name for path in tmp_path.glob("reports/edition-*")) == [
        "edition-1",
        "edition-2",
    ]


def test_restatement_keeps_previous_version_and_ignores_duplicate_batch(
    spark, dataset, tmp_path
):
    data_dir = dataset(
        candidates=[(1, "Kim", None, day(10), "Mid", "Sales")],
        offers=[(1, 1, day(20), None, True)],
        candidate_imports=[(1, "Kim", None, day(4), "Mid", "Design", day(213))],
        offer_changes=[(1, timestamp_at_day(200), False, 2, 1, day(21), None, False)],
    )
    for _ in range(2):
        diff_df = incremental.restate_published_reports(spark, data_dir, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("reports/edition-*")) == [
        "edition-1",
        "edition-2",
    ]
    expected = [
        ("time_to_hire", "Sales", None, "mean_tth_days", 10.0, None, "removed"),
        ("time_to_hire", "Design", None, "mean_tth_days", None, 16.0, "added"),
        ("acceptance_trend", None, day(0), "accepted", 1.0, 1.0, "unchanged"),
        ("acceptance_by_level", "Mid", day(0), "accepted", 1.0, 1.0, "unchanged"),
        (
            "acceptance_by_level",
            "Mid",
            day(0),
            "acceptance_pct",
            100.0,
            50.0,
            "changed",
        ),
    ]
    assert_rows_equal(
        diff_df.where("metric IN ('mean_tth_days', 'accepted', 'acceptance_pct')"),
        expected,
    )


@pytest.mark.parametrize("name", ["stream_candidate_files", "stream_time_to_hire"])
def test_restarted_stream_reads_only_new_files(spark, awkward_dir, tmp_path, name):
    for part in range(2):
        data_dir = append_table_files(
            tmp_path / "data", generate_edge_case_tables(seed=1), part, 2
        )
        result = QUERIES[name](spark, data_dir, f"{tmp_path}/job")
    assert_matches_sql(result, name, awkward_dir)


def test_stream_reads_partitioned_table_and_raises_on_missing_table(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(AnalysisException, match="does not exist"):
        streams.stream_candidate_files(spark, str(tmp_path))
    lines_df = spark.read.parquet(f"{awkward_dir}/export_lines.parquet")
    lines_df.write.parquet(f"{tmp_path}/export_lines.parquet", partitionBy="feed")
    assert_matches_sql(
        streams.stream_candidate_files(spark, str(tmp_path)),
        "stream_candidate_files",
        awkward_dir,
    )


def test_deduplicates_events_across_batches(spark, deliveries, tmp_path):
    newer = (5, 1, "Panel", day(9), 7, "fail", None, timestamp_at_day(9))
    older = (2**40, 1, "Screen", day(1), 8, "pass", None, timestamp_at_day(400))
    events = deliveries("stage_events", [newer], [older], [newer, older])
    (recruiters,) = deliveries("recruiters", [(7, "Kim")])

    cleaned_df = feed(CleanEventsJob(spark, f"{tmp_path}/clean", recruiters), events)
    assert_rows_equal(
        cleaned_df.select("event_id", "recruiter_name"), [(5, "Kim"), (2**40, None)]
    )
    assert_rows_equal(
        feed(CandidateStatusJob(spark, f"{tmp_path}/status"), events),
        [(1, "Panel", "fail", 7, day(9), 2, 8)],
    )
    weekly_job = WeeklyStageCountsJob(spark, f"{tmp_path}/weekly")
    assert_rows_equal(feed(weekly_job, events), [(day(7), "Panel", 1, 0, 1, 0)])
    assert_rows_equal(weekly_job.late_events(), [older])


def test_alert_fires_once_event_time_advances_and_is_not_retracted(
    spark, deliveries, tmp_path
):
    (candidates,) = deliveries(
        "candidates",
        [(candidate_id, "Kim", None, day(0)) for candidate_id in (1, 2, 3)],
    )
    entries = [(1, 3.1), (2, 3.9), (None, 4.0), (3, 5.0)]
    rows = [
        {"event_id": i, "candidate_id": key, "recorded_at": timestamp_at_day(days)}
        for i, (key, days) in enumerate(entries)
    ]
    events = deliveries("stage_events", *[[row] for row in rows])
    job = UncontactedAlertsJob(spark, str(tmp_path), candidates)
    assert_rows_equal(feed(job, events[:2]), [])
    assert_rows_equal(feed(job, events[:3]), [(3, day(0), day(3))])
    assert_rows_equal(feed(job, events), [(3, day(0), day(3))])


def test_updated_offer_moves_to_new_month_and_stale_change_is_ignored(
    spark, deliveries, tmp_path
):
    (offers,) = deliveries(
        "offers", [(1, 1, day(0), None, None), (2, 2, day(0), None, True)]
    )
    changes = deliveries(
        "offer_changes",
        [
            (10, timestamp_at_day(50), False, 1, 1, day(31), None, True),
            (11, timestamp_at_day(50), True, 2),
        ],
        [(12, timestamp_at_day(40), False, 2, 2, day(0), None, True)],
    )
    job = AcceptanceTrendJob(spark, str(tmp_path), offers)
    assert_rows_equal(job.result(), [(day(0), 2, 1, 50.0)])
    assert_rows_equal(feed(job, changes), [(day(31), 1, 1, 100.0)])


def test_earlier_application_corrects_time_to_hire(spark, deliveries, tmp_path):
    original = (1, "Kim", None, day(10), None, "Sales")
    earlier = (1, "Kim", None, day(4), None, "Design")
    candidates = deliveries("candidates", [], [original], [earlier])
    offers = deliveries("offers", [(1, 1, day(20), None, True)], [], [])
    job = TimeToHireJob(spark, str(tmp_path))
    assert_rows_equal(
        feed(job, candidates[:2], offers[:2]), [("Sales", day(0), 1, 10.0)]
    )
    assert_rows_equal(feed(job, candidates, offers), [("Design", day(0), 1, 16.0)])


def test_running_job_ingests_new_files_and_quarantines_invalid_lines(spark, tmp_path):
    # The invalid lines are synthetic test data.
    files = {
        "a.csv": 'header\n1,"Ott, Eli", li ,2024-01-01,,\n',
        "b.csv": '9,Max,,,,\r\n,Kim,,,,\r\n\r\n2,"Kim',
    }
    (tmp_path / "inbox").mkdir()
    job = CandidateIngestionJob(spark, f"{tmp_path}/job")
    query = job.watch(f"{tmp_path}/inbox", processingTime="100 milliseconds")
    try:
        for name, text in files.items():
            (tmp_path / name).write_text(text, newline="")
            (tmp_path / "inbox" / name).hardlink_to(tmp_path / name)
            query.processAllAvailable()
    finally:
        query.stop()
    job.watch(f"{tmp_path}/inbox").awaitTermination()
    basename_cols = {"file_name": F.substring_index("file_name", "/", -1)}
    assert_rows_equal(
        job.result().withColumns(basename_cols),
        [("a.csv", 1, "Ott, Eli", "LinkedIn", day(0), None, None)],
    )
    expected_quarantined = [
        ("b.csv", 2, ",Kim,,,,", "bad_value"),
        ("b.csv", 4, '2,"Kim', "malformed"),
    ]
    assert_rows_equal(job.quarantine().withColumns(basename_cols), expected_quarantined)
