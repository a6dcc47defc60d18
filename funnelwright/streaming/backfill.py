"""Backfill a time-dependent streaming job from stored rows in time order, which the file source doesn't guarantee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelwright.operators.reshape import digests, split_by_range
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.streaming.job import StreamJob
from funnelwright.workspace import materialize


def backfill(
    job: StreamJob, df: DataFrame, time_col: str, num_chunks: int
) -> DataFrame:
    """Run `job` on the unprocessed rows of `df`, split into `num_chunks` chunks by `time_col`, and return its result.

    Each chunk is written to the job's inbox folder and processed before the next is written. The job therefore never
    reads a partially written chunk from an interrupted run: the next call overwrites it first.
    """
    inbox_dir = f"{job.output}/inbox"
    written_log = JsonMetadataStore(job.spark, f"{inbox_dir}/_written")
    processed_log = JsonMetadataStore(job.spark, f"{inbox_dir}/_processed")

    def process_chunk(chunk_id: str) -> None:
        if not processed_log.has(chunk_id):
            job.catch_up(
                job.spark.readStream.schema(df.schema).parquet(
                    f"{inbox_dir}/delivery-*"
                )
            )
            processed_log.record(chunk_id)

    pending_df = df
    last_chunk = len(written_log.names())
    if last_chunk:
        process_chunk(str(last_chunk))
        # Resume an interrupted run with its remaining chunk count, so that retries don't produce ever smaller chunks.
        num_chunks = written_log.read(str(last_chunk)).get("parts_left") or num_chunks
        chunk_paths = (
            f"{inbox_dir}/delivery-{chunk_number}"
            for chunk_number in range(1, last_chunk + 1)
        )
        pending_df = _find_unprocessed_rows(
            df, job.spark.read.schema(df.schema).parquet(*chunk_paths), time_col
        )
    for chunk_number, chunk_df in enumerate(
        split_by_range(pending_df, F.col(time_col), num_chunks), start=last_chunk + 1
    ):
        chunk_df.write.mode("overwrite").parquet(f"{inbox_dir}/delivery-{chunk_number}")
        written_log.record(
            str(chunk_number), parts_left=last_chunk + num_chunks - chunk_number
        )
        process_chunk(str(chunk_number))
    return job.result()


def _find_unprocessed_rows(
    df: DataFrame, processed_df: DataFrame, time_col: str
) -> DataFrame:
    """Return `df` EXCEPT ALL `processed_df`, including late rows. Only days whose digests differ are diffed by row."""
    date_col = F.to_date(time_col)
    processed_digests = digests(processed_df, date_col)
    changed_days = [
        day
        for day, digest in digests(df, date_col).items()
        if digest != processed_digests.get(day)
    ]
    is_partial_day = date_col.isin(
        [day for day in changed_days if day in processed_digests]
    )
    late_df = materialize(
        df.where(is_partial_day).exceptAll(processed_df.where(is_partial_day)),
        "stragglers",
    )
    return df.where(
        date_col.isin([day for day in changed_days if day not in processed_digests])
    ).unionByName(late_df)
