"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from funnelwright.session import run_concurrently, session_settings
from funnelwright.sources.batch_output import BatchOutput
from funnelwright.streaming.state import STATE_SETTINGS


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and tables in a single `output` folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the latest batch. Call this again after more batches are processed."""

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query on streaming DataFrames from any source. The `trigger` defaults to `availableNow`."""
        writer = self._sink(self._prepare(*streams).writeStream)
        writer = writer.option("checkpointLocation", f"{self.output}/checkpoint")
        with session_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all pending input and return the job's result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""


class ForeachBatchJob(StreamJob):
    """A streaming job that writes its tables with `foreachBatch`.

    Spark replays a micro-batch if the query stopped before checkpointing it. Table writes are idempotent, so every
    input row takes effect exactly once. Spark saves state only when a batch is computed, so a stateful job must fully
    compute every batch, even one that its tables have already committed.
    """

    _OUTPUT_MODE = "update"

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode(self._OUTPUT_MODE).foreachBatch(
            lambda df, batch_id: self._apply(df, batch_id + 1)
        )

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_number: int) -> None:
        """Apply one micro-batch to the tables. Batch numbers start at 1; 0 is reserved for a table's initial load."""

    def _commit_all(
        self, batch_number: int, updates: Mapping[BatchOutput, DataFrame]
    ) -> None:
        """Commit one batch to several tables concurrently."""
        run_concurrently(
            self.spark,
            {
                table: partial(table.commit, batch_number, df)
                for table, df in updates.items()
            },
        )
