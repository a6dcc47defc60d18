"""Parquet sinks for streaming micro-batches.

Each batch writes its rows, then a commit marker. Uncommitted rows are never read, so a failure mid-batch leaves the
previous output readable, and replaying a batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelwright.operators.reshape import create_empty_df
from funnelwright.sources.ledger import JsonMetadataStore
from funnelwright.sources.parquet import read_parquet


class BatchOutput(ABC):
    """Base class for an output folder with a fixed schema and a commit marker per batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = folder
        self._markers = JsonMetadataStore(spark, f"{folder}/_batches")

    def commit(self, batch_id: int, df: DataFrame, **metadata: Any) -> None:
        """Write `df` as batch `batch_id`, unless it is already committed. Batch IDs must be consecutive."""
        last_batch_id = self._markers.last_number()
        if last_batch_id is not None and batch_id > last_batch_id + 1:
            raise ValueError(
                f"Batch {batch_id} can't follow batch {last_batch_id} in {self._folder}"
            )
        if last_batch_id is None or batch_id > last_batch_id:
            df.to(self.schema).write.mode("overwrite").parquet(self.folder_of(batch_id))
            self._markers.record(str(batch_id), **metadata)

    def read(self) -> DataFrame:
        """Read the output as of the last committed batch."""
        last_batch_id = self._markers.last_number()
        return (
            create_empty_df(self._spark, self.schema)
            if last_batch_id is None
            else self._read_up_to(last_batch_id)
        )

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata committed with a batch, such as the writer's watermark."""
        return self._markers.read(str(batch_id))

    @abstractmethod
    def folder_of(self, batch_id: int) -> str:
        """Return the output folder for a batch."""

    @abstractmethod
    def _read_up_to(self, batch_id: int) -> DataFrame:
        """Read the output, given the ID of the last committed batch."""


class AppendOnlyTable(BatchOutput):
    """An append-only table partitioned by batch ID."""

    def folder_of(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def _read_up_to(self, batch_id: int) -> DataFrame:
        df = self._spark.read.schema(f"{self.schema.toDDL()}, batch bigint").parquet(
            self._folder
        )
        return df.where(F.col("batch") <= batch_id).drop("batch")


class SnapshotTable(BatchOutput):
    """A table that each batch replaces. Writes alternate between two folders to keep the last snapshot readable."""

    def folder_of(self, batch_id: int) -> str:
        return f"{self._folder}/{'odd' if batch_id % 2 else 'even'}-batches"

    def _read_up_to(self, batch_id: int) -> DataFrame:
        return read_parquet(self._spark, self.folder_of(batch_id), self.schema)
