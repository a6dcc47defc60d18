"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelwright.sources.paths import is_file, check_not_overwriting_input


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder. The explicit schema avoids reading the footers for schema inference."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read a Parquet file or folder as a stream: existing files first, then new files as they arrive."""
    if is_file(spark, path):
        # The file source treats a plain path as a folder, so a single file must be passed as a glob pattern.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return a DataFrame that reads the written files."""
    check_not_overwriting_input(rows, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return read_parquet(rows.sparkSession, path, rows.schema).select(rows.columns)
