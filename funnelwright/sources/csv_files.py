"""Readers and writers for folders of CSV files with headers. Values round-trip losslessly."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from funnelwright.functions.parsing import split_raw_fields, unquote
from funnelwright.operators.reshape import column_called, create_empty_df, union_by_name
from funnelwright.sources.csv_records import read_records
from funnelwright.sources.paths import exact_path, check_not_overwriting_input

# Quoted values may contain line breaks, so splitting a file across tasks takes an extra step. Capping file size avoids it.
MAX_RECORDS_PER_FILE = 2_000_000

# Splitting pays off for files larger than this multiple of `spark.sql.files.maxPartitionBytes`.
_MAX_BLOCKS_PER_TASK = 2

# Roughly the bytes one core can scan in the time it takes to start a Spark job.
_BYTES_PER_JOB_START = 4 << 20

# Opening files in remote storage is I/O-bound, so open several concurrently.
_MAX_OPEN_FILES = 16

# The fastest level already compresses about 5:1. Gzip files aren't splittable, so they get a lower record limit.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE // 2,
}
_GZIP_RATIO = 5

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Sentinel that the reader substitutes for unquoted empty fields and then converts to null. With the default (an empty
# string), quoted empty fields would become null too. The token is never written and can't collide with real values.
_NULL_TOKEN = uuid.uuid4().hex


def read_csv_typed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with an explicit schema. Unquoted empty fields are null, and quoted empty fields are empty strings.

    `null_values` lists additional null markers, such as `NA`. The read fails if a header doesn't match the schema or a
    value can't be cast to its type; use `sources.feeds` for files that may be malformed.

    Each small file is read by one task. Large files are split across tasks, with the same result. A large file falls
    back to one task only if malformed quoting makes its record boundaries ambiguous, which is checked eagerly.
    """
    block_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_large = (F.col("length") > _MAX_BLOCKS_PER_TASK * block_bytes).alias("is_large")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", is_large)
    )
    large_files = {file for file, _ in files_df.where("is_large").collect()}
    if not large_files:
        return _read_file_by_file(spark, path, schema, null_values)
    records = read_records(spark, sorted(map(exact_path, large_files)))
    splittable_files = large_files - {file for (file,) in records.damaged.collect()}
    dfs = [_cast_records(records.rows, schema, null_values).select("values.*")]
    if remaining_files := [
        exact_path(file)
        for file, _ in files_df.collect()
        if file not in splittable_files
    ]:
        dfs.append(_read_file_by_file(spark, remaining_files, schema, null_values))
    return union_by_name(dfs)


def read_csv_numbered(
    spark: SparkSession, path: str, schema: StructType, null_values: Sequence[str] = ()
) -> DataFrame:
    """Like `read_csv_typed`, but add `record_no`, each record's 1-based position in its file, excluding the header.

    Every file is split across tasks. Raises `ValueError` if a file has malformed quoting.
    """
    records = read_records(spark, path)
    if malformed_file := records.damaged.first():
        raise ValueError(
            f"{malformed_file.file_name} has a stray or unclosed quote, so its records can't be told apart."
        )
    return _cast_records(records.rows, schema, null_values).select(
        "record_no", "values.*"
    )


def _read_file_by_file(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    null_values: Sequence[str] = (),
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        nullValue=_NULL_TOKEN,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if not null_values:
        return reader.schema(schema).csv(path)
    raw_df = reader.schema(
        StructType([StructField(name, StringType()) for name in schema.names])
    ).csv(path)
    columns = [(column_called(field.name), field) for field in schema]
    return raw_df.select(
        [
            F.when(~raw.isin(*null_values), raw.cast(field.dataType)).alias(field.name)
            for raw, field in columns
        ]
    )


def _cast_records(
    records_df: DataFrame, schema: StructType, null_values: Sequence[str]
) -> DataFrame:
    """Validate and drop the headers, and return each record's `record_no` and a `values` struct cast to `schema`."""
    fields = F.col("fields")

    def raise_parse_error(reason: str) -> Column:
        return F.raise_error(
            F.format_string("Line %d of %s %s.", "line_no", "file_name", F.lit(reason))
        )

    def cast_field(index: int, field: StructField) -> Column:
        text = unquote(fields[index])
        typed_value = F.coalesce(
            text.try_cast(field.dataType),
            raise_parse_error(f"has an unreadable {field.name}"),
        )
        return F.when(
            (fields[index] != "") & ~text.isin(*null_values), typed_value
        ).alias(field.name)

    header_names = F.transform(fields, lambda field: F.lower(unquote(field)))
    is_data_row = (
        F.when(
            F.size(fields) != len(schema),
            raise_parse_error(f"doesn't have {len(schema)} fields"),
        )
        .when(F.col("record_no") > 0, True)
        .when(
            header_names != F.lit([name.lower() for name in schema.names]),
            raise_parse_error("isn't the header of the schema"),
        )
    )
    # Wrapping the split in a generator stops the optimizer from inlining it into every column expression.
    split_df = records_df.withColumn(
        "fields", F.explode(F.array(split_raw_fields(F.col("text"))))
    )
    return split_df.where(is_data_row).select(
        "record_no",
        F.struct(*map(cast_field, range(len(schema)), schema)).alias("values"),
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Like `read_csv_typed`, but match columns by header name, allowing any column order and extra columns.

    Returns the `schema` columns followed by the extra columns as strings, null where a file lacks them. The read fails
    if a file lacks a `schema` column that isn't `optional`. Optional columns missing from every file are omitted.
    """
    files_by_header = _group_files_by_header(spark, path)
    dfs = []
    for header, files in files_by_header.items():
        if missing_columns := [
            name for name in schema.names if name not in (*header, *optional)
        ]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing_columns)}.")
        file_schema = StructType(
            [
                (
                    schema[name]
                    if name in schema.names
                    else StructField(name, StringType())
                )
                for name in header
            ]
        )
        dfs.append(read_csv_typed(spark, files, file_schema, null_values))
    omitted_columns = set(optional).difference(*files_by_header)
    return union_by_name([create_empty_df(spark, schema).drop(*omitted_columns), *dfs])


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group file paths by header. Only one row per file is collected to the driver, as in a file listing."""
    files_by_header = {}
    for file, line in sorted(_read_first_lines(spark, path).items()):
        header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
        files_by_header.setdefault(header, []).append(exact_path(file))
    return files_by_header


def _read_first_lines(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the first line of each non-empty file, keyed by path.

    A Spark scan can skip files but can't stop partway through one, so only small files are scanned. If a file would take
    one core longer to scan than a job takes to start, the driver reads just its first line, regardless of core count.
    """
    compression_ratio = F.when(
        F.col("_metadata.file_name").endswith(".gz"), _GZIP_RATIO
    ).otherwise(1)
    is_large = F.col("_metadata.file_size") * compression_ratio > _BYTES_PER_JOB_START
    large_files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .where(is_large)
        .select("_metadata.file_path")
    )
    large_file_headers = _read_first_lines_on_driver(
        spark, [file for (file,) in large_files_df.collect()]
    )
    first_blocks_df = (
        spark.read.text(path).where(~is_large).where("_metadata.file_block_start = 0")
    )
    lines_df = first_blocks_df.select(
        "_metadata.file_path",
        "value",
        F.monotonically_increasing_id().alias("position"),
    )
    # `min_by` on a string alone would sort and spill every line. Adding `collect_set` makes Spark keep one line per file.
    first_lines_df = lines_df.groupBy("file_path").agg(
        F.min_by("value", "position"), F.collect_set(F.lit(True))
    )
    return large_file_headers | {
        file: line for file, line, _ in first_lines_df.collect()
    }


def _read_first_lines_on_driver(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str]:
    """Like `_read_first_lines`, but without a Spark job. Files are decompressed with the same codecs Spark uses."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codecs = jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    path = jvm.org.apache.hadoop.fs.Path
    uri = jvm.java.net.URI
    io = jvm.java.io

    def read_first_line(file: str) -> str | None:
        with closing(codecs.createInputStream(hadoop_conf, path(uri(file)))) as stream:
            return io.BufferedReader(io.InputStreamReader(stream, "UTF-8")).readLine()

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return {
            file: line
            for file, line in zip(files, pool.map(read_first_line, files))
            if line is not None
        }


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference, which costs an extra pass over the data."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, inferSchema=True).csv(
        path
    )


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> DataFrame:
    """Overwrite the CSV folder at `path` with `rows`, and return a DataFrame that reads it back.

    If `rows` is sorted, reading the files in name order preserves that order. If `compressed`, the same content is
    written as `.csv.gz` files, which every reader in this module decompresses transparently.
    """
    check_not_overwriting_input(rows, path)
    writer = rows.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_RECORDS_PER_FILE,
    )
    (writer.options(**_GZIP_OPTIONS) if compressed else writer).csv(path)
    return _read_file_by_file(rows.sparkSession, path, rows.schema)
