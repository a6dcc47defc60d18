"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` as Spark's readers and writers do. The catalog would resolve a relative path in its warehouse."""
    return resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def exact_path(file_name: str) -> str:
    """URL-decode a `_metadata.file_path` value and escape its glob characters so that it matches only that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file_name))


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise if `df` reads from `path`. Spark clears a folder before overwriting it, so the input would be lost."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if fs.exists(hadoop_path):
        output_uri = urlparse(hadoop_path.toUri().toString())
        for input_uri in map(urlparse, df.inputFiles()):
            if (
                input_uri.netloc == output_uri.netloc
                and f"{input_uri.path}/".startswith(f"{output_uri.path}/")
            ):
                raise ValueError(
                    f"{path} holds input of this job; choose another output folder."
                )
