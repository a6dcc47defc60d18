"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelwright.session import session_settings
from funnelwright.sources.paths import resolve_hadoop_path

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str] | None] = ContextVar(
    "tables_of_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by `spark.checkpoint.dir`, or else the SparkContext's checkpoint directory.

    If neither is set, local mode falls back to a temporary folder. On a cluster this raises an error instead,
    because executors cannot read each other's local files.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="funnelwright-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/funnelwright/{purpose}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, purpose: str
) -> str:
    """Log and return a job's output folder, defaulting to a new scratch path."""
    folder = output_folder or new_scratch_path(spark, purpose)
    logger.info("Writing %s to %s", purpose, folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet and return a DataFrame that reads the stored copy.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    The copy is deleted when the enclosing `scratch_scope` exits. Outside a scope, it is kept indefinitely.
    """
    return _materialize_to_parquet(_scoped_tables.get(), rows, purpose)


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables that `materialize` wrote inside this context. Nothing else is deleted.

    Yields a variant of `materialize` for results that must outlive the context.
    """
    parent_scope = _scoped_tables.get()
    scratch_paths = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield partial(_materialize_to_parquet, parent_scope)
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _materialize_to_parquet(
    scope: list[str] | None, rows: DataFrame, purpose: str
) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    if scope is not None:
        scope.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist it on exit. Partitions lost with an executor are recomputed."""
    # Let AQE coalesce partitions. Otherwise a small batch keeps all shuffle partitions and writes one file for each.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
