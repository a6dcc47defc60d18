"""Helpers for writing corpus tables and comparing query results with their reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS


def write_edge_case_tables(folder: Path) -> str:
    """Write synthetic documents and conversations with nulls, duplicates, sentinel tokens and control strings."""
    texts = [
        *EDGE_CASE_TEXTS,
        "Straße ÉCOLES écoles",
        "écoles école <M>",
        "<|role|>&#60;é😀 " * 90,
    ] * 100
    pq.write_table(
        pa.table({"doc_id": range(-50, len(texts) - 50), "text": texts}),
        folder / "documents.parquet",
    )
    roles = ["user", "assistant", None, "system", "</s>"]
    turn_numbers = [None, *range(6)]
    turns = [
        (i % 11, turn_numbers[i % 7], roles[i % 5], text)
        for i, text in enumerate(texts)
    ] * 2
    pq.write_table(
        pa.table(list(zip(*turns)), ["conv_id", "turn", "role", "text"]),
        folder / "conversations.parquet",
    )
    return str(folder)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB result of `statement`."""
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        assert df.columns == result.columns
        assert_rows_equal(df, result.fetchall())
