"""Check that the catalogue in docs/queries.md stays in sync with the queries."""

import re
from pathlib import Path

import pytest

from funnelwright.plans.index import discover_queries
from tests.compare import STATEMENTS, connect_duckdb

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def documented_columns():
    catalogue = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    entries = re.findall(
        r"^### (\w+)$.*?^- Returns (.*?)\.$", catalogue, re.MULTILINE | re.DOTALL
    )
    return {name: re.findall(r"`(\w+)`", columns) for name, columns in entries}


def test_every_query_is_documented_with_its_columns(
    spark, empty_dir, documented_columns
):
    def get_output_columns(name):
        # Prefer the SQL statement: it has the same columns as the Spark query and is much faster to resolve.
        return (
            connection.sql(STATEMENTS[name])
            if name in STATEMENTS
            else QUERIES[name](spark, empty_dir)
        ).columns

    with connect_duckdb(empty_dir) as connection:
        assert documented_columns == {
            name: get_output_columns(name) for name in QUERIES
        }
