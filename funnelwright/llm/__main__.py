"""Run a corpus query and write its full result to Parquet: `python -m funnelwright.llm QUERY DATA OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from funnelwright.llm import queries
from funnelwright.session import build_session
from funnelwright.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, then clean up its intermediate tables."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    query_names = [
        name
        for name, func in functions
        if func.__code__.co_varnames[:2] == ("spark", "data_dir")
    ]
    parser = argparse.ArgumentParser(
        prog="funnelwright.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument(
        "query",
        choices=[name for name in query_names if name != queries.read_table.__name__],
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that doesn't exist yet")
    options = parser.parse_args(argv)
    spark = build_session(f"funnelwright {options.query}")
    with scratch_scope(spark):
        getattr(queries, options.query)(spark, options.data_dir).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
