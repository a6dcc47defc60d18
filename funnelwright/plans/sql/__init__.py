"""Independent DuckDB SQL reference implementations of the queries, over views named after the raw tables.

Each file is named after its query. The tests compare every query's output with that of its reference SQL.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_DEFINITIONS_FILE = "shared_definitions.sql"


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    sql_dir = files(__name__)
    shared_sql = sql_dir.joinpath(_SHARED_DEFINITIONS_FILE).read_text(encoding="utf-8")
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_sql}SELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _SHARED_DEFINITIONS_FILE
    }
