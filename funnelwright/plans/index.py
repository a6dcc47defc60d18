"""Discovery of runnable queries and their options."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame

from funnelwright import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `plans` whose required parameters are exactly `spark` and `data_dir`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            if [param.name for param in parameters if param.default is param.empty] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def get_query_options(query: Callable[..., DataFrame]) -> dict[str, type]:
    """Return the numeric and date parameters of `query`, mapped to their types."""
    return {
        name: type_hint
        for name, type_hint in get_type_hints(query).items()
        if type_hint in (int, float, date)
    }
