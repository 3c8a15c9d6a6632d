"""Discover the built-in queries in :mod:`tickloom.plans`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom import plans

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Return all plan functions whose first two parameters are ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = list(inspect.signature(function).parameters)
            if function.__module__ == module_info.name and parameters[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries


def get_sql_definition(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
