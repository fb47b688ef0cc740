"""Discovery of the predefined queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_GROUPS = (
    "build",
    "stores",
    "search",
    "logs",
    "maintenance",
    "streams",
    "analysis",
    "learning",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each group's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"{__package__}.{group}.queries")
        for group in QUERY_GROUPS
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
