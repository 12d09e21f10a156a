"""Registry of the named queries that run over a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = ("plans", "traffic", "quality", "airspace", "network", "models")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    modules = [import_module(f"skytally.{topic}.queries") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
