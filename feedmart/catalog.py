"""Registry of built-in queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "ingest",
    "marts",
    "dashboard",
    "quality",
    "insights",
    "network",
    "streaming",
    "models",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return a package's queries by name. Each takes a SparkSession and a data directory."""
    module = import_module(f"feedmart.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
