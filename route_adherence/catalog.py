"""Catalog of built-in queries. Each takes a session and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "plans",
    "reporting",
    "ingest",
    "delivery",
    "quality",
    "trends",
    "stores",
    "networks",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    modules = [import_module(f"route_adherence.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
