"""All named queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = [
    "ingestion",
    "silver",
    "gold",
    "warehouse",
    "history",
    "quality",
    "analytics",
    "learning",
    "plans",
    "streaming",
]


def get_package_queries(package: str) -> dict[str, Query]:
    """One package's queries by name. Each takes a session and a landing folder."""
    module = import_module(f"staylake.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of all packages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
