"""The ready-made queries by name: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

# Takes a session and the folder of input tables.
Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "events", "reports", "journeys", "models", "streaming")


def all_queries() -> dict[str, Query]:
    """Every query, package by package and in the order of definition."""
    modules = (import_module(f"tillbook.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
