"""All ready-made queries by name. Each takes a session and a folder of deliveries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "operators", "quality", "analytics", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """The public functions of every package's `queries` module."""
    modules = [import_module(f"spendlens.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
