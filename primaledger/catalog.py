"""Catalog of built-in queries: public functions that take a Spark session and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from primaledger import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Discover the queries in `plans` and `streaming` and return them keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
