"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Queries connect the input tables to the operators, models and jobs using the default settings. Any
output is written to a new folder under the session's shared folder.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "loading",
    "demand",
    "features",
    "forecasting",
    "replenishment",
    "reports",
    "insights",
    "streams",
)


def by_name() -> dict[str, Query]:
    """Return the public query functions defined in the ``AREAS`` modules, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
