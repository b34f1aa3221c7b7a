"""Predefined jobs and reports over a directory of recorded input tables.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write tables get a new
warehouse under ``spark.checkpoint.dir`` on each call. Each plan module has a matching ``*_sql``
module with equivalent DuckDB queries, which the tests use as an independent reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "medallion",
    "corrections",
    "tables",
    "ingest",
    "landing",
    "quality",
    "customers",
    "history",
    "silver",
    "gold",
    "backfill",
    "validation",
    "monitoring",
    "profiling",
    "remediation",
)


def available_plans() -> dict[str, Plan]:
    """Return the public functions of the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
