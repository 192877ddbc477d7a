"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries that write data also take an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. A module's ``_sql`` counterpart holds the DuckDB reference SQL that the
tests compare its results against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    *("landing", "prices", "sheets", "names", "taxes"),
    *("roads", "panel", "series", "economics", "updates"),
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def run(
    name: str, spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a query by name, forwarding ``output`` if the query accepts it."""
    query = get_queries()[name]
    accepts_output = "output" in inspect.signature(query).parameters
    return query(spark, folder, output) if accepts_output else query(spark, folder)
