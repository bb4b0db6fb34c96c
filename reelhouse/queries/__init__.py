"""Predefined queries, each a function that takes a SparkSession and a directory of input tables.

Queries never modify their input. A query that runs a job creates a temporary warehouse in the session's scratch
space, seeds it from the directory's stored tables, and returns the job's output. Timestamps that a scheduler would
supply are keyword arguments with fixed defaults, so that results are reproducible.

Each `x_sql` module implements the queries of module `x` in DuckDB SQL, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# The first refresh after the stored tables were snapshotted, and the end of the period that the other tables cover.
FIRST_REFRESH = datetime(2025, 3, 1)
PERIOD_END = datetime(2025, 4, 12)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions defined in this package's modules, excluding `*_sql` modules."""
    module_names = [
        f"{__name__}.{module.name}"
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    ]
    return {
        name: query
        for module_name in module_names
        for name, query in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        )
        if query.__module__ == module_name and not name.startswith("_")
    }
