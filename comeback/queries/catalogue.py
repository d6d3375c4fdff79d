"""Look up predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from comeback.queries import (
    devices,
    estimates,
    quality,
    recurrence,
    reports,
    retention,
    steps,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    retention,
    recurrence,
    quality,
    devices,
    reports,
    warehouse,
    streams,
    estimates,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if its result cannot be expressed in SQL."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
