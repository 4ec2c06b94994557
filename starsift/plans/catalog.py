"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    categories,
    estimates,
    models,
    network,
    partitioning,
    reports,
    reviews,
    storage,
    streams,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    storage,
    reviews,
    categories,
    words,
    partitioning,
    estimates,
    network,
    models,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
