"""Look up named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabtally.plans import (
    cleaning,
    estimates,
    models,
    publishing,
    runs,
    snapshots,
    streams,
    summaries,
    vendors,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    summaries,
    cleaning,
    vendors,
    snapshots,
    publishing,
    runs,
    estimates,
    models,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
