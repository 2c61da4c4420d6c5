"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.queries import (
    dashboards,
    ingestion,
    lakehouse,
    live,
    predictions,
    quality,
    reports,
    star,
)

_QUERY_MODULES = (
    lakehouse,
    ingestion,
    star,
    dashboards,
    quality,
    reports,
    live,
    predictions,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
