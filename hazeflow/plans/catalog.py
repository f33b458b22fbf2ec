"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeflow.plans import (
    arrivals,
    audits,
    cities,
    ingest,
    live,
    logs,
    payloads,
    predictions,
    series,
    stages,
    stations,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    stages,
    logs,
    audits,
    arrivals,
    live,
    stations,
    cities,
    series,
    payloads,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
