"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import (
    assortment,
    backtests,
    companies,
    estimates,
    feeds,
    loads,
    payloads,
    quality,
    regional,
    scanning,
    signals,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    assortment,
    backtests,
    companies,
    estimates,
    feeds,
    loads,
    payloads,
    quality,
    regional,
    scanning,
    signals,
    storage,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
