"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbcast.queries import (
    analysis,
    curation,
    dashboard,
    features,
    forecasts,
    hourly,
    loading,
    modelling,
    profiles,
    refresh,
    streams,
)

_QUERY_MODULES = (
    loading,
    curation,
    hourly,
    features,
    refresh,
    streams,
    profiles,
    analysis,
    modelling,
    forecasts,
    dashboard,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and inspect.getmodule(query) is module
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB statement for the named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
